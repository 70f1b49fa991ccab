"""Jobs that fit and validate models."""
