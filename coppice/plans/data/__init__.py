"""Jobs that validate, profile, encode and split the labelled table."""
