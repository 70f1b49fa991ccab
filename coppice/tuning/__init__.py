"""Hyperparameter tuning: search spaces, grid and adaptive search, and parameter importance."""
