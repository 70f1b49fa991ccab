"""Jobs that prepare and run hyperparameter searches."""
