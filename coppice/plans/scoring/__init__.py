"""Jobs that apply stored models and evaluate logged predictions."""
