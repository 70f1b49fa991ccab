"""Learners that train on Spark, plus feature encoding, validation and model persistence."""
