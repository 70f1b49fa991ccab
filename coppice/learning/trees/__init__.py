"""Shared components for tree learners: histograms, split finding, and distributed or task-local tree growth."""
