"""Readers and writers for declared tables, CSV files, reports and keyed tables that support upserts."""
