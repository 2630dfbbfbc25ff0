"""Queries that build the cleaned table and the cohort from the raw waves, and audit the dropped data."""
