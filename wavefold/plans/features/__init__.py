"""Splitting, imputing, encoding and scaling the cohort."""
