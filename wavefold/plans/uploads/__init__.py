"""Validating and loading uploaded CSV files."""
