"""Harmonize, clean, profile and model survey data on Spark, handling schema changes between waves."""

__version__ = "0.1.0"
