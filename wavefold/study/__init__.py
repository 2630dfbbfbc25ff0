"""Salary study definitions shared by batch and streaming jobs: forms, cleaning rules, cohort and ML tasks."""
