"""Data profiling: missing values, frequencies, ranges and drift between waves."""
