"""Batch queries for the salary study, grouped by topic. Each takes ``(spark, data_dir)`` and returns a DataFrame.

A ``.sql`` file next to a query is its reference implementation in plain DuckDB SQL; the tests compare the two.
"""
