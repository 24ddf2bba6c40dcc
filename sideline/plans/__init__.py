"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The data directory is treated as read-only. Queries that run a job write to a new path in shared scratch storage
and return the job's output. The ``*_sql`` modules provide equivalent DuckDB reference queries for the tests.
"""
