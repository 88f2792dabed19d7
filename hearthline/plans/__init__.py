"""Batch jobs, organized by subject area.

Each module defines DataFrame transformations, each followed by the job that runs it on a directory of tables.
The adjacent `sql` directory contains equivalent DuckDB queries, which the tests use as a reference.
"""
