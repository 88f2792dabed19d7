"""Temporal analysis of each client's enrollments.

These jobs never self-join a client's raw rows or sort them all in one task. Rows are first pre-aggregated to
a few per day, so the size of a client's window partition is bounded by the date range, not the extract size.
"""
