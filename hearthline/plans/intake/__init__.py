"""Ingestion of CSV files from intake desks: validation, type casting, loading and reporting."""
