"""Data quality checks to run on the extracts before a report is sent."""
