"""Column expressions and value types shared across jobs."""
