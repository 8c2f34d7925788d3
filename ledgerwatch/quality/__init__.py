"""Read-only data quality checks for invalid, skipped and duplicate records."""
