"""Data quality checks, check results and supporting tools for ad channel delivery reports."""
