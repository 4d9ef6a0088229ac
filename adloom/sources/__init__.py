"""Readers for tables, raw files, data quality suites and delivered partner files."""
