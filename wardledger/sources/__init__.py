"""Readers and writers for input tables, raw CSV files, staging files and versioned tables."""
