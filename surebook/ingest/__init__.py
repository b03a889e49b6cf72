"""Validation and ingestion of source CSV files into Bronze."""
