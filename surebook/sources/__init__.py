"""Readers and writers for input tables, CSV files, storage layers and scratch space."""
