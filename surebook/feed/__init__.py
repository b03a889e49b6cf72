"""Batch jobs over the change feed: merges, histories and feed monitoring."""
