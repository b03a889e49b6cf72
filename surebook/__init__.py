"""Validate, enrich and audit a life insurer's policy book on Apache Spark."""
