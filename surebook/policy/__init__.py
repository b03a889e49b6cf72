"""Policy record schema, data quality rules and Gold enrichment."""
