"""End-to-end pipelines that chain jobs from the other packages, from source data to serving files."""
