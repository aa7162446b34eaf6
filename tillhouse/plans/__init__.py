"""Batch jobs that build the warehouse: load, normalisation, quality checks, star schema and the full rebuild."""
