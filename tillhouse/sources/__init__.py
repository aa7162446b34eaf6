"""Data sources and sinks: CSV exports, Parquet tables, the warehouse and scratch storage."""
