"""Audits for issues the three quality checks miss: key violations, incorrect amounts, duplicates and gaps."""
