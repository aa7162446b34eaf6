"""Tillhouse: a retail sales warehouse on Spark, from point-of-sale exports to dashboard metrics."""

__version__ = "0.1.0"
