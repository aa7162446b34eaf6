"""Structured Streaming jobs that keep tables up to date as exports and till deliveries arrive.

Sales can arrive weeks late and must still be counted, so no job sets a watermark. Results are independent
of micro-batch boundaries and restarts.
"""
