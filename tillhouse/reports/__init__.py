"""The reporting model and sales dashboard metrics."""
