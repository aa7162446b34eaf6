"""Incremental batch jobs that apply new, corrected and voided invoices to existing tables without a rebuild."""
