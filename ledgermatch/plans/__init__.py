"""Batch jobs that modify or publish tables: reconciliation, rollback, posting, loads and exports."""
