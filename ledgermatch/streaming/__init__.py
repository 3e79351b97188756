"""Structured Streaming jobs that incrementally update verdicts, balances and alerts."""
