"""Monitoring of large transfers, suspicious patterns and the flow of money between accounts."""
