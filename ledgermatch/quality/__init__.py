"""Data quality checks for key violations, invalid rows and mismatches that reconciliation does not report."""
