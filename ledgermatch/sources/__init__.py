"""I/O for versioned Parquet tables (``Books``), CSV files, relational databases and shared scratch space."""
