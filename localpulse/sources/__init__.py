"""Readers of the raw exports and writers of the warehouse (Parquet layout, JDBC)."""
