"""Readers and writers for paginated JSON, CSV files, Parquet tables and SQL databases."""
