"""I/O for Parquet tables, CSV files, releases and shared scratch storage."""
