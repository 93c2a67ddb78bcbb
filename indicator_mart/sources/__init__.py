"""I/O for Parquet tables, CSV files, releases and catalog views."""
