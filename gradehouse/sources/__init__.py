"""Data sources and sinks: file directories, Parquet tables and databases."""
