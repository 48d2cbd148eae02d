"""Data sources and sinks: Parquet directories, staged CSV files, JSON documents and SQL databases."""
