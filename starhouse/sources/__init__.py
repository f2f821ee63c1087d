"""Data sources and sinks: feed files, the Parquet warehouse, databases and scratch storage."""
