"""Data sources and sinks: topics, Parquet directories and shared scratch storage."""
