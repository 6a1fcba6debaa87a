"""Data sources and sinks: message topics, Parquet tables and the analytics store."""
