"""Data sources and sinks: Parquet tables, season files, message topics and shared scratch space."""
