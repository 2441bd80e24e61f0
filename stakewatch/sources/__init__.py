"""Data sources and sinks: Parquet datasets, raw CSV files and catalog tables."""
