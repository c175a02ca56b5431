"""Data sources and sinks: log folders, Parquet, CSV and databases."""
