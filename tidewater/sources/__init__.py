"""Readers: Parquet tables, typed or inferred CSV and JSON lines, text, catalog tables."""
