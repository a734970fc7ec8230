"""Readers and writers: Parquet tables, CSV trees, raw lines, CSV and XML exports."""
