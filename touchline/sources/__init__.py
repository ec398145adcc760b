"""Readers and writers: Parquet tables, CSV and JSON files, message streams."""
