"""Readers and writers: Parquet tables, delivered CSV files and the archive files."""
