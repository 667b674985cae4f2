"""Readers and writers: Parquet tables, line files, JSON and delimited text."""
