"""Readers of the raw tables: Parquet folders, staged delimited files and uploaded files."""
