"""Inputs: Parquet tables, uploaded CSV files stored as lines, CSV files on disk."""
