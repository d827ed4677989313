"""Outputs: reports as UTF-8 text with a JSON chart list, result tables as Parquet."""
