"""Readers and writers for text, delimited files, Parquet layouts and incrementally updated tables."""
