"""Readers for raw source files, star schema exports and Parquet datasets."""
