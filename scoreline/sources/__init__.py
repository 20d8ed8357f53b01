"""Readers: the project's Parquet tables and strict score CSV files."""
