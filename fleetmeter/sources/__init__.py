"""Readers for the landed Parquet tables and for the raw files that providers and tools produce."""
