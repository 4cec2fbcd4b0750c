"""Readers and writers for feed files, their lines and records, and Parquet tables."""
