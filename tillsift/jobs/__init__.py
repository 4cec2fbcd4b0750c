"""Batch jobs that ingest feed files or maintain persisted tables."""
