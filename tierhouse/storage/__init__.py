"""Parquet table storage with atomic commits."""
