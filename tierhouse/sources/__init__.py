"""Batch and streaming readers for source tables and landing files."""
