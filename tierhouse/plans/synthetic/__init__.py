"""Synthetic data for demos and load tests. Rows are deterministic per key, regardless of dataset size or cluster."""
