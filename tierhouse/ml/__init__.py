"""Training and scoring with Spark ML; no training data leaves the cluster."""
