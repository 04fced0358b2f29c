"""Product catalogue: incremental change data capture, effective-dated history, versions and snapshots."""
