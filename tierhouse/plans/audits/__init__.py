"""Data quality audits of the source tables: column profiles, skew, duplicate and orphan keys, and case variants."""
