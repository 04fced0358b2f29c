"""Transaction risk: rule-based scoring, exposure summaries and fraud features."""
