"""Bank statement pipelines: cleaned ledger, cash flow, spend signals and the warehouse star schema."""
