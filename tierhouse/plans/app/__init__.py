"""Mobile banking app: weekly engagement, churn risk, outreach and message ingestion."""
