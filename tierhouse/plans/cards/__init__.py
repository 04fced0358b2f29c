"""Card authorisations: streaming ingestion into a masked transaction table, risk summaries and a fraud model."""
