"""Claims batch pipeline."""

from pyspark.sql import DataFrame

from tierhouse.plans.claims import marts
from tierhouse.storage.lake import Lake


def run(lake: Lake, claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Rebuild the clean claims, the provider metrics and the monthly summary, and return the provider metrics."""
    silver_claims = lake.publish("silver_claims", marts.clean_claims(claims, providers))
    provider_metrics, _ = lake.publish_all(
        gold_provider_metrics=marts.build_provider_metrics(silver_claims),
        gold_monthly_claims=marts.build_monthly_summary(silver_claims),
    )
    return provider_metrics
