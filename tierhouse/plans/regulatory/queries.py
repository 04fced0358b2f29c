"""Regulatory queries over a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from tierhouse.operators.quality import enforce_rules, compute_rule_metrics
from tierhouse.plans import REPORTING_DATE
from tierhouse.plans.customers.history import build_attribute_history
from tierhouse.plans.regulatory import job, marts, transactions
from tierhouse.session import materialize
from tierhouse.sources.files import FILE_LINEAGE_COLUMNS
from tierhouse.sources.tables import feed, load
from tierhouse.storage.lake import Lake, published


def _load_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    history = materialize(
        build_attribute_history(
            load(spark, data_dir, "customer_feed"), marts.CUSTOMER_ATTRIBUTES
        )
    )
    return marts.build_transaction_fact(
        transactions.clean_transactions(
            load(spark, data_dir, "core_txns"), REPORTING_DATE
        ),
        history,
    )


def regulatory_exposure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the regulatory job and return risk-weighted exposure and required capital per account and day."""
    feeds = feed(spark, data_dir, "core_txns"), feed(spark, data_dir, "customer_feed")
    return job.run(Lake.scratch(spark), *feeds, REPORTING_DATE)


def core_txn_silver_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream transactions into the silver table and return the validated, typed rows."""
    cleaned = transactions.ingest(
        Lake.scratch(spark), feed(spark, data_dir, "core_txns"), REPORTING_DATE
    )
    return cleaned.drop(*FILE_LINEAGE_COLUMNS)


def core_txn_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passed and failed row counts per quality rule. Raises `QualityError` if a `fail` rule is violated."""
    raw_transactions = load(spark, data_dir, "core_txns")
    rules = transactions.rules(REPORTING_DATE)
    enforce_rules(raw_transactions, rules)
    return compute_rule_metrics(raw_transactions, rules)


def regulatory_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction fact table with risk weights and point-in-time customer attributes."""
    return job.publish_facts(Lake.scratch(spark), _load_facts(spark, data_dir))


def regulatory_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly regulatory report by segment, category, country and currency."""
    return published(
        "gold_monthly_return", marts.build_monthly_summary(_load_facts(spark, data_dir))
    )


def regulatory_executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 30-day volume and risk KPIs per customer segment."""
    return published(
        "gold_executive_kpis",
        marts.compute_executive_kpis(_load_facts(spark, data_dir), REPORTING_DATE),
    )


def customer_retention_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's eligibility for erasure review and EU data subject status."""
    return published(
        "gold_retention_status",
        marts.retention_status(_load_facts(spark, data_dir), REPORTING_DATE),
    )
