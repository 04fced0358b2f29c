"""Risk queries over a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from tierhouse.functions.columns import present
from tierhouse.functions.dates import truncate_to_month
from tierhouse.operators.profiling import approximate_median
from tierhouse.plans import REPORTING_DATE
from tierhouse.plans.risk import features, job, scoring
from tierhouse.sources.tables import load, load_all
from tierhouse.storage.lake import Lake, published

_SOURCES = ("core_txns", "bank_customers", "merchants")


def _load_scored_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.score_transactions(
        scoring.enrich_transactions(*load_all(spark, data_dir, *_SOURCES))
    )


def risk_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the risk scoring job and return transaction counts, amounts and risk metrics per day and channel."""
    return job.run(
        Lake.scratch(spark), *load_all(spark, data_dir, *_SOURCES), REPORTING_DATE
    )


def risk_scored_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk score and bucket for each transaction."""
    columns = [
        "transaction_id",
        "customer_id",
        "merchant_id",
        "amount",
        "risk_score",
        "risk_bucket",
    ]
    return published(
        "silver_scored_transactions",
        _load_scored_transactions(spark, data_dir).select(columns),
    )


def risk_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return risk exposure by customer segment, risk tier and country."""
    return scoring.summarize_by_segment(_load_scored_transactions(spark, data_dir))


def risk_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return risk exposure per merchant."""
    return scoring.summarize_by_merchant(_load_scored_transactions(spark, data_dir))


def risk_bucket_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of transactions and amounts across the high, medium and low risk buckets."""
    return scoring.compute_bucket_distribution(
        _load_scored_transactions(spark, data_dir)
    )


def txn_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fraud features for each transaction, computed over the customer's full history."""
    raw = load(spark, data_dir, "core_txns")
    return published(
        "gold_transaction_features",
        features.compute_window_features(
            features.deduplicate_transactions(raw), derived_from=raw
        ),
    )


def customer_spend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime totals, fraud rate and spend by category for each customer."""
    raw, customers, merchants = load_all(spark, data_dir, *_SOURCES)
    transactions = features.deduplicate_transactions(raw, "merchant_id", "is_flagged")
    return features.build_spend_profiles(
        transactions, customers, merchants, REPORTING_DATE
    )


def daily_fraud_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily flagged transaction counts and amounts, with the most frequently flagged category."""
    raw, merchants = load_all(spark, data_dir, "core_txns", "merchants")
    return features.summarize_daily_fraud(
        features.deduplicate_transactions(raw, "merchant_id", "is_flagged"), merchants
    )


def approx_median_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median amount per merchant category code and month."""
    transactions = load(spark, data_dir, "core_txns").filter(present("transaction_ts"))
    with_month = transactions.withColumn(
        "txn_month", truncate_to_month("transaction_ts")
    )
    medians = approximate_median(
        with_month, ["merchant_category_code", "txn_month"], "amount"
    )
    return medians.withColumnsRenamed(
        {"value_count": "txn_count", "median": "median_amount"}
    )
