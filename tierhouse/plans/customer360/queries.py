"""Customer 360 queries over a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.functions.measures import total
from tierhouse.operators.aggregates import summarize
from tierhouse.operators.joins import join_dimension, semi_join
from tierhouse.operators.reconcile import build_layer_report
from tierhouse.plans import REPORTING_DATE
from tierhouse.plans.customer360 import job, marts, model, notes
from tierhouse.sources.tables import load, load_all
from tierhouse.storage.lake import Lake, published


def _load_clean_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.clean_notes(load(spark, data_dir, "crm_notes"))


def _load_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    transactions = marts.clean_transactions(load(spark, data_dir, "core_txns"))
    return marts.build_customer_features(
        transactions, _load_clean_notes(spark, data_dir), REPORTING_DATE
    )


def _load_churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.score_churn_risk(
        _load_customer_features(spark, data_dir),
        load(spark, data_dir, "bank_customers"),
    )


def customer360_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline and return customer count, revenue and churn risk by segment and region."""
    sources = load_all(spark, data_dir, "core_txns", "crm_notes", "bank_customers")
    return job.run(Lake.scratch(spark), *sources, REPORTING_DATE)


def bank_ledger_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed transaction ledger enriched with customer attributes."""
    return published(
        "silver_transactions",
        marts.build_ledger(*load_all(spark, data_dir, "core_txns", "bank_customers")),
    )


def bank_rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency, frequency, monetary (RFM) and interaction features per customer."""
    return published(job.FEATURE_TABLE, _load_customer_features(spark, data_dir))


def bank_churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule-based churn score and risk tier for each customer."""
    return published(
        "gold_churn_risk", _load_churn_risk(spark, data_dir).drop("total_amount")
    )


def bank_portfolio_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of customers and revenue at high risk of churn."""
    return marts.build_portfolio_kpis(_load_churn_risk(spark, data_dir))


def bank_retention_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers at high risk of churn, each with a note summary for the relationship manager."""
    at_risk = published("gold_churn_risk", _load_churn_risk(spark, data_dir)).filter(
        "churn_risk_tier = 'HIGH'"
    )
    summaries = notes.summarize_notes(
        semi_join(_load_clean_notes(spark, data_dir), at_risk, ["customer_id"])
    )
    queue = join_dimension(at_risk, summaries, "customer_id", "summary")
    return queue.withColumn(
        "summary", F.coalesce("summary", F.lit("No service notes."))
    )


def bank_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the churn model and return each customer's predicted churn probability and tier."""
    lake = Lake.scratch(spark)
    features = _load_customer_features(spark, data_dir).select(
        "customer_id", *model.FEATURES
    )
    return model.train_and_score(lake, lake.publish("gold_model_features", features))


def bank_layer_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts, duplicate keys, nulls and revenue for the bronze, silver and gold layers."""
    raw_transactions = load(spark, data_dir, "core_txns")
    cleaned_transactions = marts.clean_transactions(raw_transactions)
    customer_totals = summarize(
        cleaned_transactions.filter("customer_id IS NOT NULL"),
        ["customer_id"],
        total_amount=total("amount"),
    )
    return build_layer_report(
        marts.get_revenue_layers(
            raw_transactions, cleaned_transactions, customer_totals
        )
    )


def crm_note_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict intent and sentiment for every note using classifiers trained on the manually labelled notes."""
    lake = Lake.scratch(spark)
    classified = lake.publish(
        "silver_labelled_notes", notes.classify(_load_clean_notes(spark, data_dir))
    )
    lake.publish("note_model_metrics", notes.compute_holdout_accuracy(classified))
    return classified.select(
        "interaction_id", "customer_id", "intent", "sentiment", "is_test"
    )


def crm_customer_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's notes concatenated in chronological order, with interaction counts."""
    return published(
        "gold_note_digests", notes.build_digests(_load_clean_notes(spark, data_dir))
    )


def crm_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a note summary of about 50 words for each customer."""
    return published(
        "gold_customer_briefs",
        notes.summarize_notes(_load_clean_notes(spark, data_dir)),
    )
