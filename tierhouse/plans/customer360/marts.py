"""Transform raw transactions and service notes into customer churn scores and segment KPIs."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.columns import alias_columns
from tierhouse.functions.dates import truncate_to_day, days_since, truncate_to_month
from tierhouse.functions.measures import (
    round_to_cents,
    mean,
    null_to_zero,
    share,
    total,
    sum_if,
)
from tierhouse.functions.scoring import (
    bucket_above,
    bucket_below,
    bucket_at_least,
    translate,
)
from tierhouse.operators.aggregates import summarize
from tierhouse.operators.joins import join_dimension
from tierhouse.operators.reconcile import Layer

# Score per sentiment label, in integer tenths so that sums are exact.
SENTIMENT_TENTHS = {"positive": 10, "negative": -10, "mixed": -3}

# Churn points by threshold. The maximums of the five components sum to 100.
INACTIVITY_POINTS = {120: 30, 90: 22, 60: 14, 30: 6}
COMPLAINT_POINTS = {3: 25, 2: 18, 1: 10}
ESCALATION_POINTS = {2: 20, 1: 12}
NEGATIVE_SENTIMENT_POINTS = {-0.6: 15, -0.3: 10, 0: 5}
LOW_TRANSACTION_COUNT_POINTS = {5: 10, 15: 5}
CHURN_TIER_LOWER_BOUNDS = {65: "HIGH", 35: "MEDIUM"}


def clean_transactions(transactions: DataFrame) -> DataFrame:
    """Keep transactions with an ID and a positive amount, and round amounts to cents.

    Duplicates are retained so that revenue reconciles with the source.
    """
    return transactions.filter("transaction_id IS NOT NULL AND amount > 0").select(
        "transaction_id",
        "account_id",
        "customer_id",
        *alias_columns(
            txn_date=truncate_to_day("transaction_ts"),
            txn_month=truncate_to_month("transaction_ts"),
            amount=round_to_cents("amount"),
        ),
        "status",
        "channel",
        "ingest_ts",
    )


def build_ledger(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Clean transactions and enrich them with the customer's segment, region and risk tier."""
    cleaned = clean_transactions(transactions)
    attributes = ["segment", "region", "risk_tier"]
    enriched = join_dimension(cleaned, customers, "customer_id", *attributes)
    return enriched.select(*cleaned.drop("ingest_ts").columns, *attributes, "ingest_ts")


def clean_notes(notes: DataFrame) -> DataFrame:
    """Drop notes with a null customer ID or null text. Blank text is kept."""
    return notes.filter("customer_id IS NOT NULL AND note_text IS NOT NULL")


def build_customer_features(
    transactions: DataFrame, notes: DataFrame, as_of: date
) -> DataFrame:
    """Build recency, frequency, monetary (RFM) and interaction features for each customer with clean transactions.

    Both inputs are aggregated to one row per customer before the join, so fan-out cannot inflate transaction totals.
    """
    transaction_features = summarize(
        transactions.filter("customer_id IS NOT NULL"),
        ["customer_id"],
        last_txn_date="max(txn_date)",
        days_since_last_txn=days_since("max(txn_date)", as_of),
        txn_count="count(DISTINCT transaction_id)",
        active_months="count(DISTINCT txn_month)",
        account_count="count(DISTINCT account_id)",
        channel_diversity="count(DISTINCT channel)",
        total_amount=total("amount"),
        avg_txn_amount=mean("amount"),
        max_txn_amount="max(amount)",
        failed_txn_count="count_if(status = 'FAILED')",
    )
    interaction_features = summarize(
        notes,
        ["customer_id"],
        interaction_count="count(*)",
        complaint_count="count_if(intent_label = 'complaint')",
        escalation_count="count_if(intent_label = 'escalation')",
        praise_count="count_if(intent_label = 'praise')",
        avg_sentiment_score=F.sum(translate("sentiment_label", SENTIMENT_TENTHS, 0))
        / (10 * F.count("*")),
    )
    return transaction_features.join(
        interaction_features, "customer_id", "left"
    ).fillna(0, interaction_features.drop("customer_id").columns)


def score_churn_risk(features: DataFrame, customers: DataFrame) -> DataFrame:
    """Return a churn score (0-100), risk tier and supporting features for each known customer."""
    score = (
        bucket_above("days_since_last_txn", INACTIVITY_POINTS)
        + bucket_at_least("complaint_count", COMPLAINT_POINTS)
        + bucket_at_least("escalation_count", ESCALATION_POINTS)
        + bucket_below("avg_sentiment_score", NEGATIVE_SENTIMENT_POINTS)
        + bucket_below("txn_count", LOW_TRANSACTION_COUNT_POINTS)
    )
    return features.join(customers, "customer_id").select(
        "customer_id",
        "segment",
        "region",
        "days_since_last_txn",
        "complaint_count",
        "escalation_count",
        "txn_count",
        *alias_columns(
            churn_score=score,
            churn_risk_tier=bucket_at_least(score, CHURN_TIER_LOWER_BOUNDS, "LOW"),
        ),
        "total_amount",
    )


def build_segment_kpis(churn_risk: DataFrame) -> DataFrame:
    """Aggregate customer count, revenue, inactivity and churn risk by segment and region."""
    return summarize(
        churn_risk,
        ["segment", "region"],
        customer_count="count(*)",
        total_revenue=total("total_amount"),
        avg_days_inactive="avg(days_since_last_txn)",
        avg_churn_score="avg(churn_score)",
        high_risk_count="count_if(churn_risk_tier = 'HIGH')",
        medium_risk_count="count_if(churn_risk_tier = 'MEDIUM')",
        low_risk_count="count_if(churn_risk_tier = 'LOW')",
        high_risk_pct=100 * share("churn_risk_tier = 'HIGH'"),
    )


def build_portfolio_kpis(churn_risk: DataFrame) -> DataFrame:
    """Return a single-row summary of customers and revenue at high risk of churn."""
    return summarize(
        churn_risk,
        customers="count(*)",
        at_risk_customers="count_if(churn_risk_tier = 'HIGH')",
        premium_high_risk="count_if(churn_risk_tier = 'HIGH' AND segment = 'Premium')",
        revenue_at_risk=null_to_zero(
            sum_if("churn_risk_tier = 'HIGH'", "total_amount")
        ),
        avg_portfolio_score="avg(churn_score)",
    )


def get_revenue_layers(
    raw_transactions: DataFrame, cleaned_transactions: DataFrame, features: DataFrame
) -> dict[str, Layer]:
    """Return the bronze, silver and gold layers used for revenue reconciliation."""
    return {
        "bronze": Layer(raw_transactions, ["transaction_id"], round_to_cents("amount")),
        "silver": Layer(cleaned_transactions, ["transaction_id"], "amount"),
        "gold": Layer(features, ["customer_id"], "total_amount"),
    }
