"""Transaction risk scoring and exposure summaries by day, segment and merchant."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.columns import present
from tierhouse.functions.dates import truncate_to_day
from tierhouse.functions.measures import null_to_zero, share, total, sum_if
from tierhouse.functions.scoring import bucket_at_least, first_match
from tierhouse.operators.aggregates import summarize, with_percent_of_total
from tierhouse.operators.joins import join_dimension

HIGH_TIER = "risk_tier = 'HIGH'"
MEDIUM_TIER = "risk_tier = 'MEDIUM'"
RISKY_MERCHANT = "is_high_risk"

# Scoring rules by customer tier, merchant risk and amount. The first matching rule applies.
# Unknown customers never match a tier condition, and unknown merchants never match a merchant condition.
SCORES = [
    (f"{HIGH_TIER} AND {RISKY_MERCHANT} AND amount > 1000", 92),
    (f"{HIGH_TIER} AND {RISKY_MERCHANT}", 78),
    (f"{HIGH_TIER} AND amount > 5000", 72),
    (f"{MEDIUM_TIER} AND {RISKY_MERCHANT} AND amount > 500", 65),
    (f"{HIGH_TIER} AND amount > 1000", 58),
    ("amount > 8000", 55),
    (HIGH_TIER, 45),
    (RISKY_MERCHANT, 38),
    (f"{MEDIUM_TIER} AND amount > 2000", 30),
    (MEDIUM_TIER, 22),
]
BUCKET_THRESHOLDS = {70: "HIGH", 40: "MEDIUM"}

IS_HIGH = "risk_bucket = 'HIGH'"
IS_MEDIUM = "risk_bucket = 'MEDIUM'"


def enrich_transactions(
    transactions: DataFrame, customers: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Left join customer and merchant risk attributes onto transactions, leaving nulls where there is no match."""
    with_customer = join_dimension(
        transactions, customers, "customer_id", "segment", "risk_tier", "country"
    )
    return join_dimension(
        with_customer, merchants, "merchant_id", "category", "is_high_risk"
    )


def score_transactions(transactions: DataFrame) -> DataFrame:
    """Drop invalid rows from the output of `enrich_transactions` and add `txn_date`, `risk_score` and `risk_bucket`."""
    # When no rule matches, hash the transaction ID to a score from 5 to 20 so that reruns are deterministic.
    default_score = (5 + F.crc32("transaction_id") % 16).cast("int")
    valid_transactions = transactions.filter(
        present("transaction_id", "transaction_ts") & (F.col("amount") > 0)
    )
    scored = valid_transactions.withColumns(
        {
            "txn_date": truncate_to_day("transaction_ts"),
            "risk_score": first_match(SCORES, default_score),
        }
    )
    return scored.withColumn(
        "risk_bucket", bucket_at_least("risk_score", BUCKET_THRESHOLDS, "LOW")
    )


def summarize_by_day(transactions: DataFrame) -> DataFrame:
    """Aggregate risk metrics per day and channel, including the count of transactions flagged by the source system."""
    return summarize(
        transactions,
        ["txn_date", "channel"],
        total_transactions="count(*)",
        total_amount=total("amount", 4),
        high_risk_count=f"count_if({IS_HIGH})",
        medium_risk_count=f"count_if({IS_MEDIUM})",
        high_risk_amount=null_to_zero(sum_if(IS_HIGH, "amount", 4)),
        fraud_rate_pct=100 * share(IS_HIGH),
        avg_risk_score="avg(risk_score)",
        rules_flagged_count="count_if(is_flagged)",
    )


def summarize_by_segment(transactions: DataFrame) -> DataFrame:
    """Aggregate exposure per customer segment, risk tier and country. All three are null for unknown customers."""
    return summarize(
        transactions,
        ["segment", "risk_tier", "country"],
        transaction_count="count(*)",
        unique_customers="count(DISTINCT customer_id)",
        total_amount=total("amount", 4),
        avg_risk_score="avg(risk_score)",
        high_risk_txns=f"count_if({IS_HIGH})",
        medium_risk_txns=f"count_if({IS_MEDIUM})",
        high_risk_rate_pct=100 * share(IS_HIGH),
    )


def summarize_by_merchant(transactions: DataFrame) -> DataFrame:
    """Aggregate exposure and the latest transaction date per merchant."""
    return summarize(
        transactions,
        ["merchant_id", "category", "is_high_risk"],
        transaction_count="count(*)",
        total_exposure=total("amount", 4),
        avg_risk_score="avg(risk_score)",
        high_risk_txns=f"count_if({IS_HIGH})",
        fraud_rate_pct=100 * share(IS_HIGH),
        last_transaction_date="max(txn_date)",
    )


def compute_bucket_distribution(transactions: DataFrame) -> DataFrame:
    """Compute the transaction count, total amount and percentage of all transactions per risk bucket."""
    buckets = summarize(
        transactions,
        ["risk_bucket"],
        transactions="count(*)",
        total_amount=total("amount", 4),
    )
    return with_percent_of_total(buckets, "transactions", "pct_of_all")
