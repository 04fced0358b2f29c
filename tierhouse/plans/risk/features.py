"""Fraud features and spend profiles, computed from the output of `deduplicate_transactions`."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.columns import alias_columns, present
from tierhouse.functions.dates import (
    SECONDS_PER_DAY,
    truncate_to_day,
    days_since,
    epoch_seconds,
    is_weekend,
)
from tierhouse.functions.measures import null_to_zero, safe_divide, share, total, sum_if
from tierhouse.operators.aggregates import most_frequent, summarize
from tierhouse.operators.dedup import keep_latest
from tierhouse.operators.joins import join_dimension
from tierhouse.operators.scans import RollingMean
from tierhouse.operators.windows import GroupWindows

# Merchant categories pivoted into columns in the spend profile.
PROFILE_CATEGORIES = (
    "Grocery",
    "Gas",
    "Restaurant",
    "Online",
    "Travel",
    "Healthcare",
    "Entertainment",
)


def deduplicate_transactions(transactions: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the latest valid record per transaction, with its ID, customer, timestamp, amount and `extra_columns`."""
    required_columns = ["transaction_id", "customer_id", "transaction_ts", "amount"]
    valid_transactions = transactions.filter(
        present(*required_columns) & (F.col("amount") > 0)
    )
    return keep_latest(
        valid_transactions,
        ["transaction_id"],
        ["ingest_ts"],
        break_ties=True,
        columns=[*required_columns, *extra_columns],
    )


def compute_window_features(
    transactions: DataFrame, *, derived_from: DataFrame | None = None
) -> DataFrame:
    """Compute each transaction's rolling mean, 24-hour velocity, spend rank and deviation, partitioned by customer."""
    windowed = (
        GroupWindows.over(transactions, ["customer_id"], derived_from=derived_from)
        .transform(lambda df: df.withColumn("_second", epoch_seconds("transaction_ts")))
        .ordered_by("_second", "transaction_ts", "transaction_id")
        .scan(rolling_avg_5_txn=RollingMean("amount", 5))
        .trailing_count("txn_count_24h", "_second", SECONDS_PER_DAY)
        .totals(_spend=F.sum("amount"), _transactions=F.count("*"))
        .ordered_by("-amount")
        .rank("_rank")
        .rows()
    )
    return windowed.select(
        "transaction_id",
        "customer_id",
        "amount",
        "rolling_avg_5_txn",
        "txn_count_24h",
        *alias_columns(
            spend_rank="int(_rank)",
            # Subtract as decimals before dividing, so an amount equal to the mean yields exactly 0.
            deviation_from_avg=safe_divide(
                "amount * _transactions - _spend", "_transactions"
            ),
            hour_of_day="hour(transaction_ts)",
            is_weekend=is_weekend("transaction_ts"),
        ),
    )


def build_spend_profiles(
    transactions: DataFrame, customers: DataFrame, merchants: DataFrame, as_of: date
) -> DataFrame:
    """Return lifetime totals and spend pivoted by category for all customers, including those with no transactions."""
    customer_spend = summarize(
        join_dimension(transactions, merchants, "merchant_id", "category"),
        ["customer_id"],
        total_transactions="count(*)",
        fraud_count="count_if(is_flagged)",
        total_spend=total("amount", 4),
        days_since_last_txn=days_since("max(transaction_ts)", as_of),
        fraud_rate_pct=100 * share("is_flagged"),
        **{
            f"spend_{category.lower()}": sum_if(
                F.col("category") == category, "amount", 4
            )
            for category in PROFILE_CATEGORIES
        },
    )
    profiles = customers.select("customer_id", "segment").join(
        customer_spend, "customer_id", "left"
    )
    return profiles.fillna(0, ["total_transactions", "fraud_count"])


def summarize_daily_fraud(transactions: DataFrame, merchants: DataFrame) -> DataFrame:
    """Aggregate flagged transactions per day and find the most frequently flagged merchant category."""
    category_totals = summarize(
        join_dimension(transactions, merchants, "merchant_id", "category"),
        [truncate_to_day("transaction_ts").alias("txn_date"), "category"],
        _transactions="count(*)",
        _amount="sum(amount)",
        _flagged="count_if(is_flagged)",
        _flagged_amount="sum(if(is_flagged, amount, NULL))",
    )
    return summarize(
        category_totals,
        ["txn_date"],
        total_transactions="sum(_transactions)",
        total_amount=total("_amount", 4),
        fraud_transactions="sum(_flagged)",
        fraud_amount=null_to_zero(total("_flagged_amount", 4)),
        fraud_rate=safe_divide("sum(_flagged)", "sum(_transactions)"),
        top_fraud_category=most_frequent(
            "if(_flagged > 0, category, NULL)", "_flagged"
        ),
    )
