"""Validation and type conversion for core banking transactions."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.dates import timestamp_ntz_literal
from tierhouse.functions.parsing import parse_date
from tierhouse.functions.scoring import first_match
from tierhouse.operators.quality import (
    Rule,
    get_accepted_rows,
    enforce_rules,
    get_quarantined_rows,
    compute_rule_metrics,
)
from tierhouse.operators.schema import with_literal_columns
from tierhouse.session import run_in_parallel
from tierhouse.sources.files import FILE_LINEAGE_COLUMNS, Feed, with_file_lineage
from tierhouse.storage.lake import Lake
from tierhouse.storage.table import BatchId
from tierhouse.streaming.runner import run_foreach_batch

CLEAN_TABLE = "silver_core_transactions"
QUARANTINE_TABLE = "quarantine_core_transactions"
METRICS_TABLE = "core_transaction_rule_metrics"

# Merchant category codes by regulatory category; all others are "general".
CATEGORY_CODES = {
    "retail": ("5411", "5912", "5661"),
    "hospitality": ("5812", "5813"),
    "travel": ("4511", "7011"),
    "high_risk": ("5999", "6011"),
}


def rules(as_of: date) -> list[Rule]:
    """Return the data quality rules for a run on `as_of`. Rules without an explicit action drop failing rows."""
    is_null_or_parseable = (
        F.col("posting_date").isNull() | parse_date("posting_date").isNotNull()
    )
    return [
        Rule("readable_posting_date", is_null_or_parseable, "quarantine"),
        Rule("has_ingest_ts", "ingest_ts IS NOT NULL", "fail"),
        Rule("valid_transaction_id", "transaction_id IS NOT NULL"),
        Rule("valid_account_id", "account_id IS NOT NULL"),
        Rule("positive_amount", "amount > 0"),
        Rule("valid_currency", "length(currency_code) = 3"),
        Rule(
            "valid_mcc", F.col("merchant_category_code").rlike(r"\A[0-9]{4}\z"), "warn"
        ),
        Rule(
            "no_future_transactions",
            F.col("transaction_ts") <= timestamp_ntz_literal(as_of),
            "warn",
        ),
    ]


def clean_transactions(transactions: DataFrame, as_of: date) -> DataFrame:
    """Parse and categorise the transactions that pass the quality rules, preserving duplicates and lineage columns."""
    mcc = F.col("merchant_category_code")
    category = first_match(
        [(mcc.isin(*codes), name) for name, codes in CATEGORY_CODES.items()], "general"
    )
    return get_accepted_rows(transactions, rules(as_of)).select(
        "transaction_id",
        "account_id",
        "customer_id",
        "amount",
        F.upper("currency_code").alias("currency_code"),
        mcc,
        category.alias("mcc_category"),
        "transaction_ts",
        parse_date("posting_date").alias("posting_date"),
        "channel",
        F.upper("status").alias("status"),
        *(name for name in FILE_LINEAGE_COLUMNS if name in transactions.columns),
    )


def ingest(lake: Lake, transactions: Feed, as_of: date) -> DataFrame:
    """Ingest new files into the silver and quarantine tables, record rule metrics, and return the silver table.

    A batch that violates a `fail` rule aborts the run before any of its rows are written.
    """
    stream = with_file_lineage(transactions.stream())
    quality_rules = rules(as_of)
    table = lake.table(CLEAN_TABLE).create(clean_transactions(stream, as_of).schema)

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        enforce_rules(batch_df, quality_rules)
        metrics = with_literal_columns(
            compute_rule_metrics(batch_df, quality_rules), batch_no=batch_id.number
        )
        run_in_parallel(
            lake.spark,
            lambda: table.append(clean_transactions(batch_df, as_of), batch=batch_id),
            lambda: lake.table(QUARANTINE_TABLE).append(
                get_quarantined_rows(batch_df, quality_rules), batch=batch_id
            ),
            lambda: lake.table(METRICS_TABLE).append(metrics, batch=batch_id),
        )

    run_foreach_batch(stream, lake, CLEAN_TABLE, process_batch)
    return table.read()
