"""Audit queries over a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from tierhouse.functions.columns import alias_columns
from tierhouse.functions.scoring import first_match
from tierhouse.operators.dedup import duplicate_keys
from tierhouse.operators.joins import join_case_insensitive, find_orphan_keys
from tierhouse.operators.profiling import (
    find_case_variants,
    profile_columns,
    profile_key_skew,
    estimate_partition_skew,
)
from tierhouse.operators.schema import with_literal_columns, union_all
from tierhouse.sources.tables import load, load_all

# The column expected to uniquely identify a row in each table.
BUSINESS_KEYS = {
    "core_txns": "transaction_id",
    "card_auths": "transaction_id",
    "payment_events": "txn_id",
    "bank_customers": "customer_id",
}

# (child table, parent table, join key)
FOREIGN_KEYS = [
    ("core_txns", "bank_customers", "customer_id"),
    ("core_txns", "merchants", "merchant_id"),
    ("payment_events", "merchants", "merchant_id"),
    ("watch_events", "media_titles", "content_id"),
]


def table_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the core transactions: data type, nulls and summary statistics."""
    return profile_columns(load(spark, data_dir, "core_txns"))


def key_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the most frequent customer, merchant and channel keys, and their skew relative to the average."""
    return profile_key_skew(
        load(spark, data_dir, "core_txns"), ["customer_id", "merchant_id", "channel"]
    )


def partition_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the skew when the core transactions are split into 16 partitions by customer."""
    return estimate_partition_skew(
        load(spark, data_dir, "core_txns"), ["customer_id"], 16
    )


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate business keys and whether their rows are exact duplicates."""
    return union_all(
        with_literal_columns(
            duplicate_keys(load(spark, data_dir, table), [key]), table_name=table
        ).withColumnRenamed(key, "business_key")
        for table, key in BUSINESS_KEYS.items()
    )


def orphan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values that have no matching parent row."""
    return union_all(
        with_literal_columns(
            find_orphan_keys(*load_all(spark, data_dir, child, parent), key),
            link=f"{child}.{key}",
        ).withColumnRenamed(key, "orphan_key")
        for child, parent, key in FOREIGN_KEYS
    )


def case_variant_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchant names on statements that differ only by case."""
    return find_case_variants(load(spark, data_dir, "ledger_rows"), "merchant_name")


def case_insensitive_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join statement lines to merchants by case-insensitive name, and label each row with its match type."""
    statement_lines, merchants = load_all(spark, data_dir, "ledger_rows", "merchants")
    merchant_lookup = merchants.select(
        "merchant_id", *alias_columns(known_name="merchant_name")
    )
    match_type = first_match(
        [("known_name IS NULL", "NO_MATCH"), ("known_name = merchant_name", "EXACT")],
        "CASE_ONLY",
    )
    joined = join_case_insensitive(
        statement_lines, merchant_lookup, "merchant_name", "known_name", "left"
    )
    return joined.select(
        "source_file",
        "line_no",
        "merchant_id",
        "merchant_name",
        match_type.alias("comparison"),
    )
