"""Synthetic datasets sized by, or derived from, a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from tierhouse.functions.draws import RandomDraws
from tierhouse.plans import REPORTING_DATE
from tierhouse.plans.synthetic import bank, orders, payments
from tierhouse.sources.tables import load, load_all
from tierhouse.storage.lake import Lake, published

SAMPLE_FRACTION = 0.01


def synthetic_payments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate payments with the same row count as `core_txns`."""
    return payments.run(
        Lake.scratch(spark), load(spark, data_dir, "core_txns").count(), REPORTING_DATE
    )


def synthetic_bank_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate accounts for the bank's customers and return a year of transactions modeled on the real distribution."""
    lake = Lake.scratch(spark)
    profiles = bank.get_top_profiles(load(spark, data_dir, "core_txns"))
    accounts = lake.publish(
        "bronze_synthetic_accounts",
        bank.accounts(load(spark, data_dir, "bank_customers")),
    )
    return lake.publish(
        "bronze_synthetic_transactions",
        bank.transactions(accounts, profiles, REPORTING_DATE),
    )


def orders_scale_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale orders and order lines 10x, and return the orders with their line counts."""
    return orders.scale_out(
        Lake.scratch(spark), *load_all(spark, data_dir, "orders", "lineitem")
    )


def synthetic_skewed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate order lines with valid customer and product foreign keys that follow a power law."""
    sources = load_all(spark, data_dir, "orders", "customer", "part")
    return orders.publish_skewed_orders(Lake.scratch(spark), *sources, REPORTING_DATE)


def synthetic_dirty_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate order lines with known rates of outliers, negative totals, nulls, late rows and duplicates."""
    return orders.publish_dirty_lines(
        Lake.scratch(spark), load(spark, data_dir, "orders")
    )


def synthetic_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a CDC feed of order inserts, updates and deletes."""
    return published(
        "bronze_order_changes",
        orders.generate_order_changes(load(spark, data_dir, "orders")),
    )


def repeatable_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 1% sample of the orders, independent of partitioning."""
    return load(spark, data_dir, "orders").filter(
        RandomDraws("o_orderkey", seed=42).chance("sample", SAMPLE_FRACTION)
    )
