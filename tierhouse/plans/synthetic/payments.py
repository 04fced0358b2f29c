"""Synthetic payments at any scale, skewed so that one payment type is a hot key with 40% of the rows."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.functions.columns import alias_columns
from tierhouse.functions.draws import RandomDraws
from tierhouse.functions.keys import padded_key
from tierhouse.operators.quality import Rule, with_constraints
from tierhouse.operators.schema import numbers, with_lineage
from tierhouse.storage.lake import Lake

PAYMENT_TYPE_COUNT = 10_000
HOT_KEY_FRACTION = 0.4
DATE_RANGE = (date(2025, 1, 1), date(2026, 1, 1))

# Sampling weights in percent.
CURRENCY_WEIGHTS = {"USD": 70, "EUR": 15, "GBP": 10, "JPY": 5}
STATUS_WEIGHTS = {"COMPLETED": 70, "PENDING": 15, "FAILED": 10, "REVERSED": 5}
METHOD_WEIGHTS = {"card": 50, "bank_transfer": 25, "wallet": 20, "direct_debit": 5}

CONSTRAINTS = [
    Rule("positive_amount", "amount > 0", "fail"),
    Rule("known_currency", f"currency IN {tuple(CURRENCY_WEIGHTS)}", "fail"),
    Rule("known_status", f"status IN {tuple(STATUS_WEIGHTS)}", "fail"),
]


def generate_payment_types(spark: SparkSession) -> DataFrame:
    """Generate the dimension table referenced by `payment_type_id`."""
    draws = RandomDraws("id")
    return numbers(spark, PAYMENT_TYPE_COUNT).select(
        F.col("id").alias("payment_type_id"),
        *alias_columns(
            method=draws.weighted("method", METHOD_WEIGHTS),
            processor=padded_key("PROCESSOR-", draws.integer("processor", 1, 20), 2),
        ),
    )


def payments(spark: SparkSession, row_count: int) -> DataFrame:
    """Generate payments numbered from 0 to `row_count` - 1."""
    draws = RandomDraws("id")
    return numbers(spark, row_count).select(
        alias_columns(
            transaction_id=padded_key("TXN-", "id", 10),
            payment_type_id=draws.skewed_id(
                "type", PAYMENT_TYPE_COUNT, HOT_KEY_FRACTION
            ),
            amount=draws.amount("amount", Decimal("0.50"), Decimal("9999.99")),
            currency=draws.weighted("currency", CURRENCY_WEIGHTS),
            status=draws.weighted("status", STATUS_WEIGHTS),
            transaction_ts=draws.timestamp("time", *DATE_RANGE),
        )
    )


def run(lake: Lake, row_count: int, as_of: date) -> DataFrame:
    """Publish payment types and `row_count` payments; return the payments. A constraint violation aborts the write."""
    payments_df = payments(lake.spark, row_count)
    published_df, _ = lake.publish_all(
        bronze_synthetic_payments=with_lineage(
            with_constraints(payments_df, CONSTRAINTS), "generator", as_of
        ),
        bronze_payment_types=generate_payment_types(lake.spark),
    )
    return published_df.select(payments_df.columns)
