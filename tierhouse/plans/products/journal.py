"""Read the product CDC journal. Changes are ordered by `change_seq`, as source timestamps are often backdated."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.columns import alias_columns
from tierhouse.functions.dates import truncate_to_day, timestamp_ntz_literal
from tierhouse.functions.measures import widen_decimal
from tierhouse.operators.cdc import ChangeFeed
from tierhouse.operators.dedup import keep_latest
from tierhouse.operators.scans import RunningSum
from tierhouse.operators.windows import GroupWindows

KEYS = ["product_id"]
ROW_OPERATIONS = ("I", "U", "D")
TRUNCATE = "T"

PRODUCT_CHANGES = ChangeFeed(
    keys=KEYS,
    sequence="change_seq",
    arrival=["ingest_ts"],
    delete_when="op = 'D'",
    attributes=["product_name", "category", "price", "is_active"],
)

LISTING_CHANGES = replace(
    PRODUCT_CHANGES,
    keys=["category", "product_id"],
    attributes=["product_name", "price", "is_active", "change_seq"],
    truncate_when=f"op = '{TRUNCATE}'",
)


def filter_row_changes(journal: DataFrame) -> DataFrame:
    """Return inserts, updates and deletes, dropping rows with any other operation code."""
    return journal.filter(F.col("op").isin(*ROW_OPERATIONS))


def filter_arrived_before(journal: DataFrame, cutoff_date: date) -> DataFrame:
    return journal.filter(F.col("ingest_ts") < timestamp_ntz_literal(cutoff_date))


def get_snapshot_before(journal: DataFrame, cutoff_date: date) -> DataFrame:
    """Return the catalogue snapshot built from changes ingested before `cutoff_date`."""
    return PRODUCT_CHANGES.current(
        filter_arrived_before(filter_row_changes(journal), cutoff_date)
    )


def get_current_listings(journal: DataFrame) -> DataFrame:
    """Return the current products per category. A truncate (`T`) discards all changes up to its sequence number."""
    is_listing_change = (
        F.col("op").isin(*ROW_OPERATIONS) & F.col("category").isNotNull()
    )
    return LISTING_CHANGES.current(
        journal.filter(is_listing_change | (F.col("op") == TRUNCATE))
    )


def compute_running_totals(journal: DataFrame) -> DataFrame:
    """Deduplicate changes and compute a running total of prices per product, ordered by `change_seq`."""
    changes = keep_latest(journal, ["change_seq"], ["ingest_ts"]).select(
        "change_seq",
        "product_id",
        *alias_columns(
            snapshot_date=truncate_to_day("change_ts"), daily_change="price"
        ),
    )
    product_windows = GroupWindows.over(changes, KEYS, derived_from=journal).ordered_by(
        "change_seq"
    )
    totals = product_windows.scan(running_total=RunningSum("daily_change")).rows()
    return totals.withColumn("running_total", widen_decimal("running_total"))
