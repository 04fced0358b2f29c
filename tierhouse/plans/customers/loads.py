"""Batch loads of the customer feed into tables that hold one row per customer."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.columns import is_true, alias_columns, present
from tierhouse.functions.dates import timestamp_ntz_literal
from tierhouse.operators.cdc import normalize_operation
from tierhouse.operators.dedup import keep_latest
from tierhouse.operators.dimensions import load_scd3
from tierhouse.operators.merge import Merge, count_merge_actions
from tierhouse.operators.schema import with_literal_columns
from tierhouse.plans.customers.history import CUSTOMER_CHANGES
from tierhouse.storage.lake import Lake
from tierhouse.storage.table import BatchId

CURRENT_TABLE = "silver_customers"
AUDIT_TABLE = "customer_merge_audit"
CITY_TABLE = "gold_customer_cities"

# Stale changes are ignored. Deletes also apply on equal timestamps, and unknown operation codes can only insert.
GUARDED_MERGE = Merge(
    ["customer_id"],
    insert_when="NOT source.operation <=> 'DELETE'",
    update_when="source.operation != 'DELETE' AND source.updated_at > target.updated_at",
    delete_when="source.operation = 'DELETE' AND source.updated_at >= target.updated_at",
)


def _get_latest_changes(changes: DataFrame) -> DataFrame:
    return keep_latest(changes, ["customer_id"], ["last_updated_ts", "ingest_ts"])


def merge_batch(
    lake: Lake, changes: DataFrame, batch_no: int, *, audit: bool = True
) -> None:
    """Merge each customer's latest change in the batch into the current table. Idempotent per `batch_no`.

    Audit metrics are written first, so a retry after a crash between the two writes only has to run the merge.
    """
    source = _get_latest_changes(changes).select(
        "customer_id",
        "first_name",
        "last_name",
        "email",
        "customer_segment",
        "kyc_status",
        "annual_income",
        *alias_columns(
            updated_at="last_updated_ts",
            batch_no=F.lit(batch_no),
            operation=normalize_operation("operation_type"),
        ),
    )
    batch_id = BatchId("customer_feed", batch_no)
    target = lake.table(CURRENT_TABLE).create(source.drop("operation").schema)
    if audit:
        counts = count_merge_actions(GUARDED_MERGE.plan(target.read(), source))
        metrics = counts.selectExpr(
            "inserted + updated + deleted + ignored AS source_rows", "*"
        )
        lake.table(AUDIT_TABLE).append(
            with_literal_columns(metrics, batch_no=batch_no), batch=batch_id
        )
    GUARDED_MERGE.into(target, source, batch=batch_id)


def load_cities(lake: Lake, changes: DataFrame, load_date: date) -> None:
    """Load each customer's latest city ingested before `load_date`, retaining the previous city (SCD Type 3)."""
    ingested = changes.filter(F.col("ingest_ts") < timestamp_ntz_literal(load_date))
    city_changes = ingested.filter(
        present("city") & ~is_true(CUSTOMER_CHANGES.delete_when)
    )
    source = _get_latest_changes(city_changes).select("customer_id", "city")
    load_scd3(lake.table(CITY_TABLE), source, ["customer_id"], "city", load_date)
