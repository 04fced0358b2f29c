"""Jobs that maintain the product tables."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.columns import alias_columns
from tierhouse.operators.aggregates import summarize
from tierhouse.operators.dedup import keep_latest
from tierhouse.operators.dimensions import load_scd2
from tierhouse.operators.merge import (
    ACTION_COLUMN,
    Merge,
    any_column_changed,
    count_merge_actions,
    get_merged_rows,
)
from tierhouse.plans.products.journal import (
    KEYS,
    PRODUCT_CHANGES,
    filter_row_changes,
    get_snapshot_before,
)
from tierhouse.session import run_in_parallel
from tierhouse.storage.lake import Lake

DIMENSION_TABLE = "silver_products"
RUN_LOG_TABLE = "product_capture_runs"
HISTORY_TABLE = "gold_product_history"
CATALOGUE_TABLE = "gold_product_catalogue"
SYNC_AUDIT_TABLE = "product_sync_audit"

# Columns owned by the source system. Names and categories are curated in the catalogue and are never overwritten.
SOURCE_OWNED_COLUMNS = ["price", "is_active"]

_CDC_MERGE = Merge(
    KEYS, insert_when="source.last_op != 'D'", delete_when="source.last_op = 'D'"
)
_SYNC_MERGE = Merge(
    KEYS,
    update_when=any_column_changed(SOURCE_OWNED_COLUMNS),
    update={name: f"source.{name}" for name in SOURCE_OWNED_COLUMNS},
    delete_missing=True,
)


def capture_changes(lake: Lake, journal: DataFrame) -> DataFrame:
    """Merge journal rows above the run log's watermark into the product dimension, and return the dimension.

    The watermark advances only after the merge. If a run fails between the two steps, the next run replays the same
    rows, which is safe because the merge is idempotent.
    """
    dimension = lake.table(DIMENSION_TABLE)
    run_log = lake.table(RUN_LOG_TABLE)
    watermark = (
        run_log.read().agg(F.max("watermark")).first()[0] if run_log.exists() else None
    )
    new_changes = filter_row_changes(
        journal
        if watermark is None
        else journal.filter(F.col("change_seq") > watermark)
    )
    latest_changes = keep_latest(new_changes, KEYS, ["change_seq", "ingest_ts"]).select(
        *KEYS,
        *PRODUCT_CHANGES.attributes,
        *alias_columns(last_updated_ts="change_ts", last_op="op"),
        "change_seq",
    )
    _CDC_MERGE.into(dimension, latest_changes)
    new_watermark = F.coalesce(F.max("change_seq"), F.lit(watermark))
    lake.log(
        RUN_LOG_TABLE,
        summarize(new_changes, watermark=new_watermark, journal_rows="count(*)"),
    )
    return dimension.read()


def load_history(lake: Lake, journal: DataFrame, load_date: date) -> DataFrame:
    """Load the catalogue snapshot as of the start of `load_date` into the SCD Type 2 history, and return the history."""
    table = lake.table(HISTORY_TABLE)
    load_scd2(
        table, get_snapshot_before(journal, load_date), KEYS, load_date, "product_sk"
    )
    return table.read()


def sync_snapshot(lake: Lake, snapshot: DataFrame) -> DataFrame:
    """Sync the stored catalogue with a full snapshot, and return every product with its `sync_action`."""
    catalogue = lake.table(CATALOGUE_TABLE).create(snapshot.schema)
    merge_plan = lake.publish(
        "product_sync_actions", _SYNC_MERGE.plan(catalogue.read(), snapshot)
    )
    counts = count_merge_actions(merge_plan).withColumnRenamed("ignored", "unchanged")
    run_in_parallel(
        lake.spark,
        lambda: catalogue.overwrite(get_merged_rows(merge_plan)),
        lambda: lake.log(SYNC_AUDIT_TABLE, counts),
    )
    return merge_plan.select(
        *KEYS, F.col(ACTION_COLUMN).alias("sync_action"), *PRODUCT_CHANGES.attributes
    )
