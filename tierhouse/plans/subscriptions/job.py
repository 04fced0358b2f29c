"""Streaming upsert of subscriptions, and the downstream recurring revenue job."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tierhouse.plans.subscriptions import marts
from tierhouse.sources.files import Feed
from tierhouse.storage.lake import Lake
from tierhouse.storage.table import BatchId
from tierhouse.streaming.runner import (
    DEFAULT_TRIGGER_INTERVAL,
    create_batch_writer,
    run_query,
    start_query,
)
from tierhouse.streaming.sinks import upsert_latest

CURRENT_TABLE = "silver_subscriptions"
REVENUE_TABLE = "gold_recurring_revenue"


def start(
    lake: Lake,
    versions: Feed,
    as_of: date,
    trigger_interval: str = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Upsert the latest version of each subscription, polling for new files every `trigger_interval` until stopped.

    A restarted query resumes from its checkpoint. The stored `churn_flag` is evaluated at `as_of`.
    """
    return start_query(
        _create_upsert_writer(lake, versions, as_of),
        Lake(lake.spark, lake.root, trigger_interval),
        CURRENT_TABLE,
    )


def run(lake: Lake, versions: Feed, as_of: date) -> DataFrame:
    """Upsert all available subscription versions, then rebuild and return monthly recurring revenue."""
    run_query(_create_upsert_writer(lake, versions, as_of), lake, CURRENT_TABLE)
    return lake.publish(
        REVENUE_TABLE, marts.compute_recurring_revenue(lake.read(CURRENT_TABLE), as_of)
    )


def _create_upsert_writer(lake: Lake, versions: Feed, as_of: date) -> DataStreamWriter:
    flagged_stream = marts.with_churn_flag(versions.stream(), as_of)
    table = lake.table(CURRENT_TABLE).create(flagged_stream.schema)

    def upsert_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        upsert_latest(table, batch_df, marts.KEYS, marts.VERSION_ORDER, batch_id)

    return create_batch_writer(flagged_stream, CURRENT_TABLE, upsert_batch)
