"""Payment queries over a directory of source tables."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.functions.dates import timestamp_ntz_literal
from tierhouse.operators.reconcile import (
    Layer,
    check_mart_health,
    reconcile,
    assert_expectations,
    has_same_rows,
)
from tierhouse.plans import REPORTING_DATE
from tierhouse.plans.maintenance.compaction import compact
from tierhouse.plans.payments import gate, job, marts, milestones, streams
from tierhouse.session import materialize
from tierhouse.sources.tables import load
from tierhouse.storage.lake import Lake
from tierhouse.streaming.replay import create_batched_feed, replay_with_restarts

LAST_FULL_LOAD = date(2025, 6, 20)
SOURCE_EXTRACT_DAY = date(2025, 6, 15)
INITIAL_LOAD_ROWS = 50_000


def _load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "payment_events")


def _arrived_before(cutoff: date) -> Column:
    return F.col("ingest_ts") < timestamp_ntz_literal(cutoff)


def _load_and_refresh_daily(lake: Lake, events: DataFrame) -> DataFrame:
    """Publish the daily table as of the last full load, then refresh its lookback window."""
    initial_metrics = marts.build_daily_metrics(
        marts.current_payments(events.filter(_arrived_before(LAST_FULL_LOAD)))
    )
    lake.publish(job.DAILY_TABLE, initial_metrics, cluster_by=["event_date"])
    return job.rebuild_window(lake, events, job.recent_dates_filter(REPORTING_DATE))


def payments_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full job and return counts, volume and decline rate by day, merchant and currency."""
    return job.run(Lake.scratch(spark), _load_events(spark, data_dir))


def payment_batch_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the valid batches and return the validation result for every batch."""
    lake = Lake.scratch(spark)
    return gate.with_published_row_count(
        lake, gate.load_batches(lake, _load_events(spark, data_dir))
    )


def payment_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the events out of order, with a restart, and return the current payments."""
    return replay_with_restarts(
        _load_events(spark, data_dir),
        partial(streams.track_current_payments, Lake.scratch(spark)),
    )


def payment_change_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the changes from three micro-batches into files sorted by date and return the current payments."""
    lake = Lake.scratch(spark)
    before = streams.track_current_payments(
        lake, create_batched_feed(_load_events(spark, data_dir), 3)
    )
    after = compact(lake, streams.LIVE_TABLE, ["event_date", "merchant_id"])
    assert_expectations(compaction_changes_no_row=has_same_rows(before, after))
    return after


def payment_dedup_late_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the events in ingestion order, with a restart, and return the deduplicated on-time events."""
    append = partial(streams.append_distinct_events, Lake.scratch(spark))
    return replay_with_restarts(
        _load_events(spark, data_dir), append, in_order_of="ingest_ts"
    )


def payment_window_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the last 14 days of the daily table twice to verify idempotency, and return the table."""
    lake = Lake.scratch(spark)
    events = _load_events(spark, data_dir)
    date_filter = job.recent_dates_filter(REPORTING_DATE)
    first_run = _load_and_refresh_daily(lake, events)
    second_run = job.rebuild_window(lake, events, date_filter)
    assert_expectations(
        a_second_rebuild_changes_nothing=has_same_rows(
            first_run.filter(date_filter), second_run.filter(date_filter)
        )
    )
    return second_run.select(
        *job.DAILY_KEYS,
        "txn_count",
        "total_amount",
        "declined_count",
        date_filter.alias("rebuilt"),
    )


def mart_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates where late events have caused the daily table to drift from its detail rows."""
    events = _load_events(spark, data_dir)
    return marts.detect_daily_drift(
        _load_and_refresh_daily(Lake.scratch(spark), events), events
    )


def payment_health_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row health summary of the daily table: row count, duplicate keys and drift."""
    events = _load_events(spark, data_dir)
    daily = _load_and_refresh_daily(Lake.scratch(spark), events)
    return check_mart_health(
        Layer(daily, job.DAILY_KEYS), marts.detect_daily_drift(daily, events)
    )


def payment_status_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approvals, declines, reviews and volume by day and currency, using valid batches only."""
    payments = marts.current_payments(
        gate.filter_valid_batches(_load_events(spark, data_dir))
    )
    return marts.build_status_trend(marts.build_daily_metrics(payments))


def payment_currency_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment count and volume per currency from the daily table written by the payments job."""
    return marts.compute_currency_totals(payments_daily_job(spark, data_dir))


def payment_mix_by_processor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly payment mix by merchant category and processor."""
    return marts.build_processor_mix(
        _load_events(spark, data_dir), load(spark, data_dir, "merchants")
    )


def payment_top_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return top merchants, top accounts by decline rate, latest payments and large declined or in-review payments."""
    payments = marts.current_payments(_load_events(spark, data_dir))
    projected = payments.select(
        "txn_id", "account_id", "merchant_id", "event_ts", "amount", "status"
    )
    return marts.build_top_lists(materialize(projected))


def payment_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the payments in the source extract against the loaded payments."""
    events = _load_events(spark, data_dir)
    extract = marts.current_payments(events.filter(_arrived_before(SOURCE_EXTRACT_DAY)))
    return reconcile(
        extract,
        marts.current_payments(gate.filter_valid_batches(events)),
        ["txn_id"],
        ["amount", "status"],
    )


def payment_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's first-seen, review and decision timestamps after a full and an incremental load."""
    table = Lake.scratch(spark).table("gold_payment_milestones")
    events = _load_events(spark, data_dir)
    milestones.upsert_milestones(table, events.filter(_arrived_before(LAST_FULL_LOAD)))
    milestones.upsert_milestones(table, events.filter(~_arrived_before(LAST_FULL_LOAD)))
    return table.read().drop("last_seen_at")


def ordered_initial_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the payments, ordered by event time, into an initial and an incremental load."""
    return marts.split_initial_load(_load_events(spark, data_dir), INITIAL_LOAD_ROWS)
