"""Daily payments batch job."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.operators.joins import semi_join
from tierhouse.operators.quality import Rule, enforce_rules
from tierhouse.operators.reconcile import Layer, assert_expectations, validate_layers
from tierhouse.plans.payments import gate, marts
from tierhouse.session import run_in_parallel
from tierhouse.storage.lake import Lake
from tierhouse.storage.layout import build_isin_filter, build_range_filter
from tierhouse.storage.table import Table
from tierhouse.streaming.sinks import upsert_latest

CURRENT_TABLE = "silver_payments"
DAILY_TABLE = "gold_daily_payments"
DAILY_KEYS = ["event_date", "merchant_id", "currency"]
DAILY_RULES = [
    Rule("rate_is_a_share", "decline_rate BETWEEN 0 AND 1", "fail"),
    Rule(
        "verdicts_add_up",
        "approved_count + declined_count + review_count = txn_count",
        "fail",
    ),
]


def run(lake: Lake, events: DataFrame) -> DataFrame:
    """Load the valid batches in `events`, update the affected payments and dates, and return the full daily table.

    Every stage is idempotent and processes all of the incoming batches' rows in the raw table, not just newly inserted
    ones, so rerunning with the same input recovers from a partial failure.
    """
    batch_results = gate.load_batches(lake, marts.with_event_date(events))
    raw = lake.read(gate.RAW_TABLE)
    current = lake.table(CURRENT_TABLE)
    daily = lake.table(DAILY_TABLE)
    if current.exists() and not _has_rejected_batch_rows(current, batch_results):
        accepted = gate.read_stored_batches(lake, batch_results)
        upsert_latest(current, accepted, ["txn_id"], ["ingest_ts"])
        date_filter = _affected_dates_filter(raw, accepted)
        daily.replace_days(
            "event_date", date_filter, marts.build_daily_metrics(current.read())
        )
    else:
        # Publish daily metrics while payments are still staged, so a retry after a failure in between rebuilds both.
        current.overwrite(
            marts.current_payments(raw), check=partial(_publish_daily_metrics, lake)
        )
        date_filter = F.lit(True)
    _validate(
        lake, *(df.filter(date_filter) for df in (raw, current.read(), daily.read()))
    )
    return daily.read()


def _publish_daily_metrics(lake: Lake, payments: DataFrame) -> None:
    lake.publish(
        DAILY_TABLE, marts.build_daily_metrics(payments), cluster_by=["event_date"]
    )


def _has_rejected_batch_rows(current: Table, batch_results: DataFrame) -> bool:
    """Return whether the payments table contains rows from a batch that is now rejected."""
    rejected = batch_results.filter("NOT published")
    candidates = current.written_since().filter(
        build_range_filter(rejected, "batch_id")
    )
    return not semi_join(candidates, rejected, ["batch_id"]).isEmpty()


def _affected_dates_filter(raw: DataFrame, incoming: DataFrame) -> Column:
    """Build a filter on all past and current dates of the incoming payments, since a correction can change the date."""
    return build_isin_filter(
        semi_join(
            raw.filter(build_range_filter(incoming, "txn_id")), incoming, ["txn_id"]
        ),
        "event_date",
    )


def _validate(lake: Lake, raw: DataFrame, current: DataFrame, daily: DataFrame) -> None:
    layers = {
        "bronze": Layer(raw, ["txn_id"], "amount"),
        "silver": Layer(current, ["txn_id"], "amount"),
        "gold": Layer(daily, DAILY_KEYS, "total_amount"),
    }
    (bronze, silver, gold), *_ = run_in_parallel(
        lake.spark,
        lambda: validate_layers(lake, "payments", **layers),
        lambda: gate.reject_defects(current),
        lambda: enforce_rules(daily, DAILY_RULES),
    )
    assert_expectations(
        each_payment_is_stored_once=silver.duplicate_keys == 0
        and silver.row_count <= bronze.row_count,
        each_day_merchant_and_currency_has_one_row=gold.duplicate_keys == 0,
        daily_totals_add_up_to_the_payments=gold.amount_delta == 0,
    )


def recent_dates_filter(as_of: date, lookback_days: int = 14) -> Column:
    """Build a filter for the lookback window in which late events and status updates are still expected."""
    return F.col("event_date") >= as_of - timedelta(days=lookback_days)


def rebuild_window(lake: Lake, events: DataFrame, date_filter: Column) -> DataFrame:
    """Recompute the dates matching `date_filter` and return the daily table. Files for other dates are not rewritten."""
    daily = lake.table(DAILY_TABLE)
    daily.replace_days(
        "event_date",
        date_filter,
        marts.build_daily_metrics(marts.current_payments(events)),
    )
    return daily.read()
