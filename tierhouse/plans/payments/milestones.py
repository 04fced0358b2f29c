"""Accumulating snapshot with one row per payment. Milestone timestamps are populated as events arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.columns import alias_columns
from tierhouse.functions.dates import elapsed_units
from tierhouse.operators.aggregates import summarize
from tierhouse.operators.joins import semi_join
from tierhouse.storage.table import Table

# Each milestone is the earliest `ingest_ts` among the events that match its condition.
MILESTONES = {
    "first_seen_at": "true",
    "review_at": "status = 'REVIEW'",
    "approved_at": "status = 'APPROVED'",
    "declined_at": "status = 'DECLINED'",
}


def _events_to_snapshots(events: DataFrame) -> DataFrame:
    """Convert each event to a snapshot row that reflects only that event."""
    milestone_exprs = {
        name: f"if({condition}, ingest_ts, NULL)"
        for name, condition in MILESTONES.items()
    }
    return events.select(
        "txn_id",
        *alias_columns(
            **milestone_exprs, current_status="status", last_seen_at="ingest_ts"
        ),
    )


def _merge_snapshots(snapshots: DataFrame) -> DataFrame:
    payments = summarize(
        snapshots,
        ["txn_id"],
        **{name: F.min(name) for name in MILESTONES},
        current_status="max_by(current_status, last_seen_at)",
        last_seen_at="max(last_seen_at)",
    )
    decided_at = F.least("approved_at", "declined_at")
    review_seconds = F.when(
        decided_at >= F.col("review_at"),
        elapsed_units("review_at", decided_at, "1 SECOND"),
    )
    return payments.withColumn("review_seconds", review_seconds)


def upsert_milestones(table: Table, events: DataFrame) -> None:
    """Merge events into the payment snapshots. The upsert is idempotent and handles out-of-order loads."""
    snapshots = _events_to_snapshots(events)
    if table.exists():
        snapshots = (
            semi_join(table.read(), events, ["txn_id"])
            .drop("review_seconds")
            .unionByName(snapshots)
        )
    table.upsert(_merge_snapshots(snapshots), ["txn_id"])
