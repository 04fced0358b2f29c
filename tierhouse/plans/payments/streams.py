"""Payment tables maintained by streaming queries."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame

from tierhouse.plans.payments.marts import with_event_date
from tierhouse.sources.files import Feed
from tierhouse.storage.lake import Lake
from tierhouse.streaming.dedup import deduplicate_stream
from tierhouse.streaming.sinks import append_flows, append_updates, upsert_stream

LIVE_TABLE = "silver_live_payments"
MAX_LATENESS = timedelta(days=90)

# Include `status` so that a later status update to a payment is not dropped as a duplicate.
EVENT_DEDUP_KEYS = ["txn_id", "event_ts", "account_id", "amount", "status"]

COMBINED_SCHEMA = """
    flow string, txn_id string, account_id string, event_ts timestamp_ntz, amount decimal(18,2), status string,
    ingest_ts timestamp_ntz"""


def track_current_payments(lake: Lake, events: Feed) -> DataFrame:
    """Upsert the latest record for each payment by `ingest_ts`, regardless of file arrival order."""
    return upsert_stream(
        with_event_date(events.stream()), lake, LIVE_TABLE, ["txn_id"], ["ingest_ts"]
    )


def append_distinct_events(lake: Lake, events: Feed) -> DataFrame:
    """Deduplicate and append events that are at most 90 days late. Files must arrive in `ingest_ts` order."""
    deduplicated = deduplicate_stream(
        events.stream(), EVENT_DEDUP_KEYS, "event_ts", "ingest_ts", MAX_LATENESS
    )
    return append_updates(deduplicated, lake, "silver_distinct_payment_events")


def combine_sources(lake: Lake, sources: Mapping[str, DataFrame]) -> DataFrame:
    """Append streams from several source systems to one table, allowing reordered or missing columns."""
    return append_flows(sources, lake, "bronze_combined_payments", COMBINED_SCHEMA)
