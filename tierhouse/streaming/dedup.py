"""Streaming event deduplication, with state bounded by the allowed lateness."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.dates import epoch_micros
from tierhouse.operators.aggregates import summarize


def deduplicate_stream(
    stream_df: DataFrame,
    keys: Sequence[str],
    event_time: str,
    arrival_time: str,
    allowed_lateness: timedelta,
) -> DataFrame:
    """Deduplicate events that arrive within `allowed_lateness`, returning only the `keys` columns.

    `keys` must include `event_time`, and batches must arrive in `arrival_time` order. An event's state is evicted once
    any duplicate would be dropped as late. The result must be written in update mode, as `append_updates` does.
    """
    lateness_seconds = int(allowed_lateness.total_seconds())

    def with_watermark(df: DataFrame, time_column: str) -> DataFrame:
        # Spark drops rows exactly on the watermark. Add a second to keep rows that are exactly `allowed_lateness` late.
        timestamp = F.timestamp_micros(epoch_micros(time_column))
        return df.withColumn("_instant", timestamp).withWatermark(
            "_instant", f"{lateness_seconds + 1} seconds"
        )

    on_time_df = stream_df.filter(
        f"{arrival_time} <= {event_time} + INTERVAL {lateness_seconds} SECONDS"
    ).select(*keys)
    # A single future-dated event would advance the watermark past on-time events. Spark uses the minimum watermark in
    # a query, so this second watermark on arrival time caps it without adding any rows.
    arrival_watermark_df = with_watermark(
        stream_df.select(arrival_time).dropna(), arrival_time
    ).filter("_instant IS NULL")
    events_df = with_watermark(on_time_df, event_time).unionByName(
        arrival_watermark_df.select("_instant"), allowMissingColumns=True
    )
    # `dropDuplicates` would send all duplicates of an event to one task; partial aggregation combines them pre-shuffle.
    # In a stream, `current_timestamp` is the micro-batch time, so an event is new if it has only one batch timestamp.
    timestamped_df = events_df.withColumn("_batch", F.current_timestamp())
    aggregated_df = summarize(
        timestamped_df, events_df.columns, _is_new="min(_batch) = max(_batch)"
    )
    return aggregated_df.filter("_is_new").select(*keys)
