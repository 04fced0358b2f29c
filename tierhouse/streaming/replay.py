"""Replay a stored table, unchanged, through a streaming job for backfills and test runs.

Rows are split into deliveries by the timestamp column `in_order_of`. If it is not set, rows are distributed by
hash, so that changes to the same key arrive out of order.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import replace
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierhouse.functions.columns import is_true
from tierhouse.functions.dates import epoch_micros
from tierhouse.session import new_scratch_path
from tierhouse.sources.files import Feed, has_line_breaks

Result = TypeVar("Result")


def replay_with_restarts(
    df: DataFrame,
    job: Callable[[Feed], Result],
    deliveries: int = 2,
    *,
    in_order_of: str | None = None,
    file_format: str = "parquet",
) -> Result:
    """Write `df` in several deliveries, rerun `job` after each to force a restart, and return its last result."""
    for feed in _write_deliveries(df, deliveries, in_order_of, file_format):
        result = job(feed)
    return result


def replay_live(
    df: DataFrame, start_stream: Callable[[Feed], StreamingQuery], deliveries: int = 3
) -> None:
    """Start a single query, write each delivery once the previous one is processed, and stop after the last."""
    query = None
    try:
        for feed in _write_deliveries(df, deliveries, None, "parquet"):
            query = query or start_stream(feed)
            # The first call can return early if a file listing started before the delivery was fully written.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        if query:
            query.stop()


def create_batched_feed(df: DataFrame, num_batches: int = 2) -> Feed:
    """Write `df` as a feed that a single streaming run reads in up to `num_batches` micro-batches."""
    feed = replay_with_restarts(df, lambda landed_feed: landed_feed, num_batches)
    files_per_batch = max(1, math.ceil(len(feed.read().inputFiles()) / num_batches))
    return replace(feed, options={"maxFilesPerTrigger": str(files_per_batch)})


def _write_deliveries(
    df: DataFrame, deliveries: int, in_order_of: str | None, file_format: str
) -> Iterator[Feed]:
    landing_path = new_scratch_path(df.sparkSession, "landing")
    line_breaks = file_format == "csv" and has_line_breaks(df)
    feed = Feed(
        df.sparkSession, landing_path, df.schema, file_format, line_breaks=line_breaks
    )
    delivery_index = (
        _assign_delivery_by_time(df, in_order_of, deliveries)
        if in_order_of
        else F.pmod(F.xxhash64(*df.columns), deliveries)
    )
    for index in range(deliveries):
        yield feed.land(df.filter(delivery_index == index) if deliveries > 1 else df)


def _assign_delivery_by_time(
    df: DataFrame, timestamp_col: str, deliveries: int
) -> Column:
    micros = epoch_micros(timestamp_col)
    probabilities = [index / deliveries for index in range(1, deliveries)]
    quantiles = df.select(micros.alias("micros")).approxQuantile(
        "micros", probabilities, 0.01
    )
    return sum(
        (is_true(micros > int(quantile)).cast("int") for quantile in quantiles),
        F.lit(0),
    )
