"""Run streaming queries against a lake.

Unless the lake sets a trigger interval, a query processes the available data and stops, which suits scheduled jobs.
Its checkpoint is stored in the lake under the query name, so the next run resumes exactly where this one ended.
"""

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tierhouse.session import temporary_scratch
from tierhouse.sources.files import Feed
from tierhouse.storage.lake import Lake
from tierhouse.storage.table import BatchId

log = logging.getLogger(__name__)

DEFAULT_TRIGGER_INTERVAL = "30 seconds"

BatchHandler = Callable[[DataFrame, BatchId], None]


class BatchProgress(NamedTuple):
    """Micro-batch metrics. Spark counts rows per scan, so a batch written to two tables counts each row twice."""

    batch: int
    rows: int
    rows_per_second: float


def start_query(writer: DataStreamWriter, lake: Lake, name: str) -> StreamingQuery:
    """Start a query, or resume it from its checkpoint, without blocking."""
    writer = (
        writer.trigger(processingTime=lake.every)
        if lake.every
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", lake.path(f"_checkpoints/{name}")
    ).start()


def run_query(writer: DataStreamWriter, lake: Lake, name: str) -> list[BatchProgress]:
    """Run a query until it terminates, then log and return the progress of its most recent batches."""
    query = start_query(writer, lake, name)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    batches = [
        BatchProgress(
            progress.batchId, progress.numInputRows, progress.processedRowsPerSecond
        )
        for progress in query.recentProgress
    ]
    for batch in batches:
        log.info("%s: batch %s scanned %s rows at %s rows/s", name, *batch)
    return batches


def create_batch_writer(
    stream: DataFrame, name: str, handler: BatchHandler, mode: str = "append"
) -> DataStreamWriter:
    """Create a writer that calls `handler` on each micro-batch and then cleans up its intermediate results.

    Spark retries the last batch after a failure. For exactly-once semantics, the handler should pass its `BatchId`
    to every table write.
    """

    def handle_batch(batch_df: DataFrame, batch_number: int) -> None:
        # Batch numbers reset with a new checkpoint, but the query ID changes too, which keeps the BatchId unique.
        query_id = stream.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with temporary_scratch():
            handler(batch_df, BatchId(f"{name}/{query_id}", batch_number))

    return stream.writeStream.outputMode(mode).foreachBatch(handle_batch)


def run_foreach_batch(
    stream: DataFrame,
    lake: Lake,
    name: str,
    handler: BatchHandler,
    mode: str = "append",
) -> list[BatchProgress]:
    """Build a writer with `create_batch_writer` and run it as the query `name`."""
    return run_query(create_batch_writer(stream, name, handler, mode), lake, name)


def append_to_folder(
    stream: DataFrame, lake: Lake, name: str, partition_by: Sequence[str] = ()
) -> Feed:
    """Append a stream to a Parquet folder exactly once using Spark's file sink, and return the folder as a feed."""
    writer = stream.writeStream.format("parquet").option("path", lake.path(name))
    run_query(writer.partitionBy(*partition_by) if partition_by else writer, lake, name)
    return Feed(lake.spark, lake.path(name), stream.schema)
