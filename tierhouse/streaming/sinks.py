"""Streaming sinks that keep tables up to date. Table contents do not depend on micro-batch boundaries."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierhouse.operators.cdc import ChangeFeed
from tierhouse.operators.dedup import keep_latest
from tierhouse.operators.joins import semi_join
from tierhouse.operators.schema import create_empty_df
from tierhouse.session import run_in_parallel, materialize
from tierhouse.storage.lake import Lake
from tierhouse.storage.layout import build_isin_filter, cluster_rows
from tierhouse.storage.table import BatchId, Table
from tierhouse.streaming.runner import run_foreach_batch

NUM_KEY_BUCKETS = 32

_BUCKET_COLUMN = "_bucket"


def upsert_latest(
    table: Table,
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    batch_id: BatchId | None = None,
) -> None:
    """Upsert `df`, keeping the latest row per key by `order_by` across existing and incoming rows.

    Only the deduplicated input is written and no existing data is read, so the cost does not grow with the table.
    """
    table.upsert(
        keep_latest(df, keys, order_by), keys, order_by=order_by, batch=batch_id
    )


def upsert_stream(
    stream: DataFrame,
    lake: Lake,
    name: str,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Upsert a stream into a current-state table. An older record never overwrites a newer one."""
    table = lake.table(name).create(stream.schema)
    run_foreach_batch(
        stream,
        lake,
        name,
        lambda batch_df, batch_id: upsert_latest(
            table, batch_df, keys, order_by, batch_id
        ),
    )
    return table.read()


def apply_changes(
    stream: DataFrame, lake: Lake, name: str, change_feed: ChangeFeed
) -> DataFrame:
    """Apply a CDC feed of full row images to a current-state table and return the non-deleted rows.

    The table retains a tombstone for each deleted key, so that a late-arriving older change cannot reinsert it.
    """
    return change_feed.live(
        upsert_stream(
            stream,
            lake,
            name,
            change_feed.keys,
            [change_feed.sequence, *change_feed.arrival],
        )
    )


def get_input_log(lake: Lake, name: str) -> Table:
    """Return the log of all rows that `recompute_per_key` has ingested for the table `name`."""
    return lake.table(f"{name}_input")


def recompute_per_key(
    stream: DataFrame,
    lake: Lake,
    name: str,
    keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    bucket_expr: Column | None = None,
) -> DataFrame:
    """Maintain the result of `transform` over all input so far. `transform` must process each key independently.

    Input is logged, and each batch recomputes and rewrites only the affected keys. No state is held in executor
    memory between batches, and late rows are never dropped. The log is partitioned by `bucket_expr`, a date or
    number derived from the keys (by default, from their hash). A batch reads only its own buckets.
    """
    bucketed_stream = stream.withColumn(
        _BUCKET_COLUMN,
        (
            F.pmod(F.xxhash64(*keys), NUM_KEY_BUCKETS)
            if bucket_expr is None
            else bucket_expr
        ),
    )
    input_log = get_input_log(lake, name).create(
        bucketed_stream.schema, [_BUCKET_COLUMN]
    )
    table = lake.table(name)

    def recompute_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        if table.has_taken(batch_id):
            return
        input_log.append(
            cluster_rows(batch_df, [_BUCKET_COLUMN, *keys]), batch=batch_id
        )
        if table.exists():
            affected_df = materialize(
                semi_join(
                    input_log.read().filter(
                        build_isin_filter(batch_df, _BUCKET_COLUMN)
                    ),
                    batch_df,
                    keys,
                ).drop(_BUCKET_COLUMN),
                "touched",
            )
            table.upsert(
                transform(affected_df),
                keys,
                removed=batch_df.select(*keys).distinct(),
                batch=batch_id,
            )
        else:
            table.upsert(
                transform(input_log.read().drop(_BUCKET_COLUMN)), keys, batch=batch_id
            )

    run_foreach_batch(bucketed_stream, lake, name, recompute_batch)
    return (
        table.read()
        if table.exists()
        else transform(create_empty_df(lake.spark, stream.schema))
    )


def append_updates(stream: DataFrame, lake: Lake, name: str) -> DataFrame:
    """Append the rows that a stateful stream emits in update mode to a table, exactly once."""
    table = lake.table(name).create(stream.schema)

    def append_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        if table.has_taken(batch_id):
            # Spark commits the state of a retried batch only if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.append(batch_df, batch=batch_id)

    run_foreach_batch(stream, lake, name, append_batch, mode="update")
    return table.read()


def append_flows(
    flows: Mapping[str, DataFrame], lake: Lake, name: str, schema: StructType | str
) -> DataFrame:
    """Append several streams to one table, recording each row's source stream in the `flow` column.

    Columns are matched by name. Each flow has its own checkpoint, so flows can be run, stopped and added separately.
    """
    table = lake.table(name).create(schema)

    def run_flow(flow_name: str) -> None:
        labelled_stream = flows[flow_name].withColumn("flow", F.lit(flow_name))
        run_foreach_batch(
            labelled_stream,
            lake,
            f"{name}.{flow_name}",
            lambda batch_df, batch_id: table.append(batch_df, batch=batch_id),
        )

    run_in_parallel(lake.spark, *(partial(run_flow, flow_name) for flow_name in flows))
    return table.read()
