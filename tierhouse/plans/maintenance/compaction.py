"""Small-file compaction and clustering to enable data skipping on date and account filters."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.dates import truncate_to_day
from tierhouse.functions.measures import total
from tierhouse.operators.aggregates import summarize
from tierhouse.storage.lake import Lake
from tierhouse.storage.layout import (
    compute_file_statistics,
    get_partition_filters,
    get_pushed_filters,
)

log = logging.getLogger(__name__)

TRANSACTION_LAYOUT = ("transaction_date", "transaction_ts", "account_id")


def with_transaction_date(transactions: DataFrame) -> DataFrame:
    """Add `transaction_date` for filtering. Spark pushes down Parquet filters on dates, but not on TIMESTAMP_NTZ."""
    return transactions.withColumn(
        "transaction_date", truncate_to_day("transaction_ts")
    )


def compact(
    lake: Lake, table_name: str, cluster_by: Sequence[str], files: int | None = None
) -> DataFrame:
    """Compact a table in a single commit, merging its appended changes, and return the result.

    Min/max statistics for each new file are published as `<table_name>_statistics` to show the clustering quality.
    """
    table = lake.table(table_name)
    compacted = table.compact(files, cluster_by)
    lake.publish(
        f"{table_name}_statistics",
        compute_file_statistics(table.written_since(), cluster_by),
    )
    return compacted


def compute_account_totals(
    transactions: DataFrame, start: date, end: date
) -> DataFrame:
    """Return row count and total amount per account in `[start, end)`. Spark skips other dates in a compacted table."""
    filtered = transactions.filter(
        (F.col("transaction_date") >= start) & (F.col("transaction_date") < end)
    )
    log.info(
        "filters that reach the files: %s",
        get_partition_filters(filtered) + get_pushed_filters(filtered),
    )
    return summarize(
        filtered, ["account_id"], row_count="count(*)", total_amount=total("amount", 4)
    )
