"""Deduplication and duplicate key detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.functions.columns import present, quoted
from tierhouse.operators.aggregates import summarize
from tierhouse.operators.joins import join_null_safe, semi_join


def keep_latest(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    break_ties: bool = False,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return `columns` (default: all) of the latest row per key, ranked by `order_by` descending with nulls last.

    Set `break_ties` to use the remaining columns, in schema order, as tiebreakers. This makes the result
    deterministic regardless of partitioning and retries.

    Spark plans a partial `WindowGroupLimit` before the shuffle, so each task emits one row per key and skewed keys
    cost no more than others. A downstream join on `keys` reuses the shuffle.
    """
    sort_cols, columns = list(order_by), columns or df.columns
    if break_ties:
        # Tiebreakers after the last selected column cannot affect the output, so they are not read.
        other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
        sort_cols += other_cols[
            : max(
                (other_cols.index(name) + 1 for name in columns if name in other_cols),
                default=0,
            )
        ]
    recency_window = Window.partitionBy(*keys).orderBy(*map(F.desc, sort_cols))
    return (
        df.withColumn("_recency", F.row_number().over(recency_window))
        .filter("_recency = 1")
        .select(*columns)
    )


def flag_duplicates(
    df: DataFrame, keys: Sequence[str], output_col: str = "is_duplicate"
) -> DataFrame:
    """Flag every row that shares `keys` with another row, using null-safe equality."""
    duplicate_keys_df = summarize(df, keys, _rows="count(*)").filter("_rows > 1")
    return (
        join_null_safe(df, duplicate_keys_df, keys, "left")
        .withColumn(output_col, F.col("_rows").isNotNull())
        .drop("_rows")
    )


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return non-null keys that occur more than once, with their `row_count` and number of `distinct_rows`."""
    non_null_df = df.filter(present(*keys))
    # Count by key first so that full rows are only compared for duplicate keys.
    duplicates_df = semi_join(
        non_null_df,
        summarize(non_null_df, keys, _rows="count(*)").filter("_rows > 1"),
        keys,
    )
    distinct_rows_df = summarize(
        duplicates_df, [quoted(name) for name in df.columns], _copies="count(*)"
    )
    return summarize(
        distinct_rows_df, keys, row_count="sum(_copies)", distinct_rows="count(*)"
    )
