"""Equi-joins.

These joins use no broadcast hints, because either side can grow with the data. Spark broadcasts a side whose
measured size is below the broadcast threshold; otherwise it shuffles, and adaptive query execution (AQE) splits
skewed partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.columns import (
    Expr,
    all_of,
    present,
    quoted,
    unique_column_name,
)
from tierhouse.operators.aggregates import summarize


def join_dimension(
    df: DataFrame, dimension_df: DataFrame, key: str, *columns: str, how: str = "left"
) -> DataFrame:
    """Add `columns` from a dimension that is unique on `key`. Unmatched rows get nulls, or are dropped if `inner`.

    AQE does not split skewed partitions if a downstream aggregation relies on the join's output partitioning. The
    partitioning of a null-safe join cannot be reused that way, so one is used even though the dimension has no
    null keys.
    """
    return join_null_safe(
        df, dimension_df.select(key, *columns).filter(present(key)), [key], how
    )


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join on `keys`, treating nulls as equal as `groupBy` does."""
    aliases = {
        key: unique_column_name(f"_right_{index}", left_df, right_df)
        for index, key in enumerate(keys)
    }
    condition = all_of(f"{quoted(key)} <=> {alias}" for key, alias in aliases.items())
    return left_df.join(right_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def semi_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose join key exists in `other_df`."""
    return join_null_safe(df, other_df.select(*keys).distinct(), keys, "left_semi")


def anti_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose join key does not exist in `other_df`."""
    return join_null_safe(df, other_df.select(*keys).distinct(), keys, "left_anti")


def with_group_measures(
    df: DataFrame,
    keys: Sequence[str],
    source_df: DataFrame | None = None,
    /,
    **measures: Expr,
) -> DataFrame:
    """Add group-level aggregates to each row, computed from `source_df` if given and from `df` otherwise.

    A window function would move an entire group into one task. This aggregates before the shuffle and joins the
    result back, so Spark can use a broadcast join or split skewed partitions.
    """
    return join_null_safe(
        df, summarize(df if source_df is None else source_df, keys, **measures), keys
    )


def join_case_insensitive(
    left_df: DataFrame, right_df: DataFrame, left_col: str, right_col: str, how: str
) -> DataFrame:
    """Join on two lowercased string columns. Accents and whitespace remain significant."""
    return left_df.join(
        right_df, F.lower(left_df[left_col]) == F.lower(right_df[right_col]), how
    )


def find_orphan_keys(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return non-null values of `key` that have no parent row, each with its number of `child_rows`."""
    key_counts_df = summarize(
        child_df.filter(present(key)), [key], child_rows="count(*)"
    )
    return key_counts_df.join(parent_df.select(key).distinct(), key, "left_anti")
