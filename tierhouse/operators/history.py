"""Queries on SCD Type 2 history tables, where a version is valid from `start_at` (inclusive) to `end_at` (exclusive)."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.columns import Expr, column, is_true, present
from tierhouse.functions.dates import timestamp_ntz_literal
from tierhouse.operators.aggregates import summarize
from tierhouse.operators.joins import semi_join, anti_join, with_group_measures
from tierhouse.operators.scans import Lead, PrecedingMax, PrecedingLastValue
from tierhouse.operators.schema import union_all
from tierhouse.operators.windows import GroupWindows
from tierhouse.session import materialize

START, END = "start_at", "end_at"


def is_valid_at(as_of: Expr) -> Column:
    as_of = column(as_of)
    return (F.col(START) <= as_of) & (F.col(END).isNull() | (F.col(END) > as_of))


def open_versions(history_df: DataFrame) -> DataFrame:
    return history_df.filter(F.col(END).isNull())


def get_versions_as_of(history_df: DataFrame, as_of: date) -> DataFrame:
    return history_df.filter(is_valid_at(timestamp_ntz_literal(as_of)))


def build_snapshots(
    history_df: DataFrame, dates: Sequence[date], date_col: str
) -> DataFrame:
    """Return the versions valid at the start of each of `dates`, with the snapshot date in `date_col`."""
    return history_df.withColumn(date_col, F.explode(F.lit(list(dates)))).filter(
        is_valid_at(F.col(date_col).cast("timestamp_ntz"))
    )


def get_deleted_histories(history_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all versions of keys that have no open version, with the latest end time as `deleted_at`."""
    with_stats_df = with_group_measures(
        history_df, keys, deleted_at=F.max(END), _open=F.count_if(F.col(END).isNull())
    )
    return with_stats_df.filter("_open = 0").drop("_open")


def join_as_of(
    facts_df: DataFrame,
    history_df: DataFrame,
    key: str,
    time_col: str,
    columns: Sequence[str],
    *,
    long_history: int = 256,
) -> DataFrame:
    """Add `start_at` and `columns` from the version valid at each fact's `time_col`, or nulls if there is none.

    A range join compares each fact with every version of its key. This is fastest for short histories but quadratic
    for long ones, so keys with more than `long_history` versions are forward-filled along a sorted timeline instead.
    `history_df` is scanned several times and should be a stored table.
    """
    versions_df = history_df.select(key, START, END, *columns).filter(present(key))
    hot_keys_df = (
        versions_df.groupBy(key)
        .count()
        .filter(F.col("count") > long_history)
        .select(key)
    )
    if hot_keys_df.isEmpty():
        return _join_by_range(facts_df, versions_df, key, time_col)
    hot_keys_df = materialize(hot_keys_df)
    range_joined_df = _join_by_range(
        anti_join(facts_df, hot_keys_df, [key]),
        anti_join(versions_df, hot_keys_df, [key]),
        key,
        time_col,
    )
    timeline_joined_df = _join_by_timeline(
        semi_join(facts_df, hot_keys_df, [key]),
        semi_join(versions_df, hot_keys_df, [key]),
        key,
        time_col,
    )
    return range_joined_df.unionByName(timeline_joined_df)


def _join_by_range(
    facts_df: DataFrame, versions_df: DataFrame, key: str, time_col: str
) -> DataFrame:
    # As in `join_dimension`, use a null-safe join so that Spark can still split skewed partitions.
    condition = F.col(key).eqNullSafe(F.col("_version_key")) & is_valid_at(time_col)
    return facts_df.join(
        versions_df.withColumnRenamed(key, "_version_key"), condition, "left"
    ).drop("_version_key", END)


def _join_by_timeline(
    facts_df: DataFrame, versions_df: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Join by sorting distinct fact times together with version starts and forward-filling the latest version."""
    starts_df = versions_df.select(
        key,
        F.col(START).alias(time_col),
        F.struct(*versions_df.drop(key).columns).alias("_version"),
    )
    fact_times_df = (
        facts_df.select(key, time_col).filter(present(key, time_col)).distinct()
    )
    timeline_df = materialize(
        union_all(
            [starts_df.filter(f"NOT _version.{END} <=> {time_col}"), fact_times_df]
        )
    )
    matched_df = (
        GroupWindows.over(timeline_df, [key])
        .ordered_by(time_col, "_version IS NULL")
        .scan(_last_started=PrecedingLastValue("_version"))
        .rows()
        .filter("_version IS NULL")
        .select(key, time_col, "_last_started.*")
        .filter(is_valid_at(time_col))
    )
    return facts_df.join(matched_df.drop(END), [key, time_col], "left")


def find_invalid_histories(history_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys with multiple open versions or overlapping versions. The result is empty for a valid history.

    Sorted by start time, a version overlaps another if and only if an earlier one ends after it starts or the next
    one starts before it ends, so no pairwise comparison is needed. `history_df` should be a stored table.
    """
    intervals_df = summarize(
        history_df,
        [*keys, START, END],
        _versions="count(*)",
        _until=F.coalesce(END, timestamp_ntz_literal(datetime.max)),
        _empty=is_true(F.col(END) <= F.col(START)),
    )
    windowed_df = (
        GroupWindows.over(intervals_df, keys, derived_from=history_df)
        .ordered_by("_empty", START, "_until")
        .scan(
            _covered_until=PrecedingMax("_until"),
            _next_start=Lead(f"if(_empty, NULL, {START})"),
        )
        .rows()
    )
    overlap_condition = f"NOT _empty AND (_versions > 1 OR _covered_until > {START} OR _next_start < _until)"
    return summarize(
        windowed_df,
        keys,
        versions="sum(_versions)",
        open_versions=f"sum(if({END} IS NULL, _versions, 0))",
        overlapping_versions=f"sum(if({overlap_condition}, _versions, 0))",
    ).filter("open_versions > 1 OR overlapping_versions > 0")
