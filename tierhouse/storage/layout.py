"""File layout and filters for data skipping, with helpers to verify predicate pushdown and partition pruning."""

import io
import re
from collections.abc import Sequence
from contextlib import redirect_stdout

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.columns import quoted


def cluster_rows(df: DataFrame, cluster_by: Sequence[str]) -> DataFrame:
    """Rebalance on the first `cluster_by` column and sort within partitions by all of them, in a single pass.

    Spark sizes the output files and splits skewed values across as many files as needed.
    """
    return (
        df.hint("rebalance", cluster_by[0]).sortWithinPartitions(*cluster_by)
        if cluster_by
        else df
    )


def in_ranges(
    df: DataFrame, cluster_by: Sequence[str] = (), num_files: int | None = None
) -> DataFrame:
    """Range-partition and sort by `cluster_by`, so that each Parquet file has tight min/max statistics.

    Spark samples the input first, so `df` should be a stored table. The source partition ID is the last range key,
    which splits skewed values across as many files as needed. Without `num_files`, Spark sizes the files.
    """
    if not cluster_by:
        return df.repartition(num_files) if num_files else df
    range_keys = [*cluster_by, F.spark_partition_id()]
    partitioned_df = (
        df.repartitionByRange(num_files, *range_keys)
        if num_files
        else df.repartitionByRange(*range_keys)
    )
    return partitioned_df.sortWithinPartitions(*cluster_by)


def build_isin_filter(df: DataFrame, column: str) -> Column:
    """Build a filter matching the distinct values, including null, of a date or bucket number column in `df`.

    The values are inlined as literals, so Spark can prune partitions and Parquet row groups that contain none of them.
    """
    dtype = df.schema[column].dataType.simpleString()
    quoted_column = quoted(column)
    values = [
        value
        for (value,) in df.select(quoted_column)
        .distinct()
        .select(F.col(quoted_column).cast("string"))
        .collect()
    ]
    literals = ", ".join(
        f"CAST('{value}' AS {dtype})" for value in sorted(filter(None, values))
    )
    in_predicate = f"{quoted_column} IN ({literals})" if literals else "false"
    return F.expr(
        f"{in_predicate} OR {quoted_column} IS NULL" if None in values else in_predicate
    )


def build_range_filter(df: DataFrame, column: str) -> Column:
    """Build a filter matching nulls and the min/max range of `column` in `df`.

    The filter skips older loads if the column increases over time.
    """
    min_value, max_value = df.agg(
        F.min(column).cast("string"), F.max(column).cast("string")
    ).first()
    lower_bound, upper_bound = (
        F.lit(value).cast(df.schema[column].dataType)
        for value in (min_value, max_value)
    )
    return F.col(column).between(lower_bound, upper_bound) | F.col(column).isNull()


def compute_file_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute per-file statistics for a stored table: row count, and min, max and null count for each of `columns`."""
    agg_exprs = [F.count("*").alias("row_count")]
    for column in columns:
        agg_exprs += [
            F.min(column).alias(f"{column}_min"),
            F.max(column).alias(f"{column}_max"),
            F.count_if(F.isnull(column)).alias(f"{column}_nulls"),
        ]
    return df.groupBy(F.col("_metadata.file_name").alias("file_name")).agg(*agg_exprs)


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def get_pushed_filters(df: DataFrame) -> list[str]:
    """Return the pushed-down filters of each file scan in the query plan that has any."""
    return re.findall(r"PushedFilters: \[(.+)\]", get_query_plan(df))


def get_partition_filters(df: DataFrame) -> list[str]:
    """Return the partition filters of each file scan in the query plan that uses partition pruning."""
    return re.findall(r"PartitionFilters: \[(.+)\]", get_query_plan(df))
