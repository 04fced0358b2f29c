"""Data profiling: column statistics, key skew and partition sizes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, NumericType, StructField

from tierhouse.functions.columns import alias_columns, present, quoted
from tierhouse.functions.measures import mean, percent, safe_divide
from tierhouse.operators.aggregates import (
    most_frequent,
    build_report,
    summarize,
    get_top_n_per_group,
)
from tierhouse.operators.joins import join_null_safe
from tierhouse.session import materialize

_DOUBLE_PRECISION_DIGITS = 15


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its type, null count and (if numeric) summary statistics, in a single pass."""
    return build_report(
        df,
        [
            _column_stats(position, field)
            for position, field in enumerate(df.schema, start=1)
        ],
    )


def _column_stats(position: int, field: StructField) -> list[Column]:
    value = F.col(quoted(field.name))
    null_count = F.count_if(value.isNull())
    statistics = dict.fromkeys(
        ["min_value", "max_value", "mean_value", "stddev_value"],
        F.lit(None).cast("double"),
    )
    if isinstance(field.dataType, NumericType):
        statistics = {
            "min_value": F.min(value).cast("double"),
            "max_value": F.max(value).cast("double"),
            "mean_value": mean(value.cast("double")),
            "stddev_value": F.stddev_samp(value),
        }
    return alias_columns(
        column_name=F.lit(field.name),
        column_no=F.lit(position),
        data_type=F.lit(field.dataType.simpleString()),
        row_count="count(*)",
        null_count=null_count,
        null_pct=percent(null_count, "count(*)"),
        **statistics,
    )


def profile_key_skew(
    df: DataFrame, columns: Sequence[str], top_n: int = 20
) -> DataFrame:
    """Return the `top_n` most frequent values of each column, with exact frequency statistics over all its values."""
    key_structs = [
        F.struct(
            *alias_columns(
                key_column=F.lit(name), key_value=F.col(quoted(name)).cast("string")
            )
        )
        for name in columns
    ]
    counts_df = summarize(
        df.select(F.inline(F.array(*key_structs))),
        ["key_column", "key_value"],
        row_count="count(*)",
    )
    counts_df = materialize(counts_df, "key-counts")
    stats_df = summarize(
        counts_df,
        ["key_column"],
        distinct_keys="count(*)",
        min_key_count="min(row_count)",
        avg_key_count="avg(row_count)",
        stddev_key_count="stddev_samp(row_count)",
        max_to_avg_ratio="max(row_count) / avg(row_count)",
    )
    sort_cols = [F.desc("row_count"), F.asc_nulls_last("key_value")]
    top_keys_df = get_top_n_per_group(
        counts_df, ["key_column"], sort_cols, top_n, "key_rank"
    )
    return top_keys_df.select("key_column", "key_rank", "key_value", "row_count").join(
        stats_df, "key_column"
    )


def count_rows_per_partition(df: DataFrame) -> DataFrame:
    """Count the rows in each non-empty partition under the DataFrame's current partitioning."""
    return summarize(
        df.select(F.spark_partition_id().alias("partition_id")),
        ["partition_id"],
        row_count="count(*)",
    )


def summarize_partitions(df: DataFrame) -> DataFrame:
    """Summarize `count_rows_per_partition` in one row. A `max_to_avg_ratio` far above 1 indicates a straggler task."""
    return summarize(
        count_rows_per_partition(df),
        partitions="count(*)",
        min_rows="min(row_count)",
        avg_rows="avg(row_count)",
        max_rows="max(row_count)",
        max_to_avg_ratio="max(row_count) / avg(row_count)",
    )


def estimate_partition_skew(
    df: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Predict the row count of each partition after `repartition(num_partitions, *keys)`, including empty ones.

    This applies the same hash function as the shuffle, so it detects skew without running the skewed shuffle.
    """
    partition_ids_df = df.select(
        *alias_columns(partition_id=F.pmod(F.hash(*keys), num_partitions), _rows="1")
    )
    all_partitions_df = df.sparkSession.range(
        0, num_partitions, numPartitions=1
    ).selectExpr("int(id)", "0")
    sizes_df = summarize(
        partition_ids_df.union(all_partitions_df),
        ["partition_id"],
        row_count="sum(_rows)",
    )
    return (
        sizes_df.withColumn("total_rows", F.sum("row_count").over(Window.partitionBy()))
        .withColumn("avg_rows", F.col("total_rows") / num_partitions)
        .withColumn("ratio_to_avg", safe_divide("row_count", "avg_rows"))
    )


def find_case_variants(df: DataFrame, text_col: str) -> DataFrame:
    """Find values of a string column that differ only by case, and so would not match in joins or group together."""
    spellings_df = summarize(
        df.filter(present(text_col)),
        alias_columns(spelling=quoted(text_col)),
        _rows="count(*)",
    )
    return summarize(
        spellings_df,
        alias_columns(folded_name="lower(spelling)"),
        spellings="count(*)",
        appearances="sum(_rows)",
        common_spelling=most_frequent("spelling", "_rows"),
    ).filter("spellings > 1")


def approximate_median(
    df: DataFrame, keys: Sequence[str], value_col: str, accuracy: int = 10_000
) -> DataFrame:
    """Return the `value_count` and approximate `median` of each group.

    The median is an actual value from the group, with a rank error of at most n / accuracy. Each task builds a
    quantile sketch in bounded memory, so this scales to groups of any size.
    """
    df = df.filter(present(value_col))
    medians_df = summarize(
        df,
        keys,
        value_count="count(*)",
        median=F.percentile_approx(value_col, 0.5, accuracy),
    )
    value_type = df.schema[value_col].dataType
    if not isinstance(value_type, DecimalType):
        return medians_df
    # The sketch stores doubles. For decimals that exceed double precision, look up the nearest value in the group.
    medians_df = materialize(medians_df)
    exceeds_precision = F.abs("median") >= 10.0 ** (
        _DOUBLE_PRECISION_DIGITS - value_type.scale
    )
    if medians_df.filter(exceeds_precision).isEmpty():
        return medians_df
    candidates_df = join_null_safe(
        df.select(*keys, value_col), medians_df.filter(exceeds_precision), keys
    )
    nearest_value = F.min(
        F.struct(F.abs(F.col(value_col) - F.col("median")), value_col)
    )[value_col]
    return medians_df.filter(~exceeds_precision).unionByName(
        summarize(candidates_df, [*keys, "value_count"], median=nearest_value)
    )
