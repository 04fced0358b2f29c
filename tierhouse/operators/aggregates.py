"""Grouped aggregations and top-N queries."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.functions.columns import Expr, column, alias_columns
from tierhouse.functions.measures import percent


def summarize(
    rows: DataFrame, by: Sequence[str | Column] = (), /, **measures: Expr
) -> DataFrame:
    """Aggregate to one row per `by` group, or a single row if `by` is empty, with one column per named measure."""
    return rows.groupBy(*by).agg(*alias_columns(**measures))


def build_report(rows: DataFrame, row_exprs: Iterable[Sequence[Column]]) -> DataFrame:
    """Aggregate all of `rows` in one pass into one row per entry of `row_exprs`. Entries must use the same aliases."""
    return rows.agg(
        F.array(*(F.struct(*exprs) for exprs in row_exprs)).alias("lines")
    ).select(F.inline("lines"))


def global_aggregate(rows: DataFrame, measure: Expr) -> Column:
    """Aggregate all of `rows` as a scalar subquery, usable on any DataFrame without a join or a global window."""
    return rows.agg(column(measure)).scalar()


def with_percent_of_total(
    counts_df: DataFrame, count_col: str, output_col: str
) -> DataFrame:
    """Add `count_col` as a percentage of its total. Uses a global window, so only for small inputs like histograms."""
    return counts_df.withColumn(
        output_col, percent(count_col, F.sum(count_col).over(Window.partitionBy()))
    )


def get_top_n(
    rows: DataFrame, order_by: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the top `n` rows, ranked from 1. Each task keeps only its local top `n`, which avoids a full sort."""
    top_df = rows.orderBy(*order_by).limit(n)
    return top_df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))


def get_top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
    *,
    keep_ties: bool = False,
) -> DataFrame:
    """Return the top `n` rows per group. Spark also applies the limit before the shuffle, so large groups are safe."""
    rank_expr = F.rank() if keep_ties else F.row_number()
    return rows.withColumn(
        rank_col, rank_expr.over(Window.partitionBy(*keys).orderBy(*order_by))
    ).filter(F.col(rank_col) <= n)


def most_frequent(value: Expr, count: Expr) -> Column:
    """Return the non-null mode of rows already counted per value. Ties are broken by the smallest value."""
    value = column(value)
    return F.min(
        F.when(value.isNotNull(), F.struct(-column(count), value.alias("value")))
    )["value"]
