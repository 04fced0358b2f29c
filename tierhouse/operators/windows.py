"""Exact, skew-tolerant window functions over groups of any size.

A regular window sorts each group in one task, which stalls or fails on skewed data, such as one customer holding a
third of a table. `GroupWindows` detects these hot groups from a small sample. All other groups use regular windows
that share one shuffle. Hot groups are range-partitioned into slices of roughly equal size, which are processed in
parallel and merged using one row of partial aggregates per slice (see `tierhouse.operators.scans`).

Sampling only affects the slice boundaries. These are embedded in the query plan as literals, so a retried task
assigns every row to the same slice, and results are exact for any choice of boundaries.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tierhouse.functions.columns import Expr, column, alias_columns
from tierhouse.operators.aggregates import summarize
from tierhouse.operators.joins import join_null_safe
from tierhouse.operators.scans import RowNumber, Scan
from tierhouse.session import materialize

# A group is hot if it exceeds the average partition size and has at least this many rows. For smaller groups, the
# overhead of the extra stages outweighs the cost of processing the group in one task.
MIN_HOT_ROWS_SETTING = "spark.tierhouse.minHotGroupRows"
DEFAULT_MIN_HOT_ROWS = 100_000

# Groups above this size are always hot, so a low shuffle partition count cannot force a huge sort into one task.
MAX_TASK_ROWS_SETTING = "spark.tierhouse.maxWindowTaskRows"
DEFAULT_MAX_TASK_ROWS = 5_000_000

SLICES_PER_PARTITION = 4

# These cap the size of samples, boundary lists and partial aggregates. Beyond the cap, slices grow in size, not number.
MAX_SLICES = 16_384
SAMPLED_ROWS_PER_SLICE = 20

_GROUP = "_group"
_POSITION = "_position"
_SLICE = "_slice"
_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

Transform = Callable[[DataFrame], DataFrame]

# An aggregate function that can merge its own partial results (such as sum or max), paired with its input column.
Rollup = tuple[Callable[[Column], Column], Column]


class _SlicingConfig:
    """Hot-group threshold and sampling parameters for a table. Each slice corresponds to `stride` sampled rows."""

    def __init__(self, rows: DataFrame):
        conf = rows.sparkSession.conf
        self.row_count = rows.count()
        max_task_rows = int(conf.get(MAX_TASK_ROWS_SETTING, str(DEFAULT_MAX_TASK_ROWS)))
        min_tasks = math.ceil(self.row_count / max_task_rows)
        self.partitions = max(int(conf.get("spark.sql.shuffle.partitions")), min_tasks)
        min_hot_rows = int(conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS)))
        rows_per_task = min(
            max(self.row_count // self.partitions, min_hot_rows), max_task_rows
        )
        rows_per_slice = math.ceil(
            max(rows_per_task / SLICES_PER_PARTITION, self.row_count / MAX_SLICES)
        )
        self.hot_rows = max(rows_per_task, rows_per_slice)
        self.slices = math.ceil(self.row_count / rows_per_slice)
        self.stride = min(SAMPLED_ROWS_PER_SLICE, rows_per_slice)
        self.fraction = self.stride / rows_per_slice

    def hot_groups(self, groups_df: DataFrame) -> list[int]:
        if self.row_count < self.hot_rows:
            return []
        counts_df = groups_df.sample(self.fraction, seed=1).groupBy(_GROUP).count()
        return [
            row[_GROUP]
            for row in counts_df.filter(
                F.col("count") >= self.hot_rows * self.fraction
            ).collect()
        ]

    def deal_out(self, rows: DataFrame, *extra_keys: str) -> DataFrame:
        """Repartition by slice. The explicit partition count stops AQE from coalescing slices that compress well."""
        return rows.repartition(min(self.partitions, self.slices), _SLICE, *extra_keys)

    def slice_number(self, rows: DataFrame) -> Column:
        """Return a slice ID that is non-decreasing in sort order: odd on a boundary, even between boundaries."""
        sorted_sample = F.sort_array(F.collect_list(_POSITION))
        quantiles = F.filter(
            sorted_sample, lambda _, index: index % self.stride == self.stride // 2
        )
        sample_df = rows.select(_POSITION).sample(self.fraction, seed=2)
        bounds_json, bound_count = sample_df.agg(
            F.to_json(quantiles, _MICROSECOND_TIMESTAMP_OPTIONS), F.size(quantiles)
        ).first()
        bounds = F.from_json(
            F.lit(bounds_json),
            ArrayType(rows.schema[_POSITION].dataType),
            _MICROSECOND_TIMESTAMP_OPTIONS,
        )
        position = F.col(_POSITION)
        binary_search_steps = [
            2**power for power in range(bound_count.bit_length(), -1, -1)
        ]
        return F.aggregate(
            F.lit(binary_search_steps),
            F.lit(0),
            lambda low, step: F.when(
                F.get(bounds, low + step - 1) < position, low + step
            ).otherwise(low),
            lambda low: 2 * low + F.get(bounds, low).eqNullSafe(position).cast("int"),
        )


@dataclass(frozen=True)
class _HotRows:
    """Hot-group rows, both as read from storage (`plain`) and with the window columns added so far (`windowed`).

    Samples and partial aggregates come from `plain`, so chaining window functions never recomputes an earlier one.
    """

    plain: DataFrame
    windowed: DataFrame

    def with_column(self, name: str, value: Column) -> "_HotRows":
        return _HotRows(
            self.plain.withColumn(name, value), self.windowed.withColumn(name, value)
        )

    def transform(self, func: Transform) -> "_HotRows":
        df = func(
            self.plain
            if self.plain.columns == self.windowed.columns
            else materialize(self.windowed)
        )
        return _HotRows(df, df)


@dataclass(frozen=True)
class GroupWindows:
    """Builder for adding window columns. Start with `over`, chain window functions, and finish with `rows`:

    GroupWindows.over(txns, ["account"]).ordered_by("time", "id").scan(balance=RunningSum("amount")).rows()

    A window function can reference columns added by earlier ones only after a `transform`.
    """

    keys: tuple[str, ...]
    ordinary: DataFrame
    hot: _HotRows | None
    slicing: _SlicingConfig
    order: tuple[Column, ...] = ()
    was_split: bool = False

    @classmethod
    def over(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        *,
        derived_from: DataFrame | None = None,
    ) -> "GroupWindows":
        """Group `rows` by `keys`, treating null as a key value. With no keys, the whole table is one group.

        `rows` is counted and sampled eagerly, so it should be materialized. If it is expensive to compute, pass a
        materialized table with the same keys and groups at least as large as `derived_from`. That table is then used
        for skew detection, and `rows` is written to shared storage only if there are hot groups.
        """
        stats_source_df = rows if derived_from is None else derived_from
        # Groups are identified by their keys. The hash is only used to flag hot groups and speed up sorting.
        group_hash = F.xxhash64(F.lit(0), *keys).alias(_GROUP)
        slicing = _SlicingConfig(stats_source_df)
        hot_groups = slicing.hot_groups(stats_source_df.select(group_hash))
        if not hot_groups:
            return cls((_GROUP, *keys), rows.select("*", group_hash), None, slicing)
        rows = (rows if derived_from is None else materialize(rows)).select(
            "*", group_hash
        )
        is_hot = F.col(_GROUP).isin(hot_groups)
        hot_df = rows.filter(is_hot)
        return cls(
            (_GROUP, *keys), rows.filter(~is_hot), _HotRows(hot_df, hot_df), slicing
        )

    def split_by(self, *keys: str) -> "GroupWindows":
        """Add `keys` to the grouping keys. Non-hot groups need no additional shuffle."""
        hot = self.hot and self.hot.with_column(_GROUP, F.xxhash64(_GROUP, *keys))
        return replace(
            self, keys=(*self.keys, *keys), hot=hot, order=(), was_split=True
        )

    def ordered_by(self, *order_by: Expr) -> "GroupWindows":
        """Set the sort order for `scan`, `rank` and `concatenate`: ascending, with nulls first."""
        sort_columns = tuple(map(column, order_by))
        hot = self.hot
        if hot:
            sort_fields = [
                value.alias(f"by{index}") for index, value in enumerate(sort_columns)
            ]
            hot = hot.with_column(_POSITION, F.struct(_GROUP, *sort_fields))
            hot = hot.with_column(_SLICE, self.slicing.slice_number(hot.plain))
        return replace(self, hot=hot, order=sort_columns)

    def transform(self, func: Transform) -> "GroupWindows":
        """Add columns or filter rows between window functions, preserving the grouping and sort order."""
        return replace(
            self,
            ordinary=func(self.ordinary),
            hot=self.hot and self.hot.transform(func),
        )

    def scan(self, **scans: Scan) -> "GroupWindows":
        """Add one column per scan. For deterministic results, the sort key must be unique within each group."""
        group_window = self._window()
        slice_window = self._window(_SLICE)

        def scan_slices(hot: _HotRows) -> DataFrame:
            scan_columns = {
                name: scan.stitch(F.col("_carried")[name], slice_window)
                for name, scan in scans.items()
            }
            return (
                self.slicing.deal_out(self._with_carried(hot, scans))
                .withColumns(scan_columns)
                .drop("_carried")
            )

        return self._add(
            {
                name: scan.within(scan.value, group_window)
                for name, scan in scans.items()
            },
            scan_slices,
        )

    def rank(self, name: str) -> "GroupWindows":
        """Add each row's 1-based rank within its group as a bigint, with gaps after ties."""

        def rank_slices(hot: _HotRows) -> DataFrame:
            # A very frequent value ends up as a slice boundary. Rows on a boundary all tie, so they are safe to salt.
            salt = F.when(
                F.col(_SLICE) % 2 == 1,
                F.pmod(F.xxhash64(*hot.plain.columns), self.slicing.slices),
            )
            salted_df = self._with_carried(hot, {"_earlier": RowNumber()}).withColumn(
                "_salt", salt
            )
            rank = F.coalesce(F.col("_carried._earlier"), F.lit(0)) + F.rank().over(
                self._window(_SLICE, "_salt")
            )
            return (
                self.slicing.deal_out(salted_df, "_salt")
                .withColumn(name, rank)
                .drop("_carried", "_salt")
            )

        return self._add(
            {name: F.rank().over(self._window()).cast("bigint")}, rank_slices
        )

    def trailing_count(
        self, name: str, range_column: str, lookback: int
    ) -> "GroupWindows":
        """Add a count of the group's rows whose `range_column` (a non-null integer) is in [current - `lookback`, current]."""

        def count_by_block(hot: _HotRows) -> DataFrame:
            # Pre-aggregating by `range_column` bounds the rows per block; each block depends only on the previous one.
            block = F.floor(F.col(range_column) / (lookback + 1))
            counts_df = (
                summarize(hot.plain, [*self.keys, range_column], _rows="count(*)")
                .withColumn("_block", F.explode(F.array(block, block + 1)))
                .withColumn(
                    name,
                    _trailing_sum(
                        F.col("_rows"), [*self.keys, "_block"], range_column, lookback
                    ),
                )
                .filter(F.col("_block") == block)
            )
            return join_null_safe(
                hot.windowed,
                counts_df.drop("_rows", "_block"),
                [*self.keys, range_column],
            )

        return self._add(
            {name: _trailing_sum(F.lit(1), self.keys, range_column, lookback)},
            count_by_block,
        )

    def totals(self, **measures: Column) -> "GroupWindows":
        """Add group-level aggregates, such as `F.sum("amount")`, to each row."""

        def join_totals(hot: _HotRows) -> DataFrame:
            group_totals_df = summarize(hot.plain, self.keys, **measures)
            return join_null_safe(hot.windowed, self._small(group_totals_df), self.keys)

        group_window = Window.partitionBy(*self.keys)
        return self._add(
            {name: measure.over(group_window) for name, measure in measures.items()},
            join_totals,
        )

    def rows(self) -> DataFrame:
        non_hot_df = self.ordinary.drop(_GROUP)
        return (
            non_hot_df.unionByName(self.hot.windowed.drop(_GROUP, _POSITION, _SLICE))
            if self.hot
            else non_hot_df
        )

    def concatenate(
        self, name: str, text: Expr, separator: str, **measures: Rollup
    ) -> DataFrame:
        """Return one row per group with `text` concatenated in sort order and `measures` aggregated.

        Rows with null `text` are excluded from both. Hot groups are sorted slice by slice.
        """

        def concat_by_key(
            rows: DataFrame, keys: Sequence[str], order_by: Sequence[Expr]
        ) -> DataFrame:
            sorted_parts = F.sort_array(F.collect_list(F.struct(*order_by, "_piece")))
            aggs = [
                agg_func(F.col(measure)).alias(measure)
                for measure, (agg_func, _) in measures.items()
            ]
            return rows.groupBy(*keys).agg(
                *aggs, F.array_join(sorted_parts["_piece"], separator).alias("_piece")
            )

        input_columns = {
            "_piece": column(text),
            **{measure: value for measure, (_, value) in measures.items()},
        }
        non_null = self.transform(
            lambda rows: rows.withColumns(input_columns).filter("_piece IS NOT NULL")
        )
        result_df = concat_by_key(non_null.ordinary, self.keys, self.order)
        if non_null.hot:
            per_slice_df = concat_by_key(
                non_null.hot.plain, [*self.keys, _SLICE], self.order
            )
            result_df = result_df.unionByName(
                concat_by_key(per_slice_df, self.keys, [_SLICE])
            )
        return result_df.drop(_GROUP).withColumnRenamed("_piece", name)

    def _add(
        self,
        window_columns: dict[str, Column],
        hot_transform: Callable[[_HotRows], DataFrame],
    ) -> "GroupWindows":
        hot = self.hot and replace(self.hot, windowed=hot_transform(self.hot))
        return replace(
            self, ordinary=self.ordinary.withColumns(window_columns), hot=hot
        )

    def _window(self, *extra_keys: str) -> WindowSpec:
        if not self.order:
            raise ValueError("call ordered_by first")
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(*self.order)

    def _with_carried(self, hot: _HotRows, scans: dict[str, Scan]) -> DataFrame:
        """Return the hot rows with `_carried`, a struct of each scan's carry-in from the group's other slices."""
        slice_keys = [*self.keys, _SLICE]
        slice_window = self._window(_SLICE)
        terms_df = hot.plain.withColumns(
            {name: scan.term(slice_window) for name, scan in scans.items()}
        )
        partial_aggs = {
            name: scan.summary(F.col(name), F.col(_POSITION))
            for name, scan in scans.items()
        }
        summary_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        carry_in = F.struct(
            *alias_columns(
                **{
                    name: scan.carry(F.col(name), summary_window)
                    for name, scan in scans.items()
                }
            )
        )
        per_slice_df = summarize(terms_df, slice_keys, **partial_aggs).select(
            *slice_keys, carry_in.alias("_carried")
        )
        return join_null_safe(hot.windowed, self._small(per_slice_df), slice_keys)

    def _small(self, summary_df: DataFrame) -> DataFrame:
        """Add a broadcast hint, as the slice count bounds the size. After `split_by` it does not, so Spark decides."""
        return summary_df if self.was_split else F.broadcast(summary_df)


def _trailing_sum(
    value: Column, keys: Sequence[str], range_column: str, lookback: int
) -> Column:
    # Spark recomputes a sliding frame for every row. Subtracting cumulative sums gives the same result in linear time.
    window = Window.partitionBy(*keys).orderBy(range_column)
    running_sum = F.sum(value).over(
        window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sum_before_frame = F.sum(value).over(
        window.rangeBetween(Window.unboundedPreceding, -lookback - 1)
    )
    return running_sum - F.coalesce(sum_before_frame, F.lit(0))


def with_global_row_number(
    rows: DataFrame,
    order_by: Sequence[Expr],
    name: str,
    *,
    derived_from: DataFrame | None = None,
) -> DataFrame:
    """Add consecutive 1-based row numbers across the table without shuffling it into a single partition."""
    global_window = GroupWindows.over(rows, [], derived_from=derived_from)
    return global_window.ordered_by(*order_by).scan(**{name: RowNumber()}).rows()
