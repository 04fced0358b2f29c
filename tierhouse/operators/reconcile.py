"""Reconciliation checks between two tables or across the layers of a job."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tierhouse.functions.columns import Expr, column, alias_columns, present, quoted
from tierhouse.functions.measures import null_to_zero, percent, total, widen_decimal
from tierhouse.functions.scoring import first_match
from tierhouse.operators.aggregates import global_aggregate, build_report, summarize
from tierhouse.operators.merge import any_column_changed, join_target_and_source
from tierhouse.operators.quality import QualityError
from tierhouse.operators.schema import with_literal_columns, union_all
from tierhouse.storage.lake import Lake


@dataclass(frozen=True)
class Layer:
    """A table in a job, with its expected unique key and the amount to reconcile across layers.

    Validating keys requires a shuffle; a layer without `keys` is only scanned.
    """

    rows: DataFrame
    keys: Sequence[str] = ()
    amount: Expr = "0"


def build_layer_report(layers: Mapping[str, Layer], scale: int = 2) -> DataFrame:
    """Report each layer's row count, duplicate and null keys, null amounts, total and delta from the previous layer."""
    metrics_df = union_all(
        with_literal_columns(
            _compute_layer_metrics(layer, scale), _position=position, layer=name
        )
        for position, (name, layer) in enumerate(layers.items())
    )
    previous_total = F.lag("total_amount").over(Window.orderBy("_position"))
    return metrics_df.withColumn(
        "amount_delta", widen_decimal(F.col("total_amount") - previous_total, scale)
    ).drop("_position")


def _compute_layer_metrics(layer: Layer, scale: int) -> DataFrame:
    amount = column(layer.amount)
    has_key = present(*layer.keys) if layer.keys else F.lit(None).cast("boolean")
    per_key_df = summarize(
        layer.rows,
        layer.keys,
        _rows="count(*)",
        _amounts=F.count(amount),
        _total=F.sum(amount),
    )
    return summarize(
        per_key_df,
        row_count=null_to_zero("sum(_rows)"),
        duplicate_keys=F.count_if(has_key & (F.col("_rows") > 1)),
        null_keys=null_to_zero(F.sum(F.when(~has_key, F.col("_rows")))),
        null_amounts=null_to_zero("sum(_rows - _amounts)"),
        total_amount=null_to_zero(total("_total", scale)),
    )


def validate_layers(lake: Lake, job: str, scale: int = 2, **layers: Layer) -> list[Row]:
    """Publish the layer report as `<job>_validation` and return its rows in layer order, for `assert_expectations`."""
    metrics = {
        row.layer: row
        for row in lake.publish(
            f"{job}_validation", build_layer_report(layers, scale)
        ).collect()
    }
    return [metrics[name] for name in layers]


def assert_expectations(**expectations: bool) -> None:
    """Raise a `QualityError` listing all failed expectations, if there are any."""
    failed = [
        name.replace("_", " ") for name, passed in expectations.items() if not passed
    ]
    if failed:
        raise QualityError("expected that " + ", and that ".join(failed))


def reconcile(
    source_df: DataFrame,
    target_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Return the source and target `columns` and a `recon_status` for each key. Comparisons are null-safe."""
    status = first_match(
        [
            ("source IS NULL", "MISSING_IN_SOURCE"),
            ("target IS NULL", "MISSING_IN_TARGET"),
            (any_column_changed(columns), "MISMATCH"),
        ],
        "MATCH",
    )
    value_columns = [
        F.col(side)[name].alias(f"{side}_{name}")
        for name in columns
        for side in ("source", "target")
    ]
    joined_df = join_target_and_source(
        target_df.select(*keys, *columns), source_df.select(*keys, *columns), keys
    )
    return joined_df.select(*keys, *value_columns, status.alias("recon_status"))


def has_same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Return whether two DataFrames contain the same rows, including duplicate counts."""
    signed_df = with_literal_columns(left, _sign=1).unionByName(
        with_literal_columns(right, _sign=-1)
    )
    count_diff_df = summarize(
        signed_df, [quoted(name) for name in left.columns], _surplus="sum(_sign)"
    )
    return count_diff_df.filter("_surplus != 0").isEmpty()


def compare_tables(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per side with its size, duplicate keys, and the columns and rows missing from the other side.

    Rows are matched one-to-one on the common columns, so a row that appears three times on one side and once on the
    other counts as 2 unmatched rows.
    """
    common_columns = [quoted(name) for name in left.columns if name in right.columns]
    union_df = with_literal_columns(left.select(common_columns), _side="left").union(
        with_literal_columns(right.select(common_columns), _side="right")
    )
    per_row_df = summarize(
        union_df,
        common_columns,
        _left="count_if(_side = 'left')",
        _right="count_if(_side = 'right')",
    )
    per_key_df = summarize(
        per_row_df,
        keys,
        left_rows="sum(_left)",
        right_rows="sum(_right)",
        left_surplus="sum(greatest(_left - _right, 0))",
        right_surplus="sum(greatest(_right - _left, 0))",
    )
    side_metrics = [
        alias_columns(
            side=F.lit(side),
            row_count=null_to_zero(f"sum({side}_rows)"),
            column_count=F.lit(len(df.columns)),
            columns_only_here=F.lit(
                ",".join(sorted(set(df.columns) - set(other_df.columns)))
            ),
            duplicate_key_groups=f"count_if({side}_rows > 1)",
            rows_only_here=null_to_zero(f"sum({side}_surplus)"),
        )
        for side, df, other_df in (("left", left, right), ("right", right, left))
    ]
    return build_report(per_key_df, side_metrics)


def compute_precision_drift(
    source_df: DataFrame,
    migrated_df: DataFrame,
    keys: Sequence[str],
    amount_column: str,
    *,
    tolerance_pct: Decimal = Decimal("0.0001"),
    alert_above: Decimal = Decimal("0.01"),
) -> DataFrame:
    """Compare per-key totals of a decimal column before and after a migration. Both threshold checks are exact."""
    union_df = union_all(
        [
            source_df.select(*keys, F.col(amount_column).alias("_source")),
            migrated_df.select(*keys, F.col(amount_column).alias("_migrated")),
        ]
    )
    totals_df = summarize(
        union_df,
        keys,
        _source=null_to_zero("sum(_source)"),
        _migrated=null_to_zero("sum(_migrated)"),
    )
    abs_source_total = F.abs("_source")
    delta = F.expr("abs(_source - _migrated)")
    return totals_df.select(
        *keys,
        *alias_columns(
            source_total=widen_decimal("_source", 10),
            migrated_total=widen_decimal("_migrated", 10),
            absolute_delta=widen_decimal(delta, 10),
            pct_delta=percent(delta, abs_source_total),
            status=F.when(
                (abs_source_total > 0)
                & (delta * 100 / tolerance_pct > abs_source_total),
                "FAIL",
            ).otherwise("PASS"),
            drift_alert=delta > alert_above,
        ),
    )


def detect_mart_drift(
    mart: DataFrame,
    detail: DataFrame,
    keys: Sequence[str],
    *,
    mart_count: str,
    mart_total: str,
    detail_amount: str,
    tolerance: Decimal = Decimal("0.01"),
) -> DataFrame:
    """Return the keys where the mart and its detail rows differ in count, or in total by more than `tolerance`."""
    union_df = union_all(
        [
            mart.select(
                *keys,
                *alias_columns(_stored_count=mart_count, _stored_total=mart_total),
            ),
            detail.select(
                *keys, *alias_columns(_is_detail="true", _amount=detail_amount)
            ),
        ]
    )
    totals_df = summarize(
        union_df,
        keys,
        stored_count=null_to_zero("sum(_stored_count)"),
        detail_count="count(_is_detail)",
        stored_total=null_to_zero(total("_stored_total")),
        detail_total=null_to_zero(total("_amount")),
    ).withColumn("drift", widen_decimal("abs(stored_total - detail_total)"))
    return totals_df.filter(
        (F.col("drift") > tolerance) | (F.col("stored_count") != F.col("detail_count"))
    )


def check_mart_health(mart: Layer, drift_df: DataFrame) -> DataFrame:
    """Return one monitoring row with the mart's row count, duplicate keys and a summary of `detect_mart_drift`."""
    drift_summary = global_aggregate(
        drift_df,
        "named_struct('drifting_keys', count(*), 'max_drift', coalesce(max(drift), 0))",
    )
    metrics_df = _compute_layer_metrics(mart, 2).select(
        "row_count", "duplicate_keys", drift_summary.alias("_drift")
    )
    flattened_df = metrics_df.select("row_count", "duplicate_keys", "_drift.*")
    return flattened_df.withColumn(
        "is_healthy", F.expr("duplicate_keys = 0 AND drifting_keys = 0")
    )
