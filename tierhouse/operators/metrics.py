"""Reusable metric definitions that can be queried at any grain, and threshold alerts."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.columns import Expr, column, is_true, alias_columns
from tierhouse.operators.aggregates import build_report, summarize


@dataclass(frozen=True)
class Lookup:
    """A lookup table, unique on `key`, that provides `dimensions`. Unmatched facts get nulls."""

    rows: DataFrame
    key: str
    dimensions: Mapping[str, Expr]


@dataclass(frozen=True)
class MetricView:
    """A star schema with named dimensions and measures.

    Every query is computed from the fact table, so distinct counts and averages are correct at any grain. Rolling
    them up from a finer-grained aggregate would give incorrect results.
    """

    facts: DataFrame
    dimensions: Mapping[str, Expr]
    measures: Mapping[str, Expr]
    lookups: Sequence[Lookup] = ()

    def query(
        self,
        group_by: Sequence[str] = (),
        measures: Sequence[str] | None = None,
        where: Mapping[str, Sequence[object]] | None = None,
    ) -> DataFrame:
        """Aggregate `measures` (default: all) by the `group_by` dimensions.

        `where` maps dimensions to the values to keep. Only lookups referenced by the query are joined.
        """
        requested_dims = {*group_by, *(where or {})}
        unknown_dims = requested_dims.difference(
            self.dimensions, *(lookup.dimensions for lookup in self.lookups)
        )
        if unknown_dims:
            raise KeyError(f"unknown dimensions: {sorted(unknown_dims)}")
        df = self.facts.withColumns(
            {name: column(expr) for name, expr in self.dimensions.items()}
        )
        for lookup in self.lookups:
            if requested_dims & set(lookup.dimensions):
                df = df.join(
                    lookup.rows.select(lookup.key, *alias_columns(**lookup.dimensions)),
                    lookup.key,
                    "left",
                )
        for name, values in (where or {}).items():
            df = df.filter(F.col(name).isin(list(values)))
        return summarize(
            df,
            group_by,
            **{name: self.measures[name] for name in measures or self.measures},
        )


@dataclass(frozen=True)
class Alert:
    """An alert that fires when the `observed` aggregate exceeds `threshold`. `detail` is an extra aggregate to report."""

    name: str
    observed: Expr
    threshold: float
    detail: Expr = "NULL"


def evaluate_alerts(df: DataFrame, alerts: Sequence[Alert]) -> DataFrame:
    """Evaluate `alerts` in a single pass over `df`, returning one row per alert."""
    report_rows = [
        alias_columns(
            alert_name=F.lit(alert.name),
            observed=alert.observed,
            threshold=F.lit(alert.threshold),
            detail=column(alert.detail).cast("double"),
            triggered=is_true(column(alert.observed) > alert.threshold),
        )
        for alert in alerts
    ]
    return build_report(df, report_rows)
