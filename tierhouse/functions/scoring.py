"""CASE WHEN builders, threshold buckets and code lookups for defining business rules as data."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierhouse.functions.columns import Expr, column


def first_match(cases: Iterable[tuple[Expr, Any]], default: Any = None) -> Column:
    """Return the outcome of the first matching (condition, outcome) pair, or `default` if none match."""
    (condition, outcome), *remaining_cases = cases
    result = F.when(column(condition), outcome)
    for condition, outcome in remaining_cases:
        result = result.when(column(condition), outcome)
    return result.otherwise(default)


def bucket_at_least(
    value: Expr, buckets: Mapping[float, Any], default: Any = 0
) -> Column:
    """Return the bucket for the highest threshold <= `value`, or `default` if none match or `value` is null."""
    value = column(value)
    return first_match(
        [
            (value >= threshold, buckets[threshold])
            for threshold in sorted(buckets, reverse=True)
        ],
        default,
    )


def bucket_above(value: Expr, buckets: Mapping[float, Any], default: Any = 0) -> Column:
    """Return the bucket for the highest threshold strictly less than `value`."""
    value = column(value)
    return first_match(
        [
            (value > threshold, buckets[threshold])
            for threshold in sorted(buckets, reverse=True)
        ],
        default,
    )


def bucket_below(value: Expr, buckets: Mapping[float, Any], default: Any = 0) -> Column:
    """Return the bucket for the lowest threshold strictly greater than `value`."""
    value = column(value)
    return first_match(
        [(value < threshold, buckets[threshold]) for threshold in sorted(buckets)],
        default,
    )


def sum_points(points: Mapping[str, int]) -> Column:
    """Sum the points for all conditions that are true."""
    return sum((first_match([rule], 0) for rule in points.items()), F.lit(0))


def translate(code: Expr, mapping: Mapping[Any, Any], default: Any = None) -> Column:
    """Look up `code` in a small mapping. Use a join for lookup tables that grow with the data."""
    code = column(code)
    return first_match(
        [(code == key, value) for key, value in mapping.items()], default
    )
