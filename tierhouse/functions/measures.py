"""Expressions for monetary amounts and rates. Amounts are summed as exact decimals; only means and rates use doubles."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierhouse.functions.columns import Expr, column


def round_to_cents(amount: Expr, precision: int = 18) -> Column:
    """Round to two decimal places (HALF_UP). Return null if `amount` is non-finite or overflows `precision`."""
    return column(amount).try_cast(f"decimal({precision},2)")


def rounded_range_predicate(col_name: str, low: int, high: int) -> str:
    """Build a SQL filter for `low < round_to_cents(col_name) < high` that supports pushdown. Bounds must be >= 0."""
    half_cent = Decimal("0.005")
    return f"{col_name} >= {low + half_cent}D AND {col_name} < {high - half_cent}D"


def is_finite(value: Expr) -> Column:
    # Spark sorts NaN above infinity, so this one comparison excludes both.
    return F.abs(column(value)) < float("inf")


def clip(value: Expr, low: float, high: float) -> Column:
    """Clamp `value` to [`low`, `high`], preserving nulls."""
    value = column(value)
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def null_to_zero(value: Expr) -> Column:
    return F.coalesce(column(value), F.lit(0))


def widen_decimal(amount: Expr, scale: int = 2) -> Column:
    """Cast to a maximum-precision decimal with the given scale, the output type for totals."""
    return column(amount).cast(f"decimal(38,{scale})")


def total(amount: Expr, scale: int = 2) -> Column:
    """Return the exact sum of the non-null amounts, or null if there are none."""
    return widen_decimal(F.sum(column(amount)), scale)


def sum_if(condition: Expr, amount: Expr, scale: int = 2) -> Column:
    return total(F.when(column(condition), column(amount)), scale)


def safe_divide(numerator: Expr, denominator: Expr) -> Column:
    """Divide in double precision, returning null when the denominator is 0."""
    return F.try_divide(
        column(numerator).cast("double"), column(denominator).cast("double")
    )


def percent(numerator: Expr, denominator: Expr) -> Column:
    return safe_divide(column(numerator).cast("double") * 100, denominator)


def mean(value: Expr) -> Column:
    """Compute the unrounded mean. Spark's `avg` of a decimal keeps only four more decimal places than its input."""
    return safe_divide(F.sum(column(value)), F.count(column(value)))


def share(condition: Expr) -> Column:
    """Return the fraction of rows in a group where `condition` is true."""
    return safe_divide(F.count_if(column(condition)), F.count("*"))
