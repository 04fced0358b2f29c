"""Helpers for building column expressions and column lists."""

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A Column or a SQL expression string such as "amount" or "amount > 0".
Expr = Column | str


def column(value: Expr) -> Column:
    return F.expr(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Append underscores to `name` until it collides with no column in `dfs`. `name` must be lowercase."""
    existing_names = {col_name.lower() for df in dfs for col_name in df.columns}
    while name in existing_names:
        name += "_"
    return name


def alias_columns(**exprs: Expr) -> list[Column]:
    """Alias each expression with its keyword name."""
    return [column(value).alias(name) for name, value in exprs.items()]


def is_true(condition: Expr) -> Column:
    """Evaluate `condition`, treating null as false."""
    return F.coalesce(column(condition), F.lit(False))


def all_of(conditions: Iterable[Expr]) -> Column:
    return reduce(
        lambda left, right: left & right, map(column, conditions), F.lit(True)
    )


def any_of(conditions: Iterable[Expr]) -> Column:
    return reduce(
        lambda left, right: left | right, map(column, conditions), F.lit(False)
    )


def present(*names: str) -> Column:
    """Return true where all of the named columns are non-null."""
    return F.expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in names))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to an expensive `value` without Spark re-evaluating it for each reference in `func`."""
    return F.transform(F.array(value), func)[0]
