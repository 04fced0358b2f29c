"""Role-based access control with row filters and column masks."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.columns import Expr
from tierhouse.operators.schema import with_literal_columns, union_all

Mask = Callable[[Column], Column]


def constant_mask(text: str | None) -> Mask:
    """Return a mask that replaces every value with `text`, which also hides whether the value was null."""
    return lambda _: F.lit(text)


@dataclass(frozen=True)
class Grant:
    """A role's row filter and column masks. The filter is evaluated on unmasked values."""

    rows: Expr = "true"
    masks: Mapping[str, Mask] = field(default_factory=dict)


NO_ACCESS = Grant(rows="false")


def build_role_view(df: DataFrame, grants: Mapping[str, Grant], role: str) -> DataFrame:
    """Apply the row filter and column masks for `role`. A role without a grant gets no rows."""
    grant = grants.get(role, NO_ACCESS)
    masked_cols = {
        name: mask(F.col(name)).cast(df.schema[name].dataType)
        for name, mask in grant.masks.items()
    }
    return df.filter(grant.rows).withColumns(masked_cols)


def build_role_views(
    df: DataFrame, grants: Mapping[str, Grant], roles: Sequence[str]
) -> DataFrame:
    """Union the views of `roles` for policy auditing, with each row's role in the `viewer` column."""
    return union_all(
        with_literal_columns(build_role_view(df, grants, role), viewer=role)
        for role in roles
    )
