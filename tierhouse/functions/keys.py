"""Business and surrogate keys. Each is derived from a single row, so it is deterministic and needs no shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierhouse.functions.columns import Expr, column


def padded_key(prefix: str, number: Expr, width: int) -> Column:
    """Build a zero-padded key such as TXN-0000000042. Numbers longer than `width` are not truncated."""
    digits = column(number).cast("string")
    return F.concat(
        F.lit(prefix), F.repeat(F.lit("0"), width - F.length(digits)), digits
    )


def numeric_surrogate_key(*parts: Expr) -> Column:
    """Hash `parts` to a 64-bit key. Collisions become likely at billions of keys, so jobs should check uniqueness."""
    return F.xxhash64(*map(column, parts))


def text_surrogate_key(*parts: Expr) -> Column:
    """Return the MD5 hex digest of `parts` joined by `|`."""
    return F.md5(F.concat_ws("|", *(column(part).cast("string") for part in parts)))
