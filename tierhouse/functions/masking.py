"""PII masking functions. All of them preserve nulls."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierhouse.functions.columns import Expr, column


def mask_card_number(card_number: Expr) -> Column:
    return F.concat(F.lit("****-****-****-"), F.substring(column(card_number), -4, 4))


def digest(text: Expr) -> Column:
    """Return the lowercase SHA-256 hex digest of `text`, without normalizing the input."""
    return F.sha2(column(text), 256)


def pseudonymize_name(name: Expr) -> Column:
    """Hash the trimmed, lowercased name into a pseudonym that can be used as a join key."""
    return digest(F.lower(F.trim(column(name))))


def partial_email(email: Expr) -> Column:
    """Mask all but the first two characters and the domain, leaving the address recognizable but unusable."""
    email = column(email)
    return F.concat(
        F.substring(email, 1, 2),
        F.lit("***@"),
        F.split_part(email, F.lit("@"), F.lit(2)),
    )
