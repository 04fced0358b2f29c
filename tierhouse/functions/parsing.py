"""Strict parsers for string columns. Malformed input returns null and never fails a job.

Spark's casts are lenient: they trim whitespace, accept `2024-1` as a date and round `1.005` to fit. Each parser
therefore validates the exact format first, then relies on the cast to reject invalid values such as 30 February.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierhouse.functions.columns import Expr, column

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"


def _cast_if_matches(text: Expr, pattern: str, data_type: str) -> Column:
    text = column(text)
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def parse_date(text: Expr) -> Column:
    """Parse a date in yyyy-MM-dd format."""
    return _cast_if_matches(text, _DATE_PATTERN, "date")


def parse_timestamp(text: Expr) -> Column:
    """Parse a timestamp in yyyy-MM-dd HH:mm:ss format."""
    return _cast_if_matches(text, f"{_DATE_PATTERN} {_TIME_PATTERN}", "timestamp_ntz")


def parse_utc_instant(text: Expr) -> Column:
    """Parse yyyy-MM-ddTHH:mm:ssZ, with up to six fractional digits, as TIMESTAMP_NTZ in UTC."""
    return _cast_if_matches(
        text, rf"{_DATE_PATTERN}T{_TIME_PATTERN}(\.[0-9]{{1,6}})?Z", "timestamp_ntz"
    )


def parse_amount(text: Expr) -> Column:
    """Parse an amount with an optional minus sign, up to 13 integer digits and up to two decimal places."""
    return _cast_if_matches(text, r"-?[0-9]{1,13}(\.[0-9]{1,2})?", "decimal(15,2)")


def blank_to_null(text: Expr, *null_tokens: str) -> Column:
    """Replace empty strings and any of `null_tokens` with null."""
    text = column(text)
    return F.when(~text.isin("", *null_tokens), text)


def digits_only(text: Expr) -> Column:
    return F.regexp_replace(column(text), "[^0-9]", "")
