"""Date and time arithmetic on timezone-naive timestamps (TIMESTAMP_NTZ).

`date_trunc`, `unix_timestamp` and `timestampdiff` first convert their input through the session time zone, which
shifts times that fall in a daylight saving (DST) gap. These helpers are independent of the session time zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierhouse.functions.columns import Expr, column

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def timestamp_ntz_literal(value: date) -> Column:
    """Build a TIMESTAMP_NTZ literal from a datetime, or from a date at midnight."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def truncate_to_day(timestamp: Expr) -> Column:
    return column(timestamp).cast("date")


def truncate_to_week(timestamp: Expr) -> Column:
    """Return the Monday of the timestamp's week."""
    return F.trunc(truncate_to_day(timestamp), "week")


def truncate_to_month(timestamp: Expr) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(truncate_to_day(timestamp), "month")


def format_year_month(day: Expr) -> Column:
    """Format a date as yyyy-MM."""
    return F.substring(column(day).cast("string"), 1, 7)


def truncate_to_hour(timestamp: Expr) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return truncate_to_day(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(column(timestamp))
    )


def is_weekend(timestamp: Expr) -> Column:
    return F.weekday(truncate_to_day(timestamp)) >= 5


def days_since(timestamp: Expr, as_of: date) -> Column:
    """Count calendar days from the timestamp's date to `as_of`. Dates after `as_of` give a negative result."""
    return F.datediff(F.lit(as_of), truncate_to_day(timestamp))


def elapsed_units(start: Expr, end: Expr, unit: str) -> Column:
    """Count whole intervals, such as "1 SECOND" or "24 HOURS", from `start` to `end`, truncating toward zero."""
    return F.call_function(
        "div", column(end) - column(start), F.expr(f"INTERVAL {unit}")
    )


def epoch_micros(timestamp: Expr) -> Column:
    return elapsed_units(
        timestamp_ntz_literal(date(1970, 1, 1)), timestamp, "1 MICROSECOND"
    )


def epoch_seconds(timestamp: Expr) -> Column:
    """Return seconds since the Unix epoch, floored to a whole second."""
    micros = epoch_micros(timestamp)
    return F.call_function(
        "div", micros - F.pmod(micros, MICROS_PER_SECOND), F.lit(MICROS_PER_SECOND)
    )


def local_to_utc(timestamp: Expr, time_zone: Expr) -> Column:
    """Convert local time in `time_zone` to UTC. Times in a DST gap or overlap use the offset before the transition."""
    return F.convert_timezone(column(time_zone), F.lit("UTC"), column(timestamp))


def to_utc_ntz(timestamp: Expr) -> Column:
    """Convert a timezone-aware timestamp to TIMESTAMP_NTZ in UTC."""
    return timestamp_ntz_literal(date(1970, 1, 1)) + F.unix_micros(
        column(timestamp)
    ) * F.expr("INTERVAL 1 MICROSECOND")


def utc_now() -> Column:
    """Return the query start time in UTC, for lineage columns."""
    return to_utc_ntz(F.current_timestamp())
