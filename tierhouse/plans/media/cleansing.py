"""Cleansing and data quality rules for the viewing session CDC feed and the raw title catalog."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.operators.cdc import ChangeFeed
from tierhouse.operators.quality import Rule, get_accepted_rows

SESSION_CHANGES = ChangeFeed(
    keys=["event_id"],
    sequence="commit_ts",
    delete_when="change_type = 'DELETE'",
    attributes=[
        "subscriber_id",
        "content_id",
        "event_type",
        "event_ts",
        "stream_duration_sec",
        "quality",
        "buffering_events",
        "completed",
        "plan_type",
        "country",
        "age_group",
    ],
)

SESSION_RULES = [
    Rule("has_content", "content_id IS NOT NULL"),
    Rule("positive_duration", "stream_duration_sec > 0"),
    Rule("has_subscriber", "subscriber_id IS NOT NULL", "warn"),
]


def get_title_rules(as_of: date) -> list[Rule]:
    return [Rule("already_released", f"release_year <= {as_of.year}")]


def clean_sessions(current_sessions: DataFrame) -> DataFrame:
    """Keep sessions with a content ID and a positive duration, and trim `country`."""
    return get_accepted_rows(current_sessions, SESSION_RULES).withColumn(
        "country", F.trim("country")
    )


def clean_titles(titles: DataFrame, as_of: date) -> DataFrame:
    """Keep released titles, normalize genre casing and deduplicate. Duplicates in the source are always exact copies."""
    return (
        get_accepted_rows(titles, get_title_rules(as_of))
        .withColumn("genre", F.initcap("genre"))
        .distinct()
    )
