"""Viewing reports. Most query a shared metric view, which keeps measure definitions consistent across reports."""

from pyspark.sql import DataFrame

from tierhouse.functions.columns import alias_columns, present
from tierhouse.functions.dates import truncate_to_day, truncate_to_month
from tierhouse.functions.measures import safe_divide, share
from tierhouse.operators.aggregates import summarize
from tierhouse.operators.joins import join_dimension
from tierhouse.operators.metrics import Lookup, MetricView
from tierhouse.operators.schema import with_literal_columns, union_all

ENGAGEMENT_MEASURES = [
    "view_count",
    "unique_viewers",
    "avg_watch_min",
    "completion_pct",
    "avg_buffering",
]
WATCH_TIME_MEASURES = [
    "view_count",
    "unique_viewers",
    "total_watch_minutes",
    "avg_watch_min",
    "completion_pct",
]

DASHBOARD_GRAINS = {
    "plan_quality": ["plan_type", "quality"],
    "month_genre": ["event_month", "genre"],
    "total": [],
}
DASHBOARD_MEASURES = [
    "view_count",
    "unique_viewers",
    "avg_watch_min",
    "completion_rate",
    "avg_buffering",
]


def build_viewing_metrics(
    sessions: DataFrame, titles: DataFrame | None = None
) -> MetricView:
    """Build the viewing metric view. Passing `titles` adds the genre and content type dimensions."""
    title_dimensions = {
        "genre": "genre",
        "content_type": "content_type",
        "has_title": "true",
    }
    return MetricView(
        facts=sessions,
        lookups=(
            [] if titles is None else [Lookup(titles, "content_id", title_dimensions)]
        ),
        dimensions={
            **{
                name: name
                for name in (
                    "content_id",
                    "plan_type",
                    "quality",
                    "country",
                    "age_group",
                )
            },
            "event_date": truncate_to_day("event_ts"),
            "event_month": truncate_to_month("event_ts"),
        },
        measures={
            "view_count": "count(*)",
            "unique_viewers": "count(DISTINCT subscriber_id)",
            "total_watch_minutes": "sum(stream_duration_sec) / 60",
            "avg_watch_min": "avg(stream_duration_sec) / 60",
            "completion_rate": share("completed"),
            "completion_pct": 100 * share("completed"),
            "avg_buffering": "avg(buffering_events)",
        },
    )


def build_daily_viewing(sessions: DataFrame, titles: DataFrame) -> DataFrame:
    """Aggregate subscriber views of known titles by day, genre and country."""
    metrics = build_viewing_metrics(sessions.filter(present("subscriber_id")), titles)
    return metrics.query(
        ["event_date", "genre", "country"],
        ENGAGEMENT_MEASURES,
        where={"has_title": [True]},
    )


def build_content_popularity(sessions: DataFrame, titles: DataFrame) -> DataFrame:
    """Compute viewing metrics per title. Sessions are pre-aggregated so that popular titles do not skew the join."""
    view_stats = (
        build_viewing_metrics(sessions)
        .query(["content_id"], WATCH_TIME_MEASURES)
        .withColumnRenamed("view_count", "total_views")
    )
    return titles.select("content_id", "title", "genre", "content_type").join(
        view_stats, "content_id"
    )


def build_plan_engagement(sessions: DataFrame) -> DataFrame:
    """Aggregate subscriber engagement by plan, stream quality and age group."""
    metrics = build_viewing_metrics(sessions.filter(present("subscriber_id")))
    return metrics.query(["plan_type", "quality", "age_group"], ENGAGEMENT_MEASURES)


def build_subscriber_engagement(sessions: DataFrame) -> DataFrame:
    """Aggregate active subscribers and watch time by plan and country."""
    return build_viewing_metrics(sessions.filter(present("subscriber_id"))).query(
        ["plan_type", "country"], WATCH_TIME_MEASURES
    )


def build_daily_engagement(sessions: DataFrame, titles: DataFrame) -> DataFrame:
    """Aggregate subscriber watch time and fraction of the title watched by day, content type and plan.

    A session is complete at 90% of the title's duration. Titles without a positive duration are excluded from ratios.
    """
    title_durations = titles.select(
        "*", *alias_columns(_seconds="if(duration_min > 0, 60L * duration_min, NULL)")
    )
    subscriber_sessions = sessions.filter(present("subscriber_id"))
    return summarize(
        join_dimension(
            subscriber_sessions,
            title_durations,
            "content_id",
            "content_type",
            "_seconds",
            how="inner",
        ),
        [truncate_to_day("event_ts").alias("stream_date"), "content_type", "plan_type"],
        stream_count="count(*)",
        total_watch_min="sum(stream_duration_sec) / 60",
        avg_engagement="avg(least(stream_duration_sec, _seconds) / _seconds)",
        completion_rate=safe_divide(
            "count_if(10L * stream_duration_sec >= 9 * _seconds)", "count(_seconds)"
        ),
    )


def build_dashboard(sessions: DataFrame, titles: DataFrame) -> DataFrame:
    """Compute the dashboard measures at each grain. Dimensions that a grain does not use are null."""
    metrics = build_viewing_metrics(sessions, titles)
    rollups = [
        with_literal_columns(metrics.query(keys, DASHBOARD_MEASURES), grain=grain)
        for grain, keys in DASHBOARD_GRAINS.items()
    ]
    dimensions = [name for keys in DASHBOARD_GRAINS.values() for name in keys]
    return union_all(rollups).select("grain", *dimensions, *DASHBOARD_MEASURES)
