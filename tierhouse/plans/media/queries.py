"""Media queries over a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from tierhouse.plans import REPORTING_DATE
from tierhouse.plans.media import cleansing, job, marts
from tierhouse.sources.tables import load, load_all
from tierhouse.storage.lake import Lake, published
from tierhouse.streaming.replay import create_batched_feed


def _load_clean_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleansing.clean_sessions(
        cleansing.SESSION_CHANGES.current(load(spark, data_dir, "watch_events"))
    )


def _load_clean_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleansing.clean_titles(load(spark, data_dir, "media_titles"), REPORTING_DATE)


def media_cdc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the CDC job on out-of-order batches and return the current sessions."""
    return job.apply_session_changes(
        Lake.scratch(spark), create_batched_feed(load(spark, data_dir, "watch_events"))
    )


def media_viewing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the viewing job and return daily viewing metrics by genre and country."""
    sources = load_all(spark, data_dir, "watch_events", "media_titles")
    return job.publish_viewing_reports(Lake.scratch(spark), *sources, REPORTING_DATE)


def media_content_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return views, unique viewers, watch time and completion percentage per title."""
    return marts.build_content_popularity(
        _load_clean_sessions(spark, data_dir), _load_clean_titles(spark, data_dir)
    )


def media_plan_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return engagement metrics by subscription plan, stream quality and age group."""
    return marts.build_plan_engagement(_load_clean_sessions(spark, data_dir))


def media_subscriber_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active subscriber counts and watch time by plan and country."""
    return marts.build_subscriber_engagement(_load_clean_sessions(spark, data_dir))


def media_daily_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily watch time, average fraction watched and completion rate by content type and plan."""
    return marts.build_daily_engagement(
        _load_clean_sessions(spark, data_dir), _load_clean_titles(spark, data_dir)
    )


def media_metric_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the viewing measures by plan and quality, by month and genre, and as a grand total."""
    return marts.build_dashboard(
        published("silver_sessions", _load_clean_sessions(spark, data_dir)),
        _load_clean_titles(spark, data_dir),
    )
