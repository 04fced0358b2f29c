"""Session CDC and viewing report jobs."""

from datetime import date

from pyspark.sql import DataFrame

from tierhouse.operators.quality import compute_rule_metrics
from tierhouse.operators.reconcile import Layer, assert_expectations, validate_layers
from tierhouse.operators.schema import union_all
from tierhouse.plans.media import cleansing, marts
from tierhouse.session import materialize
from tierhouse.sources.files import Feed
from tierhouse.storage.lake import Lake
from tierhouse.streaming.sinks import apply_changes


def apply_session_changes(lake: Lake, changes: Feed) -> DataFrame:
    """Apply new CDC files to the session table, rebuild the watch-time tables, and return the current sessions."""
    sessions = apply_changes(
        changes.stream(), lake, "silver_session_changes", cleansing.SESSION_CHANGES
    )
    metrics = marts.build_viewing_metrics(sessions)
    daily_watch_time, content_watch_time, _ = lake.publish_all(
        gold_daily_watch_time=metrics.query(["event_date"], marts.WATCH_TIME_MEASURES),
        gold_content_watch_time=metrics.query(
            ["content_id"], marts.WATCH_TIME_MEASURES
        ),
        gold_plan_watch_time=marts.build_subscriber_engagement(sessions),
    )
    silver, *reports = validate_layers(
        lake,
        "sessions",
        sessions=Layer(sessions, ["event_id"], "1"),
        days=Layer(daily_watch_time, amount="view_count"),
        titles=Layer(content_watch_time, amount="view_count"),
    )
    assert_expectations(
        each_session_is_stored_once=silver.duplicate_keys == silver.null_keys == 0,
        every_report_counts_all_sessions=all(
            report.amount_delta == 0 for report in reports
        ),
    )
    return sessions


def publish_viewing_reports(
    lake: Lake, changes: DataFrame, raw_titles: DataFrame, as_of: date
) -> DataFrame:
    """Rebuild the silver tables and viewing reports, and return daily viewing metrics by genre and country."""
    current_sessions = materialize(cleansing.SESSION_CHANGES.current(changes))
    quality_checks = [
        (current_sessions, cleansing.SESSION_RULES),
        (raw_titles, cleansing.get_title_rules(as_of)),
    ]
    sessions, titles, _ = lake.publish_all(
        silver_sessions=cleansing.clean_sessions(current_sessions),
        silver_titles=cleansing.clean_titles(raw_titles, as_of),
        viewing_rule_metrics=union_all(
            compute_rule_metrics(df, rules) for df, rules in quality_checks
        ),
    )
    daily_viewing, *_ = lake.publish_all(
        gold_daily_viewing=marts.build_daily_viewing(sessions, titles),
        gold_content_popularity=marts.build_content_popularity(sessions, titles),
        gold_plan_engagement=marts.build_plan_engagement(sessions),
        gold_daily_engagement=marts.build_daily_engagement(sessions, titles),
    )
    title_stats, bronze, silver, gold = validate_layers(
        lake,
        "viewing",
        titles=Layer(titles, ["content_id"]),
        bronze=Layer(changes),
        silver=Layer(sessions),
        gold=Layer(daily_viewing, amount="view_count"),
    )
    assert_expectations(
        each_title_is_stored_once=title_stats.duplicate_keys == 0,
        no_layer_has_more_views_than_the_one_before=gold.total_amount
        <= silver.row_count
        <= bronze.row_count,
    )
    return daily_viewing
