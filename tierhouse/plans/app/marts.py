"""Transforms from raw app events to weekly engagement, per-user churn scores and an outreach queue."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.columns import alias_columns, present
from tierhouse.functions.dates import (
    truncate_to_day,
    days_since,
    timestamp_ntz_literal,
    truncate_to_week,
)
from tierhouse.functions.measures import percent
from tierhouse.functions.parsing import parse_utc_instant
from tierhouse.functions.scoring import first_match
from tierhouse.operators.aggregates import summarize, with_percent_of_total
from tierhouse.operators.dedup import keep_latest
from tierhouse.operators.metrics import Alert, evaluate_alerts
from tierhouse.operators.windows import with_global_row_number

WEEKLY_COUNTS = {
    "weekly_app_opens": "count_if(event_type = 'app_open')",
    "weekly_transactions": "count_if(event_type = 'transaction')",
    "weekly_failed_logins": "count_if(event_type = 'failed_login')",
    "weekly_crashes": "count_if(event_type = 'app_crash')",
    "weekly_support_calls": "count_if(event_type = 'support_call')",
    "weekly_risk_signals": "count_if(is_risk_signal)",
}

# Churn indicators, evaluated per user and week.
INACTIVE = "days_since_last_event > 30"
HAS_MANY_RISK_SIGNALS = "weekly_risk_signals >= 3"
REPEATED_LOGIN_FAILURES = "weekly_failed_logins >= 2"
REPEATED_CRASHES = "weekly_crashes >= 2"
CALLED_SUPPORT = "weekly_support_calls >= 1"
NO_OPENS = "weekly_app_opens = 0"
NO_TRANSACTIONS = "weekly_transactions = 0"
ONLY_BROWSING = "weekly_app_opens > 0 AND weekly_transactions = 0"

# Rules mapping indicators to labels, points and actions. In each list, the first matching rule applies.
HEALTH_RULES = [
    (NO_OPENS, "DORMANT"),
    ("weekly_risk_signals > 3", "AT_RISK"),
    (NO_TRANSACTIONS, "LOW_ACTIVITY"),
]
FRICTION_POINTS = [
    (INACTIVE, 40),
    (HAS_MANY_RISK_SIGNALS, 25),
    (REPEATED_LOGIN_FAILURES, 15),
    (REPEATED_CRASHES, 10),
    (CALLED_SUPPORT, 10),
]
INACTIVITY_POINTS = [(NO_OPENS, 30), (NO_TRANSACTIONS, 20)]
RISK_TIER_RULES = [
    (INACTIVE, "CRITICAL"),
    (HAS_MANY_RISK_SIGNALS, "HIGH"),
    (f"{REPEATED_LOGIN_FAILURES} OR {REPEATED_CRASHES} OR {ONLY_BROWSING}", "MEDIUM"),
]
ACTION_RULES = [
    (INACTIVE, "WIN_BACK_CAMPAIGN"),
    (REPEATED_LOGIN_FAILURES, "TECH_SUPPORT"),
    (REPEATED_CRASHES, "UPGRADE_REMINDER"),
    (CALLED_SUPPORT, "VIP_SUPPORT"),
    (ONLY_BROWSING, "INCENTIVE_OFFER"),
]

AT_RISK = "risk_tier IN ('HIGH', 'CRITICAL')"
ALERTS = [
    Alert(
        "high_risk_users",
        observed="count(*)",
        threshold=0,
        detail="max(rule_based_score)",
    ),
    Alert(
        "churn_spike", observed="count(*)", threshold=2, detail="avg(rule_based_score)"
    ),
]


def clean_events(events: DataFrame) -> DataFrame:
    """Drop exact duplicates and events missing an event ID, a user ID or a parseable timestamp.

    A redelivered event with a later `ingest_ts` is kept.
    """
    deduped = events.filter(present("event_id", "user_id")).distinct()
    return deduped.withColumn(
        "event_timestamp", parse_utc_instant("event_time")
    ).filter(present("event_timestamp"))


def get_recent_events(events: DataFrame, as_of: date, days: int = 7) -> DataFrame:
    """Return valid events from the last `days` days, deduplicated after parsing so timestamp format is ignored."""
    parsed = events.withColumn("event_time", parse_utc_instant("event_time"))
    recent = parsed.filter(
        present("event_id", "user_id")
        & (F.col("event_time") >= timestamp_ntz_literal(as_of - timedelta(days)))
    )
    return recent.withColumnRenamed("event_time", "event_timestamp").distinct()


def build_weekly_engagement(events: DataFrame, as_of: date) -> DataFrame:
    """Aggregate the output of `clean_events` into event counts and a health label per user and week."""
    weekly_metrics = summarize(
        events,
        ["user_id", truncate_to_week("event_timestamp").alias("metric_week")],
        days_since_last_event=days_since("max(event_timestamp)", as_of),
        **WEEKLY_COUNTS,
    )
    return weekly_metrics.withColumn(
        "engagement_health", first_match(HEALTH_RULES, "ACTIVE")
    )


def build_daily_engagement(events: DataFrame) -> DataFrame:
    """Count active users and events per day."""
    return summarize(
        events,
        alias_columns(event_date=truncate_to_day("event_timestamp")),
        active_users="count(DISTINCT user_id)",
        **{
            name.removeprefix("weekly_"): count_expr
            for name, count_expr in WEEKLY_COUNTS.items()
        },
    )


def score_churn_risk(weekly_engagement: DataFrame) -> DataFrame:
    """Assign each user a churn score, risk tier and recommended action based on their latest week."""
    return keep_latest(weekly_engagement, ["user_id"], ["metric_week"]).select(
        "user_id",
        "metric_week",
        "days_since_last_event",
        *alias_columns(
            rule_based_score=first_match(FRICTION_POINTS, 0)
            + first_match(INACTIVITY_POINTS, 0),
            risk_tier=first_match(RISK_TIER_RULES, "LOW"),
            recommended_action=first_match(ACTION_RULES, "MONITOR"),
        ),
    )


def build_intervention_queue(risk_scores: DataFrame, as_of: date) -> DataFrame:
    """Build the queue of at-risk users, numbered in user ID order, with placeholder outcome columns.

    `risk_scores` should be materialized.
    """
    return with_global_row_number(
        risk_scores.filter(AT_RISK), ["user_id"], "position"
    ).select(
        F.concat(F.lit(f"INT-{as_of:%Y%m%d%H%M%S}-"), "position").alias(
            "intervention_id"
        ),
        "user_id",
        "metric_week",
        "risk_tier",
        "recommended_action",
        *alias_columns(
            intervention_type="CAST(NULL AS string)",
            intervention_result="CAST(NULL AS string)",
            outcome_ts="CAST(NULL AS timestamp_ntz)",
            retained_after_intervention="false",
            intervention_ts="CAST(NULL AS timestamp_ntz)",
            outcome_id="CAST(NULL AS bigint)",
        ),
    )


def compute_intervention_success(
    queue: DataFrame, as_of: date, days: int = 30
) -> DataFrame:
    """Compute the queued, contacted, rated and retained counts and the success rate per recommended action.

    A contact counts as rated if its retention outcome is known and it was made at most `days` days before `as_of`.
    """
    is_rated = present("retained_after_intervention") & (
        F.col("intervention_ts") >= timestamp_ntz_literal(as_of - timedelta(days))
    )
    return summarize(
        queue,
        ["recommended_action"],
        queued_count="count(*)",
        contacted_count="count(outcome_id)",
        rated_count=F.count_if(is_rated),
        retained_count=F.count_if(is_rated & F.col("retained_after_intervention")),
    ).withColumn("success_pct", percent("retained_count", "rated_count"))


def build_risk_distribution(risk_scores: DataFrame) -> DataFrame:
    """Count users by risk tier and score bucket (the score rounded to the nearest ten)."""
    counts = summarize(
        risk_scores,
        ["risk_tier", F.round("rule_based_score", -1).alias("score_bucket")],
        users="count(*)",
    )
    return with_percent_of_total(counts, "users", "pct_of_all")


def evaluate_risk_alerts(risk_scores: DataFrame) -> DataFrame:
    """Evaluate alerts on the number of users at high or critical risk, returning one row per alert."""
    alerts = evaluate_alerts(risk_scores.filter(AT_RISK), ALERTS)
    return alerts.withColumnsRenamed(
        {"observed": "at_risk_count", "detail": "score_value"}
    )
