"""App queries over a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from tierhouse.plans import REPORTING_DATE
from tierhouse.plans.app import job, marts, model
from tierhouse.plans.app.messages import parse_messages
from tierhouse.session import repartition_if_few_files
from tierhouse.sources.tables import feed, load
from tierhouse.storage.lake import Lake, published
from tierhouse.streaming.runner import append_to_folder


def _load_weekly_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.build_weekly_engagement(
        marts.clean_events(load(spark, data_dir, "app_events")), REPORTING_DATE
    )


def app_churn_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline and return each user's churn score, risk tier and recommended action."""
    return job.run(
        Lake.scratch(spark), feed(spark, data_dir, "app_events"), REPORTING_DATE
    )


def app_events_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parsed, deduplicated events from the last seven days."""
    return published(
        "silver_recent_events",
        marts.get_recent_events(load(spark, data_dir, "app_events"), REPORTING_DATE),
    )


def app_weekly_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event counts and a health label per user and week."""
    return published(job.WEEKLY_TABLE, _load_weekly_engagement(spark, data_dir))


def app_engagement_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily active users and event counts for the last 30 days."""
    return marts.build_daily_engagement(
        marts.get_recent_events(
            load(spark, data_dir, "app_events"), REPORTING_DATE, days=30
        )
    )


def _publish_queue(lake: Lake, data_dir: str) -> DataFrame:
    risk_scores = lake.publish(
        "gold_app_churn_risk",
        marts.score_churn_risk(_load_weekly_engagement(lake.spark, data_dir)),
    )
    return lake.publish(
        job.QUEUE_TABLE, marts.build_intervention_queue(risk_scores, REPORTING_DATE)
    )


def app_intervention_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered outreach queue of users at high or critical risk."""
    return _publish_queue(Lake.scratch(spark), data_dir).drop(
        "intervention_ts", "outcome_id"
    )


def app_intervention_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge logged outcomes into the queue table and return success metrics per recommended action."""
    lake = Lake.scratch(spark)
    _publish_queue(lake, data_dir)
    return job.record_outcomes(
        lake, load(spark, data_dir, "outreach_outcomes"), REPORTING_DATE
    )


def app_risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of churn scores by risk tier."""
    return marts.build_risk_distribution(
        marts.score_churn_risk(_load_weekly_engagement(spark, data_dir))
    )


def app_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the number of users at high or critical risk against the alert thresholds."""
    return marts.evaluate_risk_alerts(
        marts.score_churn_risk(_load_weekly_engagement(spark, data_dir))
    )


def app_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the model and predict each user's churn probability for each of the last eight weeks."""
    lake = Lake.scratch(spark)
    weekly_engagement = lake.publish(
        job.WEEKLY_TABLE, _load_weekly_engagement(spark, data_dir)
    )
    return model.train_and_score(lake, weekly_engagement, REPORTING_DATE)


def message_body_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the message stream, extracting typed fields from each JSON body."""
    events = feed(spark, data_dir, "app_events")
    messages = parse_messages(repartition_if_few_files(events.stream(), events.read()))
    return append_to_folder(messages, Lake.scratch(spark), "bronze_app_messages").read()


def app_events_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive raw events older than 90 days and return the archive."""
    table = Lake.scratch(spark).table("archive_app_events")
    return job.archive(table, load(spark, data_dir, "app_events"), REPORTING_DATE)
