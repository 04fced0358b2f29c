"""Subscription queries over a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from tierhouse.plans import REPORTING_DATE
from tierhouse.plans.subscriptions import job, marts
from tierhouse.sources.tables import load
from tierhouse.storage.lake import Lake
from tierhouse.streaming.replay import replay_live

REPLAY_INTERVAL = "200 milliseconds"


def subscription_live_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay three out-of-order batches into one running stream and return current subscriptions with churn flags."""
    lake = Lake.scratch(spark)
    versions = load(spark, data_dir, "subscriptions")
    replay_live(
        versions,
        lambda feed: job.start(lake, feed, REPORTING_DATE, REPLAY_INTERVAL),
        deliveries=3,
    )
    return lake.read(job.CURRENT_TABLE)


def subscription_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly recurring revenue by plan, with active, new and churned subscription counts."""
    return marts.compute_recurring_revenue(
        marts.get_current_subscriptions(load(spark, data_dir, "subscriptions")),
        REPORTING_DATE,
    )
