"""Churn classifier trained on weekly app engagement."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.columns import alias_columns
from tierhouse.ml.classifier import TrainingSet, evaluate, publish_metrics
from tierhouse.plans.app.marts import WEEKLY_COUNTS
from tierhouse.session import run_in_parallel
from tierhouse.storage.lake import Lake

MODEL_NAME = "app_churn"
FEATURES = [*WEEKLY_COUNTS, "days_since_last_event"]
TRAINING_PERIOD = timedelta(weeks=8)

DISENGAGED = "engagement_health IN ('DORMANT', 'AT_RISK') OR weekly_risk_signals >= 2"
HAS_APP_ACTIVITY = "weekly_app_opens + weekly_transactions > 0"


def train_and_score(lake: Lake, weekly_engagement: DataFrame, as_of: date) -> DataFrame:
    """Train on recent weeks with app activity, and return predictions for all recent weeks.

    Saves the model and publishes the predictions for the week of `as_of`. `weekly_engagement` should be materialized.
    """
    labeled = weekly_engagement.filter(
        F.col("metric_week") >= as_of - TRAINING_PERIOD
    ).withColumns(
        {"label": F.expr(f"int({DISENGAGED})"), "in_training": F.expr(HAS_APP_ACTIVITY)}
    )
    elastic_net = LogisticRegression(
        regParam=0.01, elasticNetParam=0.5, maxIter=100, standardization=True
    )
    training_set = TrainingSet.of(
        labeled.filter("in_training"), FEATURES, ["user_id", "metric_week"]
    )
    classifier = training_set.fit(elastic_net)
    scored = classifier.score(labeled)
    output_cols = alias_columns(
        ml_churn_probability="100 * probability",
        ml_churn_class="int(100 * probability > 50)",
    )
    predictions = scored.select(
        "user_id", "metric_week", "label", "in_training", *output_cols
    )
    week_start = as_of - timedelta(days=as_of.weekday())
    run_in_parallel(
        lake.spark,
        lambda: classifier.save(lake, MODEL_NAME),
        lambda: lake.publish(
            "gold_app_churn_predictions",
            predictions.filter(F.col("metric_week") == week_start),
        ),
        lambda: publish_metrics(
            lake,
            "app_model_metrics",
            {"training": evaluate(scored.filter("in_training"))},
        ),
    )
    return predictions
