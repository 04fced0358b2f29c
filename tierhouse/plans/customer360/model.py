"""Churn classifier trained on the customer feature table."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.columns import alias_columns
from tierhouse.functions.scoring import bucket_at_least
from tierhouse.ml.classifier import TrainingSet, evaluate, in_holdout, publish_metrics
from tierhouse.session import run_in_parallel
from tierhouse.storage.lake import Lake

FEATURES = [
    "txn_count",
    "days_since_last_txn",
    "complaint_count",
    "escalation_count",
    "avg_sentiment_score",
]

# There is no ground truth for churn, so dissatisfaction is used as a proxy label. It is derived from the features
# (target leakage), so good holdout metrics show that training works, not that the model predicts actual churn.
DISSATISFIED = (
    "complaint_count >= 2 OR escalation_count >= 1 OR avg_sentiment_score < -0.3D"
)

INVERSE_REGULARIZATION = 5.0
TIER_LOWER_BOUNDS = {0.65: "HIGH", 0.35: "MEDIUM"}


def train_and_score(lake: Lake, features: DataFrame) -> DataFrame:
    """Train on about 80% of the materialized `features`, evaluate on the rest, and publish predictions for all rows."""
    dataset = features.withColumns(
        {"label": F.expr(f"int({DISSATISFIED})"), "is_test": in_holdout("customer_id")}
    )
    training_set = TrainingSet.of(
        dataset.filter("NOT is_test"), FEATURES, ["customer_id"]
    )
    # Spark's regParam is relative to the mean loss, while inverse regularization (C) is relative to the summed loss.
    reg_param = 1 / (INVERSE_REGULARIZATION * max(training_set.size, 1))
    classifier = training_set.fit(
        LogisticRegression(regParam=reg_param, maxIter=200, standardization=True)
    )
    scored = classifier.score(dataset)
    prediction_columns = alias_columns(
        churn_probability="probability",
        churn_tier=bucket_at_least("probability", TIER_LOWER_BOUNDS, "LOW"),
    )
    predictions, _ = run_in_parallel(
        lake.spark,
        lambda: lake.publish(
            "gold_churn_predictions",
            scored.select("customer_id", "label", "is_test", *prediction_columns),
        ),
        lambda: publish_metrics(
            lake,
            "churn_model_metrics",
            {"held_out": evaluate(scored.filter("is_test"))},
        ),
    )
    return predictions
