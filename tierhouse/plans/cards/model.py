"""Fraud models trained on the cardholder feature table."""

from functools import partial

from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.columns import is_true, alias_columns, present
from tierhouse.ml.classifier import (
    Classifier,
    TrainingSet,
    evaluate,
    publish_metrics,
    with_stratified_holdout,
)
from tierhouse.operators.aggregates import summarize
from tierhouse.operators.windows import with_global_row_number
from tierhouse.session import run_in_parallel, materialize
from tierhouse.storage.lake import Lake

MODEL_NAME = "card_fraud"
_KEY = "cardholder_token"
_NON_FEATURE_COLUMNS = (_KEY, "first_seen", "last_seen", "is_suspicious")
_SEED = 42

# Suspicious cardholders fall in the tails of the feature distributions, where Spark's default 32 bins are too coarse.
_MAX_BINS = 128


def _create_gbt_classifier() -> GBTClassifier:
    return GBTClassifier(
        maxIter=100, maxDepth=5, stepSize=0.1, maxBins=_MAX_BINS, seed=_SEED
    )


def _create_random_forest() -> RandomForestClassifier:
    return RandomForestClassifier(
        numTrees=200,
        maxDepth=8,
        weightCol="balancing_weight",
        maxBins=_MAX_BINS,
        seed=_SEED,
    )


def _get_feature_names(cardholders: DataFrame) -> list[str]:
    return [name for name in cardholders.columns if name not in _NON_FEATURE_COLUMNS]


def _with_label(cardholders: DataFrame) -> DataFrame:
    """Add a `label` column from `is_suspicious`.

    If the complete rows contain only one class, label by whether `avg_risk_score` exceeds their median instead.
    """
    complete_rows = cardholders.filter("is_complete")
    row_count, class_count = summarize(
        complete_rows, size="count(*)", classes="count(DISTINCT is_suspicious)"
    ).first()
    if class_count != 1:
        return cardholders.withColumn("label", F.col("is_suspicious"))
    ranked = with_global_row_number(complete_rows, ["avg_risk_score", _KEY], "position")
    median_rows = ranked.filter(
        F.col("position").isin((row_count + 1) // 2, row_count // 2 + 1)
    )
    (median,) = median_rows.agg(F.avg("avg_risk_score")).first()
    return cardholders.withColumn(
        "label", is_true(F.col("avg_risk_score") > median).cast("int")
    )


def train_and_score(lake: Lake, cardholders: DataFrame) -> DataFrame:
    """Train GBT and random forest models, save the one with the best holdout F1, and score all cardholders with it.

    Rows with null features are scored but excluded from training and evaluation. `cardholders` should be materialized.
    """
    feature_names = _get_feature_names(cardholders)
    labelled = _with_label(
        cardholders.withColumn("is_complete", present(*feature_names))
    )
    dataset = with_stratified_holdout(labelled, _KEY, ["is_complete", "label"])
    dataset = materialize(
        dataset.withColumn("is_test", F.expr("is_test AND is_complete"))
    )

    estimators = {
        "GradientBoosting": _create_gbt_classifier(),
        "RandomForest": _create_random_forest(),
    }
    training_set = TrainingSet.of(
        dataset.filter("is_complete AND NOT is_test"), feature_names, [_KEY]
    )

    def fit_and_evaluate(name: str) -> tuple[Classifier, dict[str, float | None]]:
        classifier = training_set.fit(estimators[name])
        return classifier, evaluate(classifier.score(dataset.filter("is_test")))

    results = dict(
        zip(
            estimators,
            run_in_parallel(
                lake.spark, *(partial(fit_and_evaluate, name) for name in estimators)
            ),
        )
    )

    metrics = {name: model_metrics for name, (_, model_metrics) in results.items()}
    publish_metrics(lake, "fraud_model_metrics", metrics)
    best_model_name = max(metrics, key=lambda name: metrics[name]["f1"])
    results[best_model_name][0].save(lake, MODEL_NAME)
    scored = Classifier.load(lake, MODEL_NAME).score(dataset)
    prediction_columns = alias_columns(
        model_name=F.lit(best_model_name),
        fraud_probability="probability",
        fraud_prediction="int(probability > 0.5)",
    )
    return lake.publish(
        "gold_fraud_predictions",
        scored.select(_KEY, "label", "is_test", *prediction_columns),
    )


def compute_feature_importance(cardholders: DataFrame) -> DataFrame:
    """Rank features by normalised split gain in a GBT model fitted on rows with no null features."""
    feature_names = _get_feature_names(cardholders)
    complete_rows = cardholders.filter(present(*feature_names)).withColumnRenamed(
        "is_suspicious", "label"
    )
    training_set = TrainingSet.of(complete_rows, feature_names, [_KEY])
    importances = training_set.fit(_create_gbt_classifier()).importances()
    ranked_features = sorted(importances, key=lambda name: (-importances[name], name))
    return cardholders.sparkSession.createDataFrame(
        [
            (name, importances[name], rank)
            for rank, name in enumerate(ranked_features, start=1)
        ],
        "feature string, importance double, importance_rank int",
    )
