"""Binary classifiers over numeric feature columns."""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.draws import RandomDraws
from tierhouse.functions.measures import safe_divide
from tierhouse.operators.aggregates import summarize
from tierhouse.operators.scans import RowNumber
from tierhouse.operators.schema import with_literal_columns, union_all
from tierhouse.operators.windows import GroupWindows
from tierhouse.session import run_in_parallel, materialize
from tierhouse.storage.folder import Folder
from tierhouse.storage.lake import Lake

log = logging.getLogger(__name__)

EXAMPLES_PER_PARTITION = 100_000


def in_holdout(key: str, fraction: float = 0.2) -> Column:
    """Return a predicate that selects about `fraction` of the keys, stable across runs and as the table grows."""
    return RandomDraws(key).chance("holdout", fraction)


def with_stratified_holdout(
    df: DataFrame, key: str, strata: Sequence[str], every_n: int = 5
) -> DataFrame:
    """Add `is_test`, true for one in `every_n` rows of each stratum, so that rare classes appear in both splits."""
    windows = GroupWindows.over(df, strata).ordered_by(
        RandomDraws(key).fraction("holdout"), key
    )
    numbered_df = windows.scan(_turn=RowNumber()).rows()
    return numbered_df.withColumn(
        "is_test", F.col("_turn") % every_n == (every_n + 1) // 2
    ).drop("_turn")


@dataclass(frozen=True)
class Classifier:
    """A fitted model together with its feature assembly stage."""

    model: PipelineModel

    @classmethod
    def load(cls, lake: Lake, name: str) -> "Classifier":
        """Load the latest model version saved under `name`."""
        model_dir = Folder(lake.spark, lake.path(f"_models/{name}"))
        latest_version = model_dir.read(model_dir.names("*.path")[-1])
        return cls(PipelineModel.load(f"{model_dir.path}/{latest_version}"))

    def save(self, lake: Lake, name: str) -> None:
        """Save a new version under `name`, keeping earlier ones. It becomes the latest only once fully written."""
        model_dir = Folder(lake.spark, lake.path(f"_models/{name}"))
        version = uuid.uuid4().hex
        self.model.save(f"{model_dir.path}/{version}")
        model_dir.create(f"{len(model_dir.names('*.path')) + 1:010d}.path", version)

    @property
    def features(self) -> list[str]:
        return self.model.stages[0].getInputCols()

    def score(self, df: DataFrame) -> DataFrame:
        """Add `probability`, the predicted probability of label 1. Null features are filled with 0."""
        scored_df = self.model.transform(df.fillna(0, self.features))
        is_vector = isinstance(scored_df.schema["probability"].dataType, VectorUDT)
        probability = (
            vector_to_array("probability")[1] if is_vector else F.col("probability")
        )
        return scored_df.select(*df.columns, probability.alias("probability"))

    def importances(self) -> dict[str, float]:
        """Return each feature's share of a tree model's split gain, or all zeros for a constant model."""
        scores = getattr(
            self.model.stages[-1], "featureImportances", [0.0] * len(self.features)
        )
        return {name: float(scores[index]) for index, name in enumerate(self.features)}


@dataclass(frozen=True)
class TrainingSet:
    """Training examples with assembled feature vectors, reusable across fits."""

    assembler: VectorAssembler
    examples: DataFrame
    size: int
    positives: int

    @classmethod
    def of(
        cls, df: DataFrame, feature_cols: Sequence[str], keys: Sequence[str]
    ) -> "TrainingSet":
        """Materialize `label` and `feature_cols` from `df`, and add a `balancing_weight` to correct class imbalance.

        Spark seeds its sampling per partition. Examples are therefore partitioned and sorted by `keys`, with a
        partition count based only on the row count, so that a seeded model is reproducible across runs and clusters.
        """
        materialized_df = materialize(
            df.fillna(0, list(feature_cols)).select(
                *dict.fromkeys([*keys, *feature_cols, "label"])
            )
        )
        n_rows, n_positives = summarize(
            materialized_df, size="count(*)", positives="count_if(label = 1)"
        ).first()
        assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
        weight = safe_divide(
            F.lit(n_rows / 2),
            F.when(F.col("label") == 1, n_positives).otherwise(n_rows - n_positives),
        )
        partitioned_df = materialized_df.repartition(
            1 + n_rows // EXAMPLES_PER_PARTITION, *keys
        ).sortWithinPartitions(*keys)
        examples_df = assembler.transform(partitioned_df).select(
            "features", "label", weight.alias("balancing_weight")
        )
        return cls(assembler, examples_df, n_rows, n_positives)

    def fit(self, estimator: Estimator) -> Classifier:
        """Fit `estimator`. If a class is missing, return a constant model predicting the observed class (0 if none)."""
        if 0 < self.positives < self.size:
            model = estimator.fit(self.examples)
        else:
            model = SQLTransformer(
                statement=f"SELECT *, {min(self.positives, 1)}D AS probability FROM __THIS__"
            )
        return Classifier(PipelineModel([self.assembler, model]))


def evaluate(scored_df: DataFrame) -> dict[str, float | None]:
    """Compute classification metrics from `probability` and `label`. Undefined metrics are None."""
    true_pos = "count_if(probability > 0.5 AND label = 1)"
    predicted_pos = "count_if(probability > 0.5)"
    actual_pos = "sum(label)"
    metrics_df = summarize(
        scored_df,
        accuracy="try_divide(count_if((probability > 0.5) = (label = 1)), count(*))",
        precision=f"try_divide({true_pos}, {predicted_pos})",
        recall=f"try_divide({true_pos}, {actual_pos})",
        f1=f"coalesce(try_divide(2 * {true_pos}, {predicted_pos} + {actual_pos}), 0D)",
        both_classes="min(label) < max(label)",
    )
    metrics = metrics_df.first().asDict()
    auc_scores = [None, None]
    if metrics.pop("both_classes"):
        auc_scores = run_in_parallel(
            scored_df.sparkSession,
            lambda: _area_under_curve(scored_df, "ROC"),
            lambda: _area_under_curve(scored_df, "PR"),
        )
    return metrics | dict(zip(["roc_auc", "pr_auc"], auc_scores))


def _area_under_curve(scored_df: DataFrame, curve: str) -> float:
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", metricName=f"areaUnder{curve}"
    )
    return evaluator.evaluate(scored_df)


def publish_metrics(
    lake: Lake, name: str, metrics: dict[str, dict[str, float | None]]
) -> DataFrame:
    """Log each model's metrics and publish them as a table with one row per model."""
    log.info("%s: %s", name, metrics)
    single_row_df = lake.spark.range(0, 1, numPartitions=1)
    metric_dfs = [
        with_literal_columns(
            single_row_df.select(
                [F.lit(scores[key]).cast("double").alias(key) for key in scores]
            ),
            model=model,
        )
        for model, scores in metrics.items()
    ]
    return lake.publish(name, union_all(metric_dfs))
