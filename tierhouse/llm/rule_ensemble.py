"""An interpretable rule-based quality classifier (Friedman and Popescu, "Predictive learning via rule ensembles").

Shallow boosted trees are trained on text statistics, and the path to each node is a candidate rule. A lasso logistic
regression selects a sparse subset of the rules, which is compiled into a single Spark column expression.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.columns import all_of
from tierhouse.llm.frames import sample_labelled_documents
from tierhouse.llm.logistic import fit_logistic
from tierhouse.llm.text_statistics import RATIOS, with_statistics

FEATURES = ("n_words", *RATIOS)

_LEARNING_RATE, _SMALLEST_LEAF = 0.1, 3


@dataclass(frozen=True, order=True)
class Condition:
    """The predicate `statistic > threshold` if `above` is set, otherwise `statistic <= threshold`."""

    statistic: str
    above: bool
    threshold: float

    def on(self, values):
        """Apply the condition to an array or to a Column."""
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Conjunction = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    intercept: float
    weights: dict[Conjunction, float]

    def statistics(self) -> list[str]:
        return sorted(
            {condition.statistic for rule in self.weights for condition in rule}
        )

    def score(self) -> Column:
        """Return the probability of label 1, computed from columns named after the statistics."""
        logit = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            logit += F.when(
                all_of(condition.on(F.col(condition.statistic)) for condition in rule),
                weight,
            ).otherwise(0.0)
        return 1 / (1 + F.exp(-logit))

    def __str__(self) -> str:
        rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = [
            f"{weight:+.2f} if {' and '.join(map(str, rule))}" for rule, weight in rules
        ]
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    *,
    max_examples: int = 20_000,
    n_trees: int = 30,
    max_depth: int = 3,
    lasso: float = 0.002,
    seed: int = 42,
) -> RuleEnsemble:
    """Fit a rule ensemble on at most `max_examples` documents labelled 0 or 1 in `labels` (`doc_id`, `label_col`).

    Only the examples' statistics are collected to the driver. Null labels are ignored. With a single class there are no
    rules and every text gets that class; with no examples every text scores 0.5. The fit does not depend on partitioning.
    """
    examples = with_statistics(
        sample_labelled_documents(docs, labels, label_col, max_examples), FEATURES
    ).drop("text")
    table = examples.orderBy(*examples.columns).limit(max_examples).toArrow()
    features = {name: table[name].to_numpy() for name in FEATURES}
    targets = table["label"].to_numpy()
    rules = generate_candidate_rules(
        features, targets, n_trees, max_depth, np.random.default_rng(seed)
    )
    rule_matrix = (
        np.array([_evaluate_rule(rule, features) for rule in rules])
        .reshape(len(rules), len(targets))
        .T
    )
    intercept, *weights = fit_logistic(rule_matrix, targets, lasso).tolist()
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}
    )


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add `score` (0 to 1) and the statistics used by the rules, replacing columns of those names.

    The score depends only on the full text, so duplicate rows get the same score. A null or empty text is scored with
    all statistics at 0. Empty input gives empty output. No shuffle is required.
    """
    required_stats = model.statistics()
    return (
        with_statistics(docs, required_stats) if required_stats else docs
    ).withColumn("score", model.score())


def generate_candidate_rules(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    n_trees: int,
    max_depth: int,
    rng: np.random.Generator,
) -> list[Conjunction]:
    """Return the decision paths of boosted trees, each trained on half of the examples and half of the features.

    Paths that select identical or complementary sets of examples are deduplicated, keeping the shortest.
    """
    if len(set(labels)) < 2:
        return []
    residuals, paths = labels - labels.mean(), []
    for _ in range(n_trees):
        rows = rng.permutation(len(labels))[: (len(labels) + 1) // 2]
        feature_names = rng.permutation(list(features))[
            : (len(features) + 1) // 2
        ].tolist()
        nodes = list(
            _grow_tree(
                {name: features[name] for name in feature_names},
                residuals,
                rows,
                (),
                max_depth,
            )
        )
        for path, leaf_value in nodes:
            if path:
                paths.append(_simplify_path(path))
                residuals = residuals - _LEARNING_RATE * leaf_value * _evaluate_rule(
                    path, features
                )
    unique_paths = {}
    for path in sorted(paths, key=len):
        mask = _evaluate_rule(path, features)
        unique_paths.setdefault(np.packbits(mask ^ mask[0]).tobytes(), path)
    return list(unique_paths.values())


def _grow_tree(
    features: dict[str, np.ndarray],
    residuals: np.ndarray,
    rows: np.ndarray,
    path: Conjunction,
    depth: int,
) -> Iterator[tuple[Conjunction, float]]:
    """Yield the path and prediction of each node of a least-squares regression tree. Internal nodes predict 0."""
    splits = [
        (*_find_best_split(column[rows], residuals[rows]), name)
        for name, column in features.items()
        if depth
    ]
    gain, threshold, name = max(splits, default=(0.0, 0.0, ""))
    if gain < 1e-9:
        yield path, residuals[rows].mean()
        return
    yield path, 0.0
    for condition in (
        Condition(name, False, threshold),
        Condition(name, True, threshold),
    ):
        yield from _grow_tree(
            features,
            residuals,
            rows[condition.on(features[name][rows])],
            (*path, condition),
            depth - 1,
        )


def _find_best_split(column: np.ndarray, residuals: np.ndarray) -> tuple[float, float]:
    """Return the largest reduction in squared error and its split threshold, the midpoint of two adjacent values."""
    order = np.argsort(column, kind="stable")
    column, n_left = column[order], np.arange(1, len(column))
    n_right = len(column) - n_left
    gains = (
        np.cumsum(residuals[order] - residuals.mean())[:-1] ** 2
        * len(column)
        / (n_left * n_right)
    )
    gains[
        (column[1:] == column[:-1]) | (np.minimum(n_left, n_right) < _SMALLEST_LEAF)
    ] = 0
    if not gains.any():
        return 0.0, 0.0
    best_index = gains.argmax()
    return (
        float(gains[best_index]),
        float(column[best_index] + column[best_index + 1]) / 2,
    )


def _simplify_path(path: Sequence[Condition]) -> Conjunction:
    """Keep only the last condition for each statistic and direction, since it is the tightest bound."""
    return tuple(
        sorted(
            {
                (condition.statistic, condition.above): condition for condition in path
            }.values()
        )
    )


def _evaluate_rule(rule: Conjunction, features: dict[str, np.ndarray]) -> np.ndarray:
    return np.logical_and.reduce(
        [condition.on(features[condition.statistic]) for condition in rule]
    )
