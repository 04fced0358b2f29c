"""Quality rules evaluated as a short-circuit cascade.

A document is rejected by the first rule it fails, and the statistics for later rules are never computed. Rules are
ordered by their cost and rejection rate, measured on a sample. The order affects the cost of the cascade and which
rule a rejection is attributed to, but never which documents are kept.
"""

import time
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.columns import unique_column_name
from tierhouse.llm.frames import annotate_documents
from tierhouse.llm.text_statistics import TextStatistics, statistic_columns

_VERDICT_COLUMNS = ("kept", "rejected_by")


@dataclass(frozen=True)
class QualityRule:
    name: str
    rejects: Callable[[TextStatistics], bool]


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's cost per document and its rejection rate among the documents that pass all earlier rules."""

    rule: QualityRule
    nanoseconds: float
    selectivity: float


PROSE_RULES = (
    QualityRule("too_short", lambda stats: stats["n_words"] < 50),
    QualityRule(
        "repeated_phrases", lambda stats: 2 * stats["n_repeat_words"] > stats["n_words"]
    ),
    QualityRule("repeated_lines", lambda stats: stats["dup_line_share"] > 0.5),
    QualityRule("many_symbols", lambda stats: stats["symbols_per_word"] > 0.2),
    QualityRule("few_real_words", lambda stats: stats["lettered_word_share"] < 0.7),
    QualityRule("shouting", lambda stats: stats["capital_share"] > 0.4),
    QualityRule("many_digits", lambda stats: stats["digit_share"] > 0.4),
    QualityRule(
        "odd_word_length", lambda stats: not 2.5 <= stats["mean_word_length"] <= 15
    ),
)


def order_rules(
    rules: Sequence[QualityRule],
    costs_ns: Sequence[float],
    outcome_counts: Mapping[tuple[bool, ...], int],
) -> list[RuleEstimate]:
    """Order rules greedily by the number of remaining documents they reject per unit of cost.

    `outcome_counts` counts documents by which rules reject them, so a rule that is redundant with an earlier one is
    ranked lower. Ties keep the input order.
    """
    pending, remaining, ordered = list(range(len(rules))), Counter(outcome_counts), []
    while pending:
        n_rejected = {
            i: sum(count for failed, count in remaining.items() if failed[i])
            for i in pending
        }
        best = max(pending, key=lambda i: n_rejected[i] / max(costs_ns[i], 1))
        ordered.append(
            RuleEstimate(
                rules[best],
                costs_ns[best],
                n_rejected[best] / max(remaining.total(), 1),
            )
        )
        pending.remove(best)
        remaining = Counter(
            {failed: count for failed, count in remaining.items() if not failed[best]}
        )
    return ordered


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    sample_size: int = 2_000,
    seed: int = 42,
) -> list[RuleEstimate]:
    """Profile each rule independently on about `sample_size` documents, then order the rules.

    If there are no rows, the input order is kept.
    """

    def profile_rules(texts: list[bytes]) -> Iterator[tuple]:
        for text in texts:
            failed, costs = [], []
            for rule in rules:
                start_ns = time.thread_time_ns()
                failed.append(bool(rule.rejects(TextStatistics(text))))
                costs.append(time.thread_time_ns() - start_ns)
            yield failed, costs

    sample = docs.select("text").sample(
        min(1.0, sample_size / max(docs.count(), 1)), seed
    )
    total_costs = F.array(*(F.sum(F.col("costs")[i]) for i in range(len(rules))))
    profiled = annotate_documents(
        sample, "broken array<boolean>, costs array<long>", profile_rules
    )
    groups = (
        profiled.groupBy("broken")
        .agg(F.count("*").alias("documents"), total_costs.alias("spent"))
        .collect()
    )
    outcome_counts = Counter({tuple(group.broken): group.documents for group in groups})
    mean_costs = [
        sum(group.spent[i] for group in groups) / max(outcome_counts.total(), 1)
        for i in range(len(rules))
    ]
    return order_rules(rules, mean_costs, outcome_counts)


def apply_cascade(
    docs: DataFrame, rules: Sequence[QualityRule], report: Sequence[str] = ()
) -> DataFrame:
    """Evaluate `rules` in order and add `kept`, `rejected_by` and the statistics named in `report`."""

    def evaluate_rules(texts: list[bytes]) -> Iterator[tuple]:
        for stats in map(TextStatistics, texts):
            rejected_by = next(
                (rule.name for rule in rules if rule.rejects(stats)), None
            )
            yield rejected_by is None, rejected_by, *(stats[name] for name in report)

    return annotate_documents(
        docs,
        ", ".join(["kept boolean", "rejected_by string", *statistic_columns(report)]),
        evaluate_rules,
    )


def judge_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    *,
    report: Sequence[str] = (),
    sample_size: int = 2_000,
) -> DataFrame:
    """Plan the cascade on a sample and apply it to every document, without a shuffle.

    Adds `kept`, `rejected_by` (null if kept) and the statistics named in `report`, replacing columns of those names.
    A null or empty text has no words, so the default rules reject it. Long texts are not truncated, duplicate rows
    get the same result, and empty input gives empty output.
    """
    return apply_cascade(
        docs,
        [estimate.rule for estimate in plan_cascade(docs, rules, sample_size)],
        report,
    )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = PROSE_RULES
) -> DataFrame:
    """Return the rows that pass `judge_quality`, with exactly the input columns."""
    temp_names = {
        name: unique_column_name(f"_{name.lower()}", docs)
        for name in docs.columns
        if name.lower() in _VERDICT_COLUMNS
    }
    passing_docs = judge_quality(docs.withColumnsRenamed(temp_names), rules).filter(
        "kept"
    )
    return passing_docs.drop(*_VERDICT_COLUMNS).toDF(*docs.columns)
