"""Test the rule cascade against reference text statistics, and the rule ensemble against held-out labels."""

import re
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    prose,
    create_texts_df,
    write_tables,
)
from tests.support import create_df
from tierhouse.llm import queries
from tierhouse.llm.logistic import fit_logistic, sigmoid
from tierhouse.llm.quality_rules import (
    PROSE_RULES,
    QualityRule,
    apply_cascade,
    order_rules,
    plan_cascade,
)
from tierhouse.llm.rule_ensemble import fit_rule_ensemble, score_quality
from tierhouse.llm.text_statistics import TextStatistics
from tierhouse.storage.layout import get_query_plan

BASE_STATISTICS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]

# Synthetic low-quality texts, keyed by the rule each one violates.
LOW_QUALITY_TEXTS = {
    "too_short": prose(1, 49),
    "repeated_phrases": f"{prose(2, 20)} " * 4,
    "repeated_lines": prose(3) + "\nmenu" * 9,
    "many_symbols": prose(4).replace(" ", "# "),
    "few_real_words": prose(5).replace(" ", " - "),
    "shouting": prose(6).upper(),
    "many_digits": prose(7, letters="0123456789ab"),
    "odd_word_length": " ".join(word * 5 for word in prose(8).split()),
}


def reference_statistics(text):
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    trigrams = [words[i : i + 3] for i in range(len(words) - 2)]
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigrams.count(trigram) > 1
        for offset in range(3)
    }
    n_dup_lines = sum(line in lines[:i] for i, line in enumerate(lines))
    return [
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        n_dup_lines,
        len(repeated_positions),
    ]


@given(st.text("ab é😀#|\n\n   \t\r\x0b\x1c ", max_size=80))
def test_text_statistics_match_reference(text):
    assert [
        TextStatistics(text.encode())[name] for name in BASE_STATISTICS
    ] == reference_statistics(text)


def test_report_includes_statistics_and_both_quality_flags(spark, tmp_path):
    half_repeated = f"{prose(1, 25)} {prose(2, 50)} {prose(1, 25)}"
    texts = [
        prose(0, 50),
        half_repeated,
        f"{prose(1, 26)} {prose(2, 50)} {prose(1, 26)}",
        *LOW_QUALITY_TEXTS.values(),
        *EDGE_CASE_TEXTS,
    ]
    report = queries.quality_verdicts(
        spark, write_tables(tmp_path, [{"text": text} for text in texts])
    )
    assert [dtype for _, dtype in report.dtypes] == ["bigint"] * 6 + ["boolean"] * 2
    rows = collect_sorted_by_id(report)
    assert [[row[name] for name in BASE_STATISTICS] for row in rows] == [
        reference_statistics(text or "") for text in texts
    ]
    assert [row.doc_id for row in rows if row.kept] == [0, 1]
    assert [row.doc_id for row in rows if not row.base_failed] == [
        0,
        1,
        5,
        6,
        7,
        8,
        9,
        10,
    ]


@pytest.mark.parametrize("rule", PROSE_RULES, ids=lambda rule: rule.name)
def test_rule_rejects_low_quality_text_and_accepts_prose(rule):
    assert rule.rejects(TextStatistics(LOW_QUALITY_TEXTS[rule.name].encode()))
    assert not rule.rejects(TextStatistics(prose(0).encode()))


def test_rules_are_ordered_by_marginal_rejections_per_unit_cost():
    rules = [QualityRule(name, bool) for name in ("costly", "echo", "cheap", "rare")]
    outcome_counts = {
        (True, True, True, False): 50,
        (True, False, False, True): 10,
        (False,) * 4: 40,
    }
    plan = order_rules(rules, [1000, 11, 10, 20], outcome_counts)
    expected = [("cheap", 0.5), ("rare", 0.2), ("costly", 0), ("echo", 0)]
    assert [(estimate.rule.name, estimate.selectivity) for estimate in plan] == expected


def test_slow_rule_is_profiled_and_ordered_last(spark):
    slow_rule = QualityRule(
        "slow", lambda stats: sum(range(200_000)) and stats["n_words"] < 50
    )
    plan = plan_cascade(
        create_texts_df(spark, ["short", prose(0)] * 20), [slow_rule, PROSE_RULES[0]]
    )
    assert [(estimate.rule.name, estimate.selectivity) for estimate in plan] == [
        ("too_short", 0.5),
        ("slow", 0),
    ]


def test_cascade_short_circuits_on_first_rejection(spark):
    rules = [
        PROSE_RULES[0],
        QualityRule("needs words", lambda stats: 1 / stats["n_words"] > 1),
    ]
    result = apply_cascade(create_texts_df(spark, ["", prose(0)]), rules)
    assert [row.rejected_by for row in collect_sorted_by_id(result)] == [
        "too_short",
        None,
    ]
    plan = get_query_plan(result.filter("kept"), "simple")
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(1)
    features = rng.integers(0, 2, (2_000, 30))
    labels = rng.random(2_000) < sigmoid(3 * features[:, 0] - 2 * features[:, 1] - 1)
    intercept, *weights = fit_logistic(features, labels, lasso=0.02)
    residuals = sigmoid(intercept + features @ weights) - labels
    gradient = features.T @ residuals / len(labels)
    assert np.sign(weights).tolist() == [1, -1] + [0] * 28
    np.testing.assert_allclose(
        [residuals.mean(), *gradient[:2]], [0, -0.02, 0.02], atol=1e-4
    )
    assert np.abs(gradient[2:]).max() <= 0.02


def test_ensemble_learns_conjunction_and_compiles_to_column_expression(spark):
    texts = [prose(seed, 10 + seed % 2 * 90) for seed in range(240)]
    texts = [text.upper() if seed % 4 > 1 else text for seed, text in enumerate(texts)]
    true_labels = [int(seed % 4 != 3) for seed in range(240)]
    docs = create_texts_df(spark, texts)
    labels = create_df(
        spark, "doc_id bigint, quality int", list(enumerate(true_labels[:200]))
    )
    model = fit_rule_ensemble(docs, labels, max_examples=150)
    assert (
        0 < len(model.weights) <= 6
        and max(map(len, model.weights)) > 1
        and " if " in str(model)
    )
    assert (
        fit_rule_ensemble(docs.repartition(3), labels.repartition(2), max_examples=150)
        == model
    )
    for row in score_quality(docs, model).collect():
        active_weights = [
            weight
            for rule, weight in model.weights.items()
            if all(cond.on(row[cond.statistic]) for cond in rule)
        ]
        assert row.score == pytest.approx(
            sigmoid(model.intercept + sum(active_weights))
        )
        assert (row.score >= 0.7) == true_labels[row.doc_id]


def test_predicts_held_out_quality_labels(spark, medium_data):
    scores = queries.quality_scores(spark, medium_data)
    assert scores.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    rows = scores.join(
        spark.read.parquet(f"{medium_data}/labels.parquet"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    confusion = Counter((row.quality, row.predicted) for row in rows if row.held_out)
    assert (
        confusion[0, 0] >= 9 * confusion[0, 1]
        and confusion[1, 1] >= 30 * confusion[1, 0]
        and confusion[0, 0] > 5
    )
