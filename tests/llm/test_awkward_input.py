"""Test all operators and stages on nulls, empty and long texts, duplicate rows, column name conflicts and empty input."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import prose, write_tables
from tests.support import to_multiset, create_df
from tierhouse.llm.decontamination import flag_contamination
from tierhouse.llm.language_id import fit_language_model, identify_language
from tierhouse.llm.license_scan import scan_licenses
from tierhouse.llm.quality_rules import judge_quality
from tierhouse.llm.rule_ensemble import fit_rule_ensemble, score_quality
from tierhouse.llm.secret_scan import scan_secrets
from tierhouse.llm.sharding import shard_corpus
from tierhouse.llm.simhash import find_near_duplicate_groups
from tierhouse.llm.toxicity import fit_toxicity, score_toxicity

BENCHMARK_TEXT = prose(9, 20)
# The password is a dummy value for this test.
LONG_TEXT = f"{prose(1, 350_000)} {BENCHMARK_TEXT} MIT License password=made-up-value"
ROWS = [
    (1, None, None, None, None),
    (2, "", "aa", "web", 0),
    (3, LONG_TEXT, "aa", "web", None),
    (4, prose(4), "bb", None, 1),
    (4, prose(4), "bb", None, 1),
    (5, prose(4), None, "books", 1),
    (None, prose(6), "bb", "books", 1),
]
CONFLICTING_COLUMNS = """score KEPT rejected_by n_words licenses secrets evidence lang_pred fingerprint component_id contaminated
    item_id text_hash hash rate weight target n_docs size Shard slot file row label fold count _metadata _described _id
    _rate _copy _leak_0 _kept _right_0 a.b""".split()


def create_labels_df(docs):
    return create_df(
        docs.sparkSession,
        "doc_id bigint, label int",
        [(1, 0), (2, None), (4, 1), (4, 0), (None, 1), (77, 1)],
    )


def create_benchmark_df(docs):
    return create_df(
        docs.sparkSession,
        "benchmark",
        [(None, BENCHMARK_TEXT), (None, BENCHMARK_TEXT), (1, None), (2, "")],
    )


# Each operator and the columns it adds.
OPERATORS = {
    "sharding": (lambda docs: shard_corpus(docs, 3), ["shard", "slot"]),
    "licences": (scan_licenses, ["n_words", "licenses"]),
    "classifier": (
        lambda docs: score_quality(
            docs, fit_rule_ensemble(docs, create_labels_df(docs), "label")
        ),
        ["score"],
    ),
    "rules": (judge_quality, ["kept", "rejected_by"]),
    "leaks": (
        lambda docs: flag_contamination(docs, create_benchmark_df(docs)),
        ["contaminated", "n_items", "containment", "item_id"],
    ),
    "secrets": (scan_secrets, ["secrets"]),
    "toxicity": (
        lambda docs: score_toxicity(
            docs, fit_toxicity(docs, create_labels_df(docs), "label")
        ),
        ["score", "evidence"],
    ),
    "language": (
        lambda docs: identify_language(docs, fit_language_model(docs)),
        ["lang_pred", "score", "code_bits"],
    ),
}

# For each operator, a value extractor and its expected results for the null, empty and long texts.
EXPECTATIONS = {
    "sharding": (lambda row: 0 <= row.shard < 3, [True, True, True]),
    "licences": (
        lambda row: [match.first_word for match in row.licenses],
        [[], [], [350_020]],
    ),
    "classifier": (lambda row: round(row.score, 3), [0.5, 0.5, 0.5]),
    "rules": (lambda row: row.kept, [False, False, True]),
    "leaks": (lambda row: row.n_items, [0, 0, 1]),
    "secrets": (
        lambda row: [secret.end for secret in row.secrets],
        [[], [], [len(LONG_TEXT)]],
    ),
    "toxicity": (lambda row: (round(row.score, 3), row.evidence), [(0.5, [])] * 3),
    "language": (lambda row: row.lang_pred, ["und", "und", "aa"]),
}


@pytest.fixture(scope="module")
def docs(spark):
    return create_df(spark, "documents", ROWS).withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMNS}
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("corpus"),
        [],
        benchmark=[{"text": BENCHMARK_TEXT}, {"item_id": 1}],
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_rows_and_passthrough_columns(docs, name):
    (operator, added_cols), (extract_value, expected) = (
        OPERATORS[name],
        EXPECTATIONS[name],
    )
    rows = operator(docs).collect()
    passthrough_cols = [
        column for column in CONFLICTING_COLUMNS if column.lower() not in added_cols
    ]
    assert sorted(rows[0].__fields__) == sorted(
        [*docs.columns[:5], *passthrough_cols, *added_cols]
    )
    assert Counter(row[:5] for row in rows) == Counter(ROWS)
    assert {row[column] for row in rows for column in passthrough_cols} == {"mine"}
    rows_by_id = {row.doc_id: row for row in rows}
    assert [extract_value(rows_by_id[doc_id]) for doc_id in (1, 2, 3)] == expected
    duplicate_text_outputs = {
        str([row[column] for column in added_cols])
        for row in rows
        if row.doc_id in (4, 5)
    }
    assert len(duplicate_text_outputs) == (3 if name == "sharding" else 1)


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_empty_input(spark, name):
    operator, added_cols = OPERATORS[name]
    result = operator(create_df(spark, "documents", []))
    assert result.collect() == [] and result.columns[5:] == added_cols


def test_near_duplicate_groups_handle_empty_texts_duplicate_rows_and_null_ids(
    spark, docs
):
    groups = to_multiset(find_near_duplicate_groups(docs), "doc_id", "component_id")
    assert groups == {
        (1, 1): 1,
        (2, 1): 1,
        (3, 3): 1,
        (4, 4): 2,
        (5, 4): 1,
        (None, None): 1,
    }


@pytest.mark.parametrize(
    ("stage", "ids"),
    [
        ("quality_rules", [3, 4, 4, 5, None]),
        ("simhash_near_dedup", [1, 3, 4, None]),
        ("decontamination", [1, 2, 4, 4, 5, None]),
        ("source_mixing", [1, 4, 4, 5, None] * 2),
        ("sharding", [1, 2, 3, 4, 4, 5, None]),
    ],
)
def test_stage_returns_expected_rows_unmodified(spark, docs, folder, stage, ids):
    stage_fn = dict(corpus_pipeline.STAGES)[stage]
    result = stage_fn(spark, docs, folder)
    rows = result.drop("shard", "slot").collect()
    assert stage == "sharding" or result.columns == docs.columns
    assert {row[:5] for row in rows} <= set(ROWS) and {
        value for row in rows for value in row[5:]
    } == {"mine"}
    # Mixing emits the two small sources exactly twice. Skip the largest source, whose extra copies are sampled.
    assert Counter(
        row.doc_id for row in rows if stage != "source_mixing" or row.source != "web"
    ) == Counter(ids)
    assert stage_fn(spark, create_df(spark, "documents", []), folder).collect() == []
