"""Test mix targets against hand-calculated values, and copy counts against sampling rates."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import collect_sorted_by_id, write_tables
from tests.support import to_multiset, create_df, watched
from tierhouse.llm import queries
from tierhouse.llm.mixing import mix_sources, plan_mix

SOURCES_SCHEMA = "source string, source_size bigint, weight double"


@pytest.mark.parametrize(
    ("budget", "targets"),
    [
        (0.03, [10, 10, 10, 0, 0]),
        (0.6, [20, 200, 380, 0, 0]),
        (5, [20, 200, 1600, 0, 0]),
        (0, [0] * 5),
    ],
    ids=["none full", "the excess fills a second source", "all full", "no budget"],
)
def test_redistributes_excess_budget_from_capped_sources(spark, budget, targets):
    sources = [
        ("a", 10, 1.0),
        ("b", 100, 1.0),
        ("c", 800, 1.0),
        ("d", 0, 5.0),
        ("e", 90, None),
    ]
    plan = (
        plan_mix(create_df(spark, SOURCES_SCHEMA, sources), budget, max_repeats=2)
        .orderBy("source")
        .collect()
    )
    assert [row.target for row in plan] == pytest.approx(targets)
    assert [row.rate * row.source_size for row in plan] == pytest.approx(targets)


def test_copy_counts_match_sampling_rate_regardless_of_partitioning(spark):
    docs = spark.range(12_000).select(
        F.col("id").alias("doc_id"), F.expr("string(nullif(id % 4, 0)) AS source")
    )
    plan = create_df(
        spark,
        "source string, rate double, n_docs bigint",
        [(None, 2.25, 1), ("1", 0.5, 1), ("2", 2.0, 1)],
    )
    copy_counts = to_multiset(mix_sources(docs, plan), "doc_id")
    assert (
        copy_counts
        == to_multiset(mix_sources(docs.repartition(5), plan), "doc_id")
        != to_multiset(mix_sources(docs, plan, 7), "doc_id")
    )
    histograms = [
        Counter(copy_counts[doc_id,] for doc_id in range(source, 12_000, 4))
        for source in range(4)
    ]
    expected = [{2: 2_250, 3: 750}, {0: 1_500, 1: 1_500}, {2: 3_000}, {0: 3_000}]
    assert histograms == [pytest.approx(counts, abs=100) for counts in expected]


def test_report_weights_sources_in_code_point_order_without_python_udfs(
    spark, tmp_path
):
    word_counts = {"Z": 2, "a": 40, "é": 30, None: 28}
    documents = [
        {"source": source, "text": "w w\x0b" * size}
        for source, size in word_counts.items()
    ] * 500
    with watched(spark) as activity:
        report = queries.source_mix(
            spark, write_tables(tmp_path, [*documents, {"source": "a"}])
        )
        rows = collect_sorted_by_id(report)
    assert activity.plans and not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop", "".join(activity.plans)
    )
    assert [dtype for _, dtype in report.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "double",
        "bigint",
    ]
    assert (len(rows), rows[-1].size, rows[-1].taken) == (2_001, 0, 0)
    # The budget is 150 words per set of four documents. Z is capped at 4, null at 56 and é at 60, leaving 30 for "a".
    for offset, (size, target) in enumerate(zip(word_counts.values(), [4, 30, 60, 56])):
        source_rows = rows[offset:2_000:4]
        assert {
            (row.size, row.source_size, round(row.target, 6)) for row in source_rows
        } == {(size, 500 * size, 500 * target)}
        assert {row.taken for row in source_rows} <= {0, size, 2 * size}
        assert sum(row.taken for row in source_rows) == pytest.approx(
            500 * target, rel=0.08
        )


def test_report_counts_rows_with_duplicate_or_null_ids_separately(spark, tmp_path):
    small_docs = [
        {"doc_id": doc_id, "source": "a", "text": "w " * size}
        for doc_id, size in [(0, 2), (0, 3), (None, 5)]
    ]
    report = queries.source_mix(
        spark,
        write_tables(
            tmp_path, [*small_docs, small_docs[0], {"source": "b", "text": "w " * 90}]
        ),
    )
    assert to_multiset(report.where("size < 90"), "doc_id", "size", "taken") == {
        (0, 2, 4): 2,
        (0, 3, 6): 1,
        (None, 5, 10): 1,
    }
