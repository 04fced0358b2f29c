"""Test containment search against a brute-force comparison of every document with every benchmark item."""

import random
import re

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    prose,
    create_texts_df,
    write_tables,
)
from tests.support import (
    assert_rows,
    assert_tables_equal,
    create_df,
    run_sql,
    settings,
    watched,
)
from tierhouse.llm import frames, queries
from tierhouse.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    flag_contamination,
    shingle_items,
    sketch_items,
)
from tierhouse.llm.sql import BENCHMARK_LEAKS


def containment(text, item):
    doc_words, item_words = (
        re.findall(r"[^\W_]+", (value or "").lower()) for value in (text, item)
    )
    n = min(len(item_words), 5)
    doc_shingles, item_shingles = (
        {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}
        for words in (doc_words, item_words)
    )
    return len(doc_shingles & item_shingles) / len(item_shingles)


@pytest.mark.parametrize(
    ("threshold", "broadcast_bytes"), [(0.8, 2**25), (0.5, 0), (1.0, 2**25)]
)
def test_find_contamination_matches_brute_force(
    spark, monkeypatch, threshold, broadcast_bytes
):
    rng = random.Random(1)
    items = [
        prose(size, size) for size in (1, 4, 5, 6, 9, 12, 14, 20, 21, 36, 37, 68, 150)
    ] + [None, "", "?!"]
    texts = [*EDGE_CASE_TEXTS, *items]
    for seed, words in enumerate(
        item.split() for item in items[:-3] for _ in range(14)
    ):
        edit_pos = rng.randint(0, len(words) // 3)
        edited_words = (
            words[edit_pos:]
            if seed % 2
            else [*words[:edit_pos], "changed", *words[edit_pos + 1 :]]
        )
        texts.append(
            f"{prose(1_000 + seed, 40)} {', '.join(edited_words).upper()}\n{prose(2_000 + seed, 9)}"
        )
    pairs = [
        (doc_id, item_id)
        for doc_id in range(len(texts))
        for item_id in range(len(items) - 3)
    ]
    scores = {
        (doc_id, item_id): containment(texts[doc_id], items[item_id])
        for doc_id, item_id in pairs
    }

    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", broadcast_bytes)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        benchmark = create_df(spark, "benchmark", list(enumerate(items)) * 2)
        matches_df = find_contamination(
            create_texts_df(spark, texts), benchmark, threshold=threshold
        ).drop("text_hash")
        assert_rows(
            matches_df,
            [(*pair, score) for pair, score in scores.items() if score >= threshold],
        )


def test_short_items_are_found_inside_longer_documents(spark, tmp_path):
    # Synthetic benchmark items.
    items = [
        "zyx",
        "qua wex",
        "这是一个编造的问题，没有空格，也没有答案",
        "vij woc xuf yog",
        prose(1, 20),
    ]
    contaminated = [
        f"{prose(2)} ZYX",
        f"Qua, wex! {prose(3)}",
        *(f"{prose(4)}: {item}. {prose(5)}" for item in items[2:]),
    ]
    texts = [*contaminated, f"{prose(6)} zyxx wex qua", "vij woc xuf"]
    benchmark = [
        {"item_id": item_id, "text": item} for item_id, item in enumerate(items)
    ]
    data_dir = write_tables(
        tmp_path, [{"text": text} for text in texts], benchmark=benchmark
    )
    report = queries.benchmark_leaks(spark, data_dir).toArrow().sort_by("doc_id")
    assert report["n_items"].to_pylist() == [1] * 5 + [0] * 2
    assert_tables_equal(report, run_sql(data_dir, BENCHMARK_LEAKS))
    clean_df = drop_contaminated(
        create_texts_df(spark, texts),
        create_df(spark, "benchmark", list(enumerate(items))),
    )
    assert [row.doc_id for row in collect_sorted_by_id(clean_df)] == [5, 6]


def test_sketches_are_compact_and_exclude_shared_template(spark):
    items = [
        (seed, f"answer the question below in one word {prose(seed, 61)}")
        for seed in range(30)
    ]
    sketches = sketch_items(
        shingle_items(create_df(spark, "benchmark", items), 5, 0.8), 0.8
    ).collect()
    assert len({row.hash for row in sketches}) == len(sketches) == 30 * 14


def test_best_match_has_highest_containment_then_lowest_item_id(spark):
    passage = prose(1, 30)
    benchmark = create_df(
        spark, "benchmark", [(1, f"{passage} more"), (3, passage), (2, passage)]
    )
    rows = collect_sorted_by_id(
        flag_contamination(create_texts_df(spark, [passage, prose(2)]), benchmark)
    )
    assert [row[2:] for row in rows] == [(True, 3, 1.0, 2), (False, 0, None, None)]
    assert (
        not flag_contamination(create_texts_df(spark, [passage]), benchmark.limit(0))
        .first()
        .contaminated
    )


def test_report_matches_sql_without_python_udfs(spark, medium_data):
    with watched(spark) as activity:
        report = queries.benchmark_leaks(spark, medium_data).toArrow()
    assert activity.plans and not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop", "".join(activity.plans)
    )
    assert any(report["contaminated"].to_pylist())
    assert_tables_equal(report, run_sql(medium_data, BENCHMARK_LEAKS))
