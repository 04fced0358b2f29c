"""Test SimHash fingerprints and near-duplicate groups against brute-force reference implementations."""

import random
import re

import numpy as np
import pytest
import xxhash

from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted_by_id, prose, write_tables
from tests.support import assert_rows, create_df
from tierhouse.llm import frames, queries, vantage_tree
from tierhouse.llm.components import connected_components
from tierhouse.llm.simhash import drop_near_duplicates, fingerprint, group_fingerprints


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(fingerprints, max_distance):
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels = np.arange(len(fingerprints))
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, len(fingerprints)).min(axis=1), labels
    ):
        labels = new_labels
    return labels.tolist()


def flip_random_bits(rng, value, num_bits):
    return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))


def make_clustered_fingerprints():
    """Generate pairs at Hamming distances 0 to 6, a dense cluster, a long chain and exact duplicates."""
    rng = random.Random(5)
    fingerprints = [rng.getrandbits(64) for _ in range(400)] + [0, 2**64 - 1]
    fingerprints += [
        flip_random_bits(rng, value, i % 7) for i, value in enumerate(fingerprints)
    ]
    fingerprints += [
        flip_random_bits(rng, fingerprints[0], rng.randint(0, 4)) for _ in range(900)
    ]
    for _ in range(60):
        fingerprints.append(flip_random_bits(rng, fingerprints[-1], 3))
    rng.shuffle(fingerprints)
    return fingerprints


def create_fingerprints_df(spark, fingerprints):
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    return create_df(
        spark, "doc_id bigint, fingerprint bigint", list(enumerate(signed))
    )


def test_near_duplicates_report_matches_reference(spark, tmp_path):
    base = prose(1, 1_500)
    texts = [
        base + " end",
        prose(2),
        base.upper(),
        "start " + base,
        "a b c d",
        "spam " * 50,
        "spam " * 3,
        *EDGE_CASE_TEXTS,
    ]
    rows = collect_sorted_by_id(
        queries.near_duplicates(
            spark, write_tables(tmp_path, [{"text": text} for text in texts])
        )
    )
    fingerprints = list(map(plain_fingerprint, texts))
    assert [row.fingerprint for row in rows] == [
        f"{value:016x}" for value in fingerprints
    ]
    assert [row.component_id for row in rows] == reference_components(fingerprints, 3)
    assert [row.component_id for row in rows[:4]] == [0, 1, 0, 0] and len(
        set(fingerprints[:4])
    ) > 2


def test_deduplication_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    rows = [
        (None, 1),
        (None, 2),
        (None, 2),
        (None, 3),
        (7, 3),
        (7, 4),
        (5, 4),
        (5, 5),
        (5, 5),
    ]
    docs_df = create_df(
        spark,
        "doc_id bigint, seed int, text string",
        [(*row, prose(row[1])) for row in rows],
    )
    assert_rows(
        drop_near_duplicates(docs_df).drop("text"),
        [(None, 1), (None, 2), (7, 3), (5, 4), (5, 5)],
    )


def test_fingerprint_counts_all_shingles_in_long_text():
    text = "a " * 70_000 + "b " * 70_010
    assert fingerprint(text.encode(), 3) % 2**64 == plain_fingerprint("b b b")


@pytest.mark.parametrize(
    ("max_distance", "shard_rows"), [(0, 10_000), (3, 10_000), (3, 150), (4, 10_000)]
)
def test_group_fingerprints_matches_brute_force(spark, max_distance, shard_rows):
    fingerprints = make_clustered_fingerprints()
    groups_df = group_fingerprints(
        create_fingerprints_df(spark, fingerprints), max_distance, shard_rows
    )
    assert [
        row.component_id for row in collect_sorted_by_id(groups_df)
    ] == reference_components(fingerprints, max_distance)


def test_vantage_trees_find_all_near_pairs_with_few_comparisons(monkeypatch):
    points = np.unique(np.array(make_clustered_fingerprints(), np.uint64))
    points = np.concatenate(
        [points, np.random.default_rng(1).integers(0, 2**64, 3_000, np.uint64)]
    )
    expected = set(zip(*np.nonzero(np.bitwise_count(points[:, None] ^ points) <= 3)))
    indices = np.arange(len(points))
    comparison_counts = []
    count_bits = np.bitwise_count
    monkeypatch.setattr(
        np,
        "bitwise_count",
        lambda values: comparison_counts.append(values.size) or count_bits(values),
    )
    searches = [
        vantage_tree.search(points, indices, indices, 0 * indices, root, 0, 3)
        for root in (2, 3)
    ]
    assert {
        pair for search in searches for block in search for pair in zip(*block)
    } == expected
    assert sum(comparison_counts) < len(points) ** 2 / 8


def test_link_count_is_bounded_for_dense_cluster(spark):
    fingerprints = [
        (1 << low) | (1 << high) for high in range(64) for low in range(high)
    ]
    links_df = vantage_tree.find_near_duplicate_links(
        create_fingerprints_df(spark, fingerprints), 4
    )
    assert len(fingerprints) <= links_df.count() < 40 * len(fingerprints)


def test_connected_components_on_path_and_star_graphs(spark):
    chain = random.Random(1).sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(500, 600)),
        (7_000, 7_000),
    ]
    expected = [(node, -100) for node in range(-99, 100)] + [
        (node, 500) for node in (*range(501, 600), 900)
    ]
    assert_rows(
        connected_components(
            create_df(spark, "one bigint, other bigint", edges * 2), 302
        ),
        expected,
    )


def test_skewed_lookup_join_is_correct_when_only_hot_keys_are_broadcast(
    spark, monkeypatch
):
    df = create_df(spark, "key int", [(1,)] * 5 + [(None,), (None,), (2,), (3,)])
    lookup_df = create_df(
        spark, "key int, name string, n int", [(1, "a", 5), (None, "b", 2), (2, "c", 1)]
    )
    monkeypatch.setattr(frames, "HOT_KEYS", 2)
    expected = [(1, "a")] * 5 + [(None, "b")] * 2 + [(2, "c"), (3, None)]
    assert_rows(frames.join_skewed_lookup(df, lookup_df, "key", "n"), expected)
