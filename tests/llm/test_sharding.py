"""Test that transfer plans minimize data movement and that shard layouts preserve the input rows."""

import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted_by_id, prose, write_tables
from tests.support import to_multiset, watched
from tierhouse.llm import queries, sharding
from tierhouse.llm.sharding import ShardedCorpus, shard_corpus
from tierhouse.llm.transfers import min_cost_flow, plan_transfers


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@given(
    st.lists(
        st.tuples(st.integers(0, 50), st.integers(0, 50), st.sampled_from("xyz")),
        min_size=1,
        max_size=9,
    )
)
def test_transfer_plan_minimizes_total_and_cross_zone_bytes(shards):
    sizes, capacities, zones = map(list, zip(*shards))
    capacities[0] += max(sum(sizes) - sum(capacities), 0)
    transfers = plan_transfers(
        dict(enumerate(sizes)), capacities, dict(enumerate(zones))
    )
    excess = Counter()
    for shard, (size, capacity) in enumerate(zip(sizes, capacities)):
        assert sum(move.size for move in transfers if move.origin == shard) == size
        assert sum(move.size for move in transfers if move.target == shard) <= capacity
        excess[zones[shard]] += size - capacity
    assert sum(move.size for move in transfers if move.origin == move.target) == sum(
        map(min, sizes, capacities)
    )
    assert (
        sum(move.size for move in transfers if zones[move.origin] != zones[move.target])
        == (+excess).total()
    )


def test_min_cost_flow_reroutes_when_cheapest_path_blocks_another():
    arcs = {
        ("s", "a"): (1, 0),
        ("s", "b"): (1, 5),
        ("a", "b"): (1, 0),
        ("a", "t"): (1, 5),
        ("b", "t"): (1, 0),
    }
    assert min_cost_flow(arcs, "s", "t") == {
        ("s", "a"): 1,
        ("s", "b"): 1,
        ("a", "t"): 1,
        ("b", "t"): 1,
    }


def test_transfer_plan_has_linear_size_and_rejects_insufficient_capacity():
    assert (
        len(plan_transfers(dict.fromkeys(range(10_000), 12), [10] * 12_000)) <= 22_000
    )
    with pytest.raises(ValueError):
        plan_transfers({0: 5}, [2, 2])


def test_reshard_rewrites_only_files_with_moved_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sharding, "_SLOTS_PER_PAGE", 7)
    df = spark.range(0, 120, numPartitions=12).select(
        F.col("id").alias("doc_id"), F.lit("é").alias("text")
    )
    df.write.parquet(f"{tmp_path}/source")
    source_df = spark.read.parquet(f"{tmp_path}/source")
    original = ShardedCorpus.adopt(source_df, 2, f"{tmp_path}/two")
    with watched(spark) as metrics:
        resharded = original.reshard([450, 450, 400], f"{tmp_path}/a path with spaces")
    assert not any(
        "text#" in node
        for plan in metrics.plans
        for node in plan.split("\n\n")
        if ") Exchange" in node
    )

    before = collect_sorted_by_id(original.read())
    after = collect_sorted_by_id(resharded.read())
    assert Counter(row.shard for row in after) == {0: 45, 1: 45, 2: 30}
    assert sum(old == new for old, new in zip(before, after, strict=True)) == 90
    assert sum("/source/" in row.file for row in resharded.manifest().collect()) == 8
    assert_contiguous_slots(after)

    merged_df = (
        ShardedCorpus(spark, resharded.path).reshard(1, f"{tmp_path}/one").read()
    )
    assert to_multiset(merged_df, "doc_id", "text", "shard") == to_multiset(
        source_df.withColumn("shard", F.lit(0))
    )
    assert_contiguous_slots(merged_df.collect())


def test_read_prunes_superseded_files_and_bucket_collisions_add_no_rows(
    spark, tmp_path, monkeypatch
):
    df = spark.range(0, 12_000, numPartitions=12).selectExpr(
        "id AS doc_id", "'x' AS text"
    )
    df.write.parquet(f"{tmp_path}/source")
    original = ShardedCorpus.adopt(
        spark.read.parquet(f"{tmp_path}/source"), 2, f"{tmp_path}/two"
    )
    resharded = original.reshard(4, f"{tmp_path}/four")
    with watched(spark) as pruned_scan:
        rows = to_multiset(resharded.read())
    monkeypatch.setattr(sharding, "_FILE_BUCKETS", 1)
    with watched(spark) as full_scan:
        assert to_multiset(resharded.read()) == rows
    assert (
        rows.total() == 12_000 <= pruned_scan.rows_read < 15_000
        and full_scan.rows_read >= 18_000
    )


def test_shard_corpus_respects_filter_on_file_source(spark, tmp_path):
    spark.range(0, 20, numPartitions=2).selectExpr(
        "id AS doc_id", "'x' AS text"
    ).write.parquet(f"{tmp_path}/source")
    rows = shard_corpus(
        spark.read.parquet(f"{tmp_path}/source").filter("doc_id % 2 = 0"), 5
    ).collect()
    assert sorted(row.doc_id for row in rows) == list(range(0, 20, 2))
    assert Counter(row.shard for row in rows) == dict.fromkeys(range(5), 2)


def test_report_lists_each_document_once_in_balanced_shards(spark, tmp_path):
    texts = (
        [prose(seed, seed % 40) for seed in range(1_500)]
        + EDGE_CASE_TEXTS
        + ["a copy " * 9] * 700
    )
    report_df = queries.balanced_shards(
        spark, write_tables(tmp_path, [{"text": text} for text in texts])
    )
    assert [dtype for _, dtype in report_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "string",
        "int",
        "bigint",
        "int",
    ]
    rows = collect_sorted_by_id(report_df)
    sizes = Counter()
    for row, data in zip(rows, ((text or "").encode() for text in texts), strict=True):
        assert (row.size, row.text_crc32, row.law, row.grown_shard) == (
            len(data) + 8,
            zlib.crc32(data),
            "bytes",
            None,
        )
        sizes[row.shard] += row.size
    assert_contiguous_slots(rows)
    assert all(
        abs(sizes[shard] - sizes.total() / 24) <= max(row.size for row in rows)
        for shard in range(24)
    )
