"""Test the Bloom filter and skew-aware joins against standard joins."""

import pytest

from tests.support import to_multiset, settings, watched
from tierhouse.llm import frames
from tierhouse.llm.frames import join_with_bloom_filter, join_skewed_lookup
from tierhouse.operators.joins import join_null_safe
from tierhouse.session import materialize

NO_AUTO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.mark.parametrize(
    ("words", "most_shuffled"),
    [(2**21, 500), (1, 21_000)],
    ids=["roomy filter", "full filter"],
)
def test_bloom_filter_join_is_exact_and_filters_before_shuffle(
    spark, monkeypatch, words, most_shuffled
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(frames, "_FILTER_WORDS", words)
    df = spark.range(20_000).selectExpr("string(nullif(id, 7)) AS key", "id AS _word")
    lookup_df = spark.range(100).selectExpr(
        "string(nullif(id div 2 * 500, 0)) AS key", "id AS value"
    )
    with settings(spark, NO_AUTO_BROADCAST), watched(spark) as activity:
        joined = to_multiset(join_with_bloom_filter(df, lookup_df, "key"))
    assert joined == to_multiset(df.join(lookup_df, "key")) and joined.total() == 78
    assert 78 <= activity.rows_shuffled < most_shuffled


def test_skewed_lookup_join_does_not_shuffle_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(frames, "HOT_KEYS", 10)
    df = spark.range(9_000).selectExpr(
        "id", "CASE WHEN id < 100 THEN id WHEN id < 5000 THEN -1 END AS key"
    )
    lookup_df = materialize(
        df.groupBy("key").count().selectExpr("*", "coalesce(key, 5) * 2 AS value")
    )
    with settings(spark, NO_AUTO_BROADCAST), watched(spark) as activity:
        joined = to_multiset(join_skewed_lookup(df, lookup_df, "key", "count"))
    assert joined == to_multiset(
        join_null_safe(df, lookup_df.drop("count"), ["key"], "left")
    )
    assert activity.rows_shuffled < 500
