"""End-to-end tests of the five pipeline stages on a corpus with known defects."""

from collections import Counter

import corpus_pipeline
from tests.llm.support import prose, write_tables
from tests.support import to_multiset
from tierhouse.sources.tables import load


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    long_text = prose(100, 2_000)
    item = prose(101, 25)
    clean = [long_text, *map(prose, range(59))]
    # Synthetic low-quality, duplicate and contaminated texts.
    low_quality = ["too short", None, prose(102).upper()]
    duplicates = [f"{long_text} end", clean[7]]
    contaminated = [f"{prose(103)} {item}"]
    documents = [
        {"text": text, "source": f"s{i % 3}"}
        for i, text in enumerate([*clean, *contaminated, *duplicates, *low_quality])
    ]
    data_dir = write_tables(
        tmp_path, documents, benchmark=[{"item_id": 1, "text": item}]
    )

    shards = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out")
    *filtered_dfs, mixed_df, _ = (
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    )
    assert all(
        df.dtypes == load(spark, data_dir, "documents").dtypes
        for df in (*filtered_dfs, mixed_df)
    )
    assert [sorted(row.doc_id for row in df.collect()) for df in filtered_dfs] == [
        [*range(n)] for n in (63, 61, 60)
    ]
    copy_counts = Counter(row.doc_id for row in mixed_df.collect())
    assert set(copy_counts) <= set(range(60)) and set(copy_counts.values()) == {1, 2}
    assert (
        to_multiset(shards, *mixed_df.columns) == to_multiset(mixed_df)
        and max(to_multiset(shards, "shard", "slot").values()) == 1
    )


def test_empty_corpus_produces_empty_shards(spark, tmp_path):
    shards = corpus_pipeline.run(spark, write_tables(tmp_path, []))
    assert shards.collect() == [] and shards.columns[-2:] == ["shard", "slot"]
