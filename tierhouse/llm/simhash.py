"""Near-duplicate detection using SimHash fingerprints (Charikar; Manku, Jain and Das Sarma) and vantage-point trees."""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tierhouse.functions.columns import unique_column_name
from tierhouse.llm.components import connected_components
from tierhouse.llm.frames import (
    annotate_documents,
    broadcast_if_small,
    join_skewed_lookup,
    materialize_compact,
)
from tierhouse.llm.vantage_tree import find_near_duplicate_links
from tierhouse.session import materialize

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16 - 1


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash. A bit is set if it is set in the XXH64 of more than half of the shingles.

    Words are split on ASCII whitespace with A-Z lowercased, and every occurrence of a shingle counts. A text with fewer
    than `shingle_words` words is a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0])


def materialize_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Materialize each row's `doc_id` and `fingerprint`."""

    def compute_fingerprints(texts: list[bytes]) -> Iterator[tuple]:
        return ((fingerprint(text, shingle_words),) for text in texts)

    return materialize(
        annotate_documents(
            docs.select("doc_id", "text"), "fingerprint long", compute_fingerprints
        ).drop("text"),
        "prints",
    )


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, shard_rows: int = 500_000
) -> DataFrame:
    """Add `component_id`, the smallest id in each connected component, to materialized (`doc_id`, `fingerprint`) rows.

    Identical fingerprints are combined before any shuffle and searched once, however many documents share them.
    """
    distinct = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    )
    distinct = materialize_compact(
        distinct, n_rows := fingerprints.count(), "fingerprints"
    )
    roots = connected_components(
        find_near_duplicate_links(distinct, max_distance, shard_rows), n_rows
    )
    root_lookup = roots.select(
        F.explode(F.array("node", "root")).alias("fingerprint"), "root"
    ).distinct()

    # Most documents are in singleton groups, which need no lookup.
    members = distinct.join(root_lookup, "fingerprint", "left").filter(
        "root IS NOT NULL OR copies > 1"
    )
    members = materialize_compact(
        members.withColumn("root", F.coalesce("root", "fingerprint")), n_rows, "members"
    )
    groups = members.groupBy("root").agg(
        F.min("first_id").alias("component_id"), F.count("*").alias("members")
    )
    component_lookup = join_skewed_lookup(members, groups, "root", "members").select(
        "fingerprint", "component_id", "copies"
    )
    joined = join_skewed_lookup(
        fingerprints.select("doc_id", "fingerprint"),
        component_lookup,
        "fingerprint",
        "copies",
    )
    return joined.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for every row. Other columns are ignored.

    Fingerprints within a Hamming distance of `max_distance` are linked, and each connected component is a group. Null
    and empty texts have fingerprint 0 and are linked like any other. Long texts are not truncated, and duplicate rows
    are preserved. A row with a null id can connect other rows but never supplies the `component_id`, so a group of only
    such rows has a null id. Empty input gives empty output.
    """
    return group_fingerprints(
        materialize_fingerprints(docs, shingle_words), max_distance
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest id in each group from `find_near_duplicate_groups`, with all its columns.

    Null ids sort last. Ties on id are broken by text hash, and exact duplicates are reduced to one row. The result does
    not depend on partitioning.
    """
    key_col = unique_column_name("_key", docs)
    row_key = F.struct(
        F.isnull("doc_id").alias("no_id"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )
    fingerprints = materialize_fingerprints(
        docs.select(row_key.alias("doc_id"), "text"), shingle_words
    )
    groups = group_fingerprints(fingerprints, max_distance)
    key_counts = groups.groupBy(
        F.col("doc_id").alias(key_col), F.expr("doc_id = component_id AS stays")
    ).count()
    duplicate_keys = materialize_compact(
        key_counts.filter("NOT stays OR count > 1"), fingerprints.count(), "copies"
    )

    unique_docs = docs.join(
        broadcast_if_small(duplicate_keys.select(key_col)),
        row_key == F.col(key_col),
        "left_anti",
    )
    tied_keys = duplicate_keys.filter("stays").select(key_col)
    if tied_keys.isEmpty():
        return unique_docs
    rank = F.row_number().over(
        Window.partitionBy(row_key).orderBy(F.xxhash64(F.to_json(F.struct("*"))))
    )
    tied_docs = docs.join(
        broadcast_if_small(tied_keys), row_key == F.col(key_col), "left_semi"
    )
    return unique_docs.union(
        tied_docs.withColumn(key_col, rank).filter(F.col(key_col) == 1).drop(key_col)
    )
