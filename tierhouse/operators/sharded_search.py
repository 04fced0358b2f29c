"""Exact top-k search without materializing the cross join of queries and candidates.

Candidates are hash-partitioned into shards and queries into blocks, both of bounded size. Each task scores one block
against one shard with NumPy and emits only the local top k per query, which Spark then merges. Nothing is broadcast
or collected, and because partitioning is by key, neither frequent terms nor duplicate candidates can cause skew.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierhouse.operators.aggregates import get_top_n_per_group

# Scores are rounded to six decimals for ranking, so floating-point summation order does not affect the result.
_SCORE_STEPS = 10**6

# A table sorted by key, and the offset of each key's first row.
Items = tuple[pa.Table, np.ndarray]

# Takes a block and a shard and yields each query's scores against all candidates. A scorer defined as a nested
# function is serialized with the job, so executors do not need this package installed.
Scorer = Callable[[Items, Items], Iterator[np.ndarray]]


class SearchSide(NamedTuple):
    """The query or candidate side of a search: its DataFrame, key columns and partition count."""

    rows: DataFrame
    keys: Sequence[str]
    parts: int

    def in_cells(
        self,
        partition_column: str,
        other_partition_column: str,
        other_partition_count: int,
    ) -> GroupedData:
        # Alias the columns to avoid ambiguous references when both sides come from the same table.
        columns = [F.col(name).alias(name) for name in self.rows.columns]
        partitioned_df = self.rows.select(
            *columns, F.pmod(F.hash(*self.keys), self.parts).alias(partition_column)
        )
        other_partition_ids = F.explode(
            F.sequence(F.lit(0), F.lit(other_partition_count - 1))
        )
        return partitioned_df.withColumn(
            other_partition_column, other_partition_ids
        ).groupBy("block", "shard")


def find_top_matches(
    queries: SearchSide,
    candidates: SearchSide,
    scorer: Scorer,
    k: int,
    keep: str = "true",
) -> DataFrame:
    """Return up to `k` top candidates per query, with `match_rank` and `score`.

    The `keep` filter applies to each shard's top `k` before the final ranking. Ties are broken by ascending
    candidate key.
    """
    query_keys = list(queries.keys)
    candidate_keys = list(candidates.keys)
    key_fields = [
        *queries.rows.select(query_keys).schema,
        *candidates.rows.select(candidate_keys).schema,
    ]
    schema = StructType(key_fields).add("score", "double").toNullable()
    arrow_schema = to_arrow_schema(schema)

    def sort_and_index(table: pa.Table, keys: list[str]) -> Items:
        table = table.sort_by([(key, "ascending") for key in keys])
        key_changes = [
            values[1:] != values[:-1]
            for values in (table[key].to_numpy() for key in keys)
        ]
        return table, np.flatnonzero(np.append(True, np.any(key_changes, axis=0)))

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not (len(block) and len(shard)):
            return arrow_schema.empty_table()
        (block, query_offsets), (shard, candidate_offsets) = sort_and_index(
            block, query_keys
        ), sort_and_index(shard, candidate_keys)
        candidate_indices = np.arange(len(candidate_offsets))
        local_k = min(k, len(candidate_offsets))
        top_indices = np.empty((len(query_offsets), local_k), int)
        top_scores = np.empty((len(query_offsets), local_k))
        for query_index, scores in enumerate(
            scorer((block, query_offsets), (shard, candidate_offsets))
        ):
            sort_keys = candidate_indices - np.rint(scores * _SCORE_STEPS) * len(
                candidate_indices
            )
            top_indices[query_index] = np.argpartition(sort_keys, local_k - 1)[:local_k]
            top_scores[query_index] = scores[top_indices[query_index]]
        query_ids = block.select(query_keys).take(query_offsets.repeat(local_k))
        candidate_ids = shard.select(candidate_keys)
        columns = [
            *query_ids.columns,
            *candidate_ids.take(candidate_offsets[top_indices.ravel()]).columns,
            top_scores.ravel(),
        ]
        return pa.table(columns, schema=arrow_schema)

    query_blocks = queries.in_cells("block", "shard", candidates.parts)
    matches_df = query_blocks.cogroup(
        candidates.in_cells("shard", "block", queries.parts)
    ).applyInArrow(search_shard, schema)
    order_by = [
        F.rint(F.col("score") * _SCORE_STEPS).desc(),
        *map(F.col, candidate_keys),
    ]
    ranked_df = get_top_n_per_group(
        matches_df.where(keep), query_keys, order_by, k, "match_rank"
    )
    return ranked_df.select(*query_keys, "match_rank", *candidate_keys, "score")
