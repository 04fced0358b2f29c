"""Exact nearest neighbours by cosine similarity."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.columns import Expr, column, is_true
from tierhouse.functions.measures import is_finite
from tierhouse.operators.sharded_search import Items, SearchSide, find_top_matches

# Queries per matrix multiplication. Together with the shard size, this bounds each task's score matrix.
_QUERY_BATCH_SIZE = 256


def is_valid_vector(vector: Expr, dimensions: int) -> Column:
    """Return whether a vector is non-zero and has exactly `dimensions` elements, all finite and non-null."""
    vector = column(vector)
    is_complete = F.size(F.array_compact(vector)) == dimensions
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    return is_true(
        (F.size(vector) == dimensions)
        & is_complete
        & (max_abs > 0)
        & is_finite(max_abs)
    )


def nearest(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int = 3,
    *,
    rows_per_task: int = 32_768,
) -> DataFrame:
    """Return the `k` nearest neighbours per `question_id`, excluding self-matches, with `match_rank` and `score`.

    Both DataFrames need a unique `vec_id` and a valid `embedding` of the same dimension. Both are counted eagerly,
    so they should be materialized.
    """

    def normalize_embeddings(items: Items) -> np.ndarray:
        table, _ = items
        embeddings = (
            table["embedding"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(len(table), -1)
        )
        return embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True)

    def compute_cosine_scores(block: Items, shard: Items) -> Iterator[np.ndarray]:
        query_vectors = normalize_embeddings(block)
        candidate_vectors = normalize_embeddings(shard)
        for start in range(0, len(query_vectors), _QUERY_BATCH_SIZE):
            yield from query_vectors[
                start : start + _QUERY_BATCH_SIZE
            ] @ candidate_vectors.T

    def build_search_side(df: DataFrame, key: str) -> SearchSide:
        return SearchSide(
            df.select(F.col("vec_id").alias(key), "embedding"),
            [key],
            1 + df.count() // rows_per_task,
        )

    # Fetch one extra match, since the results may include the query itself.
    sides = build_search_side(queries_df, "question_id"), build_search_side(
        candidates_df, "vec_id"
    )
    return find_top_matches(
        *sides, compute_cosine_scores, k + 1, keep="vec_id != question_id"
    ).filter(F.col("match_rank") <= k)
