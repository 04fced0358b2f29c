"""Exact search for 64-bit fingerprints within a small Hamming distance of each other, using vantage-point trees.

Each node partitions its fingerprints into rings by distance to its vantage point. By the triangle inequality, the
difference between two rings is a lower bound on the distance between their fingerprints. Over all 64 bits, most
distances are close to 32 and that bound prunes little, so each level uses a separate four-bit slice. Distances over
disjoint slices are additive, as are the bounds along a path: a branch is pruned once their sum exceeds the radius.

Two fingerprints within distance d differ by at most d // 2 bits in one of their halves. Two trees are therefore built,
each starting with a different half, which it searches with that smaller radius.

The upper levels run as Spark expressions and their nodes are the shards. A fingerprint is stored in one shard per tree
and replicated as a query to the shards that its search radius overlaps. The lower levels are built within tasks.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.frames import broadcast_if_small
from tierhouse.session import materialize

_LEVEL_BITS, _LEVELS = 4, 16
# A node id is its root id followed by three bits for each ring on the path to the node.
_ROOTS, _RING_BITS = (2, 3), 3
_SHARD_LEVELS, _LEAF_SIZE = 6, 48
_PAIR_BATCH_SIZE = 1 << 20
_MIN_GROUPS = 2048


def find_near_duplicate_links(
    fingerprints_df: DataFrame, max_distance: int, max_shard_rows: int = 500_000
) -> DataFrame:
    """Return edges (`one`, `other`) with the same connected components as all pairs within `max_distance`.

    `fingerprints_df` must be materialized and hold distinct `fingerprint` values. Every matching pair is found, but
    each task reduces its pairs to one edge per fingerprint, so a dense cluster never produces a quadratic number of
    rows. Shards with more than `max_shard_rows` rows are split using additional tree levels.
    """
    routed_df = fingerprints_df.select(
        "fingerprint", F.explode(F.lit(list(_ROOTS)).cast("array<long>")).alias("node")
    )
    routed_df = routed_df.withColumn("bound", F.lit(0))
    for level in range(_SHARD_LEVELS):
        routed_df = _route_to_children(routed_df, level, max_distance)

    shard_dfs = []
    for level in range(_SHARD_LEVELS, _LEVELS, 2):
        oversized_df = (
            routed_df.groupBy("node")
            .count()
            .filter(F.col("count") > max_shard_rows)
            .select("node")
        )
        if oversized_df.isEmpty():
            break
        oversized_df = broadcast_if_small(materialize(oversized_df, "crowded"))
        shard_dfs.append(routed_df.join(oversized_df, "node", "left_anti"))
        children_df = _route_to_children(
            routed_df.join(oversized_df, "node", "left_semi"), level, max_distance
        )
        routed_df = materialize(
            _route_to_children(children_df, level + 1, max_distance), "shards"
        )

    def link_group(group: pa.Table) -> pa.Table:
        return _link_shards(group, max_distance)

    # Most shards are small, so batch several into each UDF call.
    n_groups = max(
        _MIN_GROUPS, fingerprints_df.count() * len(_ROOTS) * _LEVELS // max_shard_rows
    )
    bucketed_df = reduce(DataFrame.unionByName, shard_dfs, routed_df).withColumn(
        "group", F.pmod(F.xxhash64("node"), n_groups)
    )
    return bucketed_df.groupBy("group").applyInArrow(link_group, "one long, other long")


def _radius(level: int, max_distance: int) -> int:
    return max_distance // 2 if level < _LEVELS // 2 else max_distance


def _level_bit_offset(root: int, level: int) -> int:
    """Return the bit offset of the fingerprint slice used at this level."""
    return (_LEVEL_BITS * level + 32 * _ROOTS.index(root)) % 64


def _route_to_children(df: DataFrame, level: int, max_distance: int) -> DataFrame:
    """Route each row to the rings of its node that could contain a match. `bound` is 0 where a row is stored.

    Stored rows are replicated only to outer rings: if a pair splits here, the inner point queries the outer one's ring.
    """
    is_first_tree = f"shiftright(node, {_RING_BITS * level}) = {_ROOTS[0]}"
    shift = f"if({is_first_tree}, {_level_bit_offset(_ROOTS[0], level)}, {_level_bit_offset(_ROOTS[1], level)})"
    distance = f"bit_count(shiftright(fingerprint ^ xxhash64(node), {shift}) & {2**_LEVEL_BITS - 1})"
    slack = f"({_radius(level, max_distance)} - bound)"
    rings = f"sequence(if(bound = 0, own, greatest(own - {slack}, 0)), least(own + {slack}, {_LEVEL_BITS}))"
    return (
        df.selectExpr("*", f"{distance} AS own")
        .selectExpr("*", f"explode({rings}) AS ring")
        .selectExpr(
            "fingerprint",
            f"shiftleft(node, {_RING_BITS}) + ring AS node",
            "bound + abs(ring - own) AS bound",
        )
    )


def _link_shards(group: pa.Table, max_distance: int) -> pa.Table:
    group = group.sort_by(
        [("node", "ascending"), ("bound", "ascending"), ("fingerprint", "ascending")]
    )
    nodes, bounds, fingerprints = (
        group[name].to_numpy() for name in ("node", "bound", "fingerprint")
    )
    unique_fingerprints, point_indices = np.unique(fingerprints, return_inverse=True)
    points = unique_fingerprints.view(np.uint64)

    def find_pairs() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(nodes)) + 1).tolist(), len(nodes)]
        ):
            if end - start > 1 and bounds[start] == 0:
                node = int(nodes[start])
                queries = point_indices[start:end]
                query_bounds = bounds[start:end]
                level = node.bit_length() // _RING_BITS
                root = node >> (_RING_BITS * level)
                yield from search(
                    points,
                    queries[query_bounds == 0],
                    queries,
                    query_bounds,
                    root,
                    level,
                    max_distance,
                )

    component_roots = _find_component_roots(len(unique_fingerprints), find_pairs())
    non_roots = np.flatnonzero(component_roots != np.arange(len(unique_fingerprints)))
    return pa.table(
        {
            "one": unique_fingerprints[non_roots],
            "other": unique_fingerprints[component_roots[non_roots]],
        }
    )


def search(
    points: np.ndarray,
    stored: np.ndarray,
    queries: np.ndarray,
    bounds: np.ndarray,
    root: int,
    level: int,
    max_distance: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Build the subtree over `stored` and traverse it for all `queries` at once. Both are indices into `points`.

    Yields each leaf's matching pairs. `bounds` holds a lower bound on each query's distance to any stored point.
    """
    if len(stored) <= _LEAF_SIZE or level == _LEVELS:
        batch_size = max(1, _PAIR_BATCH_SIZE // len(stored))
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size]
            query_idx, stored_idx = np.nonzero(
                np.bitwise_count(points[batch, None] ^ points[stored]) <= max_distance
            )
            yield batch[query_idx], stored[stored_idx]
        return
    vantage = points[stored[len(stored) // 2]]
    mask = np.uint64((2**_LEVEL_BITS - 1) << _level_bit_offset(root, level))
    stored_rings = np.bitwise_count((points[stored] ^ vantage) & mask)
    query_rings = np.bitwise_count((points[queries] ^ vantage) & mask).astype(np.int32)
    for ring in np.unique(stored_rings).tolist():
        child_bounds = bounds + np.abs(query_rings - ring)
        in_range = child_bounds <= _radius(level, max_distance)
        ring_members = stored[stored_rings == ring]
        yield from search(
            points,
            ring_members,
            queries[in_range],
            child_bounds[in_range],
            root,
            level + 1,
            max_distance,
        )


def _find_component_roots(
    n_points: int, pairs: Iterable[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Return the smallest index in each point's connected component. Merges pairs in batches to bound memory use."""
    roots = np.arange(n_points)
    buffer = []
    buffer_size = 0
    for batch in pairs:
        buffer.append(batch)
        buffer_size += len(batch[0]) + _LEAF_SIZE
        if buffer_size > _PAIR_BATCH_SIZE:
            roots = _merge_components(roots, buffer)
            buffer = []
            buffer_size = 0
    return _merge_components(roots, buffer) if buffer else roots


def _merge_components(
    roots: np.ndarray, pair_batches: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    left, right = (roots[np.concatenate(side)] for side in zip(*pair_batches))
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
        left, right = roots[left], roots[right]
    return roots
