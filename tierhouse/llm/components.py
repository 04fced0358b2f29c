"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.frames import materialize_compact
from tierhouse.operators.joins import join_dimension


def connected_components(edge_list: DataFrame, n_nodes: int) -> DataFrame:
    """Map each `node` to `root`, its component's smallest node, given a two-column edge list of up to `n_nodes` nodes.

    Roots have no output row. The iteration count is logarithmic in component size, even for chains. No step collects
    an adjacency list: minima are partially aggregated before the shuffle, and Spark splits skewed joins on hub nodes.
    Each iteration is materialized to shared storage, so losing an executor costs only a retry.
    """
    src, dst = edge_list.columns
    edges = edge_list.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    edges = materialize_compact(edges.filter("high > low").distinct(), n_nodes, "links")
    while not _is_star_forest(edges):
        edges = materialize_compact(
            _small_star(_large_star(edges)), edges.count(), "links"
        )
    return edges.toDF("node", "root")


def _min_neighbours(edges: DataFrame, key_alias: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(key_alias)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = join_dimension(edges, _min_neighbours(edges, "low"), "low", "lowest")
    return joined.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour and reconnect its other smaller neighbours to that minimum."""
    joined = join_dimension(edges, _min_neighbours(edges, "high"), "high", "lowest")
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        nodes.groupBy("node")
        .agg(F.expr("any(is_high) AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
