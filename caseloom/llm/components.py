"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from caseloom.llm.corpus import stored, aggregate_for_skewed_join


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component`` (smallest reachable node) from a two-column edge list.

    The smallest node of each component is omitted. Self-loops, duplicate edges and edges with a null
    endpoint are ignored. No step increases the edge count or collects adjacency lists, and the edges are
    materialized after each iteration.
    """
    oriented_df = pairs_df.select(
        greatest(*pairs_df.columns).alias("high"), least(*pairs_df.columns).alias("low")
    )
    edges_df = stored(oriented_df.filter(col("high") != col("low")).distinct(), "edges")
    while not _is_star_forest(edges_df):
        edges_df = stored(_small_star(_large_star(edges_df)), "edges")
    return edges_df.toDF("node", "component")


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return aggregate_for_skewed_join(edges_df, "high", F.min("low").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    joined_df = edges_df.join(
        _find_min_neighbours(edges_df).toDF("low", "lowest"), "low", "left"
    )
    return joined_df.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return (
        edges_df.join(_find_min_neighbours(edges_df), "high")
        .select(source_node, "lowest")
        .toDF("high", "low")
        .distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, true, low, false) AS (node, points_down)"
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        (bool_or("points_down") & (count("*") > 1)).alias("unsettled")
    )
    return nodes_df.filter("unsettled").count() == 0
