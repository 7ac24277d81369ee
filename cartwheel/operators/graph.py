"""Connected components of large graphs.

Edges are rewritten until every node points straight at the smallest node of
its component, by turns for the larger and for the smaller neighbours of each
node. The number of rounds grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.session import shared_dir


def _with_smallest(edges: DataFrame) -> DataFrame:
    """Add each node's smallest neighbour.

    The smallest neighbours are checkpointed, so that both sides of the join
    are plain shuffles and adaptive execution can split a node with very many edges.
    """
    smallest = edges.groupBy("_node").agg(F.min("_other").alias("_least")).checkpoint()
    return edges.join(smallest, "_node")


def components_of_edges(edges: DataFrame, one: str, other: str) -> DataFrame:
    """Label every node of an edge with the smallest node of its component.

    Returns (node, component). Edges with a null end and loops are left out.
    """
    shared_dir(edges.sparkSession)
    down = edges.where(F.col(one) != F.col(other)).select(
        F.greatest(one, other).alias("_node"), F.least(one, other).alias("_other")
    )
    down = down.distinct().checkpoint()
    state = None
    while True:
        # Larger neighbours of a node move to its smallest neighbour, or to itself if that is smaller.
        both = down.unionByName(down.select(F.col("_other").alias("_node"), F.col("_node").alias("_other")))
        larger = (
            _with_smallest(both)
            .where(F.col("_other") > F.col("_node"))
            .select(F.col("_other").alias("_node"), F.least("_node", "_least").alias("_other"))
            .distinct()
            .checkpoint()
        )
        # Then a node and its smaller neighbours move to the smallest of them.
        found = _with_smallest(larger)
        down = (
            found.select("_node", F.col("_least").alias("_other"))
            .unionByName(
                found.where(F.col("_other") > F.col("_least")).select(
                    F.col("_other").alias("_node"), F.col("_least").alias("_other")
                )
            )
            .distinct()
            .checkpoint()
        )
        # Each round lowers some end of an edge until nothing is left to move.
        before, state = state, tuple(
            down.agg(F.count(F.lit(1)), F.sum(F.xxhash64("_node", "_other").cast("decimal(20,0)"))).first()
        )
        if before == state:
            break
    roots = down.select(F.col("_other").alias("node"), F.col("_other").alias("component")).distinct()
    return down.select(F.col("_node").alias("node"), F.col("_other").alias("component")).unionByName(roots)


def connected_components(pairs: DataFrame, node: str, link: str) -> DataFrame:
    """Label every node with the smallest node that it shares links with, directly or through others.

    ``pairs`` holds (link, node) rows. Returns (node, component). Each node is
    tied to the smallest one of its links only, so a link shared by many nodes
    costs one row per node, not one per pair.
    """
    shared_dir(pairs.sparkSession)
    members = pairs.select(F.col(link).alias("_link"), F.col(node).alias("_member")).distinct().checkpoint()
    first = members.groupBy("_link").agg(F.min("_member").alias("_first")).checkpoint()
    found = components_of_edges(members.join(first, "_link"), "_member", "_first")
    return (
        members.select("_member")
        .distinct()
        .join(found, F.col("_member") == F.col("node"), "left")
        .select(F.col("_member").alias(node), F.coalesce("component", "_member").alias("component"))
    )
