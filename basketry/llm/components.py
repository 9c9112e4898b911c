"""Connected components of a graph stored as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.staging import Workspace


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())


def _towards_smallest(pairs: DataFrame, smallest: DataFrame) -> DataFrame:
    """Re-attach each neighbour to the smallest node around its former anchor."""
    return (pairs.join(smallest, "anchor").select(F.col("near").alias("node"), F.col("least").alias("root"))
            .where("node > root"))


def connected_components(edges: DataFrame, work: Workspace) -> DataFrame:
    """``(node, root)``: the smallest node that each node can reach; roots have no row.

    ``edges`` has two columns of node numbers, in any order and with repeats.
    Alternating star contractions attach every node's neighbours to the smallest
    one among them. The table never has more rows than the graph has edges, no
    step gathers a node's neighbours in one place, and the number of steps grows
    with the logarithm of the graph's size.
    """
    a, b = (F.col(c) for c in edges.columns)
    current = work.store(edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
                         .where("node > root").distinct())
    before = _fingerprint(current)
    while before[0]:
        both = current.selectExpr("node AS anchor", "root AS near").union(
            current.selectExpr("root AS anchor", "node AS near"))
        smallest = both.groupBy("anchor").agg(F.least(F.min("near"), F.col("anchor")).alias("least"))
        large = _towards_smallest(both.where("near > anchor"), smallest).distinct()
        down = large.selectExpr("node AS anchor", "root AS near")
        lowest = down.groupBy("anchor").agg(F.min("near").alias("least"))
        small = _towards_smallest(down, lowest).union(lowest.selectExpr("anchor AS node", "least AS root")).distinct()
        following = work.store(small)
        after = _fingerprint(following)
        work.drop(current)
        current = following
        if after == before:
            break
        before = after
    return current
