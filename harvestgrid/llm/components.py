"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestgrid.llm.stages import stage


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a, b), where the
    component is the least node reachable.

    Alternates two steps until nothing changes. The first ties every larger
    neighbour of a node to the node's least neighbour, the second ties the
    smaller neighbours and the node itself to it. Both keep the components and
    turn them into stars around their least node, in a number of passes that
    grows with the logarithm of the component's size. Each step is an aggregate
    and a join, so a node with very many edges is never held in one task.
    """
    def tied(pairs: DataFrame, larger: bool, path: str) -> DataFrame:
        if larger:
            pairs = pairs.union(pairs.select("b", "a"))
        least = stage(pairs.groupBy("a").agg(F.min("b").alias("m")), f"{path}-least")
        near = pairs.join(least, "a").select("a", "b", F.least("a", "m").alias("m"))
        if larger:
            out = near.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        else:
            out = near.select(F.col("b").alias("a"), F.col("m").alias("b")).union(near.select("a", "m"))
        return stage(out.where("a > b").distinct(), path)

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    pairs = stage(edges.distinct(), f"{folder}/pairs")
    before, i = None, 0
    while before != (now := state(pairs)):
        before, i = now, i + 1
        pairs = tied(tied(pairs, True, f"{folder}/large-{i}"), False, f"{folder}/small-{i}")
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
