"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlens.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for every node on an edge (a, b); the component is its least node.

    Each round points every node and its larger neighbours, then every node and
    its smaller ones, at the least node among them, until each component is a
    star around its least node (Kiveris et al., 2014). Only minima are grouped,
    so a node with very many edges is no burden to a single task.
    """
    edges = stored(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "components"
    )
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = larger.unionByName(edges.join(least, "a").select("a", F.col("low").alias("b"))).where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e")
        )
        following = stored(small.select("e.*").where("a <> b").distinct(), "components")
        # Done once every node has one edge, to a node that has none to a smaller one.
        centres = following.select(F.col("b").alias("a")).distinct()
        tangled = following.groupBy("a").count().where("count > 1").select("a").unionByName(following.join(centres, "a", "left_semi").select("a"))
        edges = following
        if tangled.isEmpty():
            break
    centres = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(centres)
