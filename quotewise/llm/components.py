"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewise.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from every node of ``edges`` (columns ``a`` and ``b``, numbers).

    Each round links every node's larger neighbours to its smallest one, then
    its smaller neighbours likewise, until every component is a star. Rounds
    grow with the logarithm of a component's size. Rows with a null are
    ignored, loops and repeated edges do no harm. Returns ``node`` and
    ``component``, one row for each node that has an edge to another.
    """
    def smallest(grouped: DataFrame) -> DataFrame:
        return grouped.groupBy("u").agg(F.min("v").alias("m"))

    def star(pairs: DataFrame) -> DataFrame:
        return pairs.where("u != v").distinct()

    def state(links: DataFrame) -> tuple:
        """The number of links and a sum over them; both stay the same once nothing moves."""
        return tuple(links.agg(F.count("*"), F.sum(F.hash("u", "v").cast("long"))).first())

    links = cut_lineage(star(edges.where("a is not null and b is not null").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))))
    before, now = None, state(links)
    while now != before:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = smallest(both).withColumn("m", F.least("u", "m"))
        larger = star(both.where("v > u").join(nearest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")))
        near = smallest(larger)
        smaller = larger.join(near, "u").select(
            F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
        links = cut_lineage(star(smaller))
        before, now = now, state(links)
    roots = links.select(F.col("v").alias("node")).distinct()
    return (links.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(roots.select("node", F.col("node").alias("component"))))
