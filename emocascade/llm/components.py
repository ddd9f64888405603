"""Connected components of a graph that only Spark holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emocascade.llm.storage import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Links each node's larger neighbours to its smallest one."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links`` (``a, b``) but the roots themselves.

    The root is the smallest node of a component. Large-star and small-star steps
    alternate until every node hangs on its root; the number of steps grows with the
    logarithm of the longest chain. Each step is written to shared storage, and all
    grouping is by minima, which are aggregated before the shuffle.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    digest = None
    while True:
        total = edges.select(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if total == digest or not total[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        digest = total
        edges = stored(_small_star(_large_star(edges)))
