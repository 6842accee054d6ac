"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartograph.session import materialize


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """Map each node of the edges (a, b) to the smallest node it reaches: one row (node, root) per node.

    Alternates two steps that hang neighbours onto their smallest neighbour
    until every component is a star. Each step is an aggregate and a join, so a
    node with very many neighbours is combined early and can be split. The
    edges of each turn are stored, so a lost executor costs one turn at most.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = materialize(larger.where("a != b").distinct(), "larger-neighbours")
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        smaller = edges.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = materialize(smaller.select("e.*").where("a != b").distinct(), "smaller-neighbours")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(edges.select("b", "b").distinct())
        before = now
