"""Connected components of large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sprintlake.sources.tables import materialize

PARTS = 64


def _star(links: DataFrame) -> DataFrame:
    """Point every node at the smallest id among itself and its neighbours, one hop further.

    A node's links are dealt into parts, so that a node in the middle of a large component is not one task's work.
    """
    dealt = links.withColumn("part", F.pmod(F.xxhash64("b"), F.lit(PARTS)))
    least = F.min("least").over(Window.partitionBy("a"))
    nearest = dealt.groupBy("a", "part").agg(F.min("b").alias("least")).select("a", "part", least.alias("least"))
    return dealt.join(nearest, ["a", "part"]).select("a", "b", F.least("a", "least").alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for all nodes of `links` (a, b), a component's name being its smallest node.

    Alternating stars: each round hangs neighbours on the smallest node in reach, first those above a
    node, then those below it, until every component is one star. The number of rounds grows with the
    logarithm of the longest path. Each round is a written table, so a lost executor costs one round.
    Links with a null end and links from a node to itself are ignored.
    """
    now = materialize(links.select("a", "b").where("a <> b").distinct(), "links")
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        above = _star(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        above = above.where("a <> b")
        hung = _star(above)
        now = materialize(
            hung.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")).where("a <> b").distinct(),
            "links",
        )
    own = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(own)
