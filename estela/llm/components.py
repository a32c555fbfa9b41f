"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estela.llm.staging import stage


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (columns ``a`` and ``b``, one integer type).

    ``component`` is the smallest node reachable. Stars are contracted in
    turns: each node hands its larger neighbours, then its smaller ones, to the
    smallest node it knows, until nothing changes. That takes about log(n)
    turns; a node's neighbours are only ever reduced to their minimum and joined
    back, never gathered. Each turn is written under ``folder``, so a lost
    executor costs one turn at most. Self-loops and repeated edges are harmless.
    """
    current = stage(edges.select("a", "b").where("a <> b").distinct(), f"{folder}/turn-0")
    state, turn = None, 0
    while True:
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        smaller = larger.groupBy("a").agg(F.min("b").alias("least"))
        linked = larger.join(smaller, "a")
        handed = linked.select(F.col("b").alias("a"), F.col("least").alias("b"))
        turn += 1
        stars = handed.union(smaller.select("a", F.col("least").alias("b"))).where("a <> b").distinct()
        current = stage(stars, f"{folder}/turn-{turn}")
        now = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    members = current.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return members.union(roots.join(members, "node", "left_anti"))
