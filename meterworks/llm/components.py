"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks.session import cut_lineage


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Ties the neighbours ``b`` of every node ``a`` to the smallest of them and ``a``."""
    smallest = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    joined = edges.join(smallest, "a")
    if larger_only:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    tied = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
    return tied.where("a != b")


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the edges ``(a, b)``, where ``component`` is
    the smallest node that can be reached.

    Alternates two steps until nothing changes: every node ties its larger neighbours, then
    its smaller ones, to the smallest node it knows. Each round's edges are written to the
    shared checkpoint folder, so a lost executor costs one round at most. The minimum per
    node is combined before the shuffle, so nodes with very many neighbours are no burden.
    """
    def state(e: DataFrame) -> tuple:
        row = e.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
        return row.n, row.h

    current = cut_lineage(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = state(current)
    while before[0]:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        starred = _to_smallest(both, larger_only=True)
        current = cut_lineage(_to_smallest(starred, larger_only=False).distinct())
        after = state(current)
        if after == before:
            break
        before = after
    members = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionByName(current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
