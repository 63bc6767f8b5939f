"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.tables import written


def _stars(edges: DataFrame, upwards: bool) -> DataFrame:
    """Link neighbours to the smallest node next to them: those above a node, or the node and those below it."""
    near = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if upwards else edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = near.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("of"), F.least("a", "low").alias("low"))
    joined = near.join(lowest, F.col("a") == F.col("of"))
    if upwards:
        linked = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        linked = joined.select(F.inline(F.array(F.struct(F.col("a"), F.col("low").alias("b")),
                                                F.struct(F.col("b").alias("a"), F.col("low").alias("b")))))
    return linked.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable from each node that has an edge and isn't itself the smallest.

    ``edges`` has the columns a and b. Star operations halve the distances in
    each turn, and no task ever holds a whole component. Each turn is written
    to the shared folder.
    """
    before, now = None, written(edges.where("a != b").select("a", "b").distinct(), "components")
    while True:
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before, now = state, written(_stars(_stars(now, upwards=True), upwards=False), "components")
