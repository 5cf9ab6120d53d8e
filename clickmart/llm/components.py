"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.sources.tables import stored


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the ``root`` nodes around each ``node`` to the smallest node there instead.

    With ``larger_only``, only neighbours larger than the node itself move; without it, the
    node moves too.  The second join column keeps the exchange under the grouping from being
    reused, so that adaptive execution can split a node with very many neighbours.
    """
    again = F.hash("node").alias("again")
    smallest = links.groupBy("node").agg(F.min("root").alias("least")).select("node", F.least("node", "least").alias("least"), again)
    around = links.select("node", F.col("root").alias("member"), again)
    if larger_only:
        around = around.where(F.col("member") > F.col("node"))
    moved = around.join(smallest, ["node", "again"]).select(F.col("member").alias("node"), F.col("least").alias("root"))
    if not larger_only:
        moved = moved.union(smallest.select("node", "least"))
    return moved.where(F.col("node") > F.col("root")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for all nodes that are not their own root.

    ``links`` has two long columns of any names; direction, repeats, loops and nulls in
    them do not matter.  Links are moved towards smaller nodes, in turn from all
    neighbours and from the smaller ones alone, until none changes: a few rounds even for long chains.
    """
    a, b = (F.col(c) for c in links.columns)
    now = stored(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct(), "links")

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root")), F.sum(F.hash("node", "root"))).first())

    before, after = None, state(now)
    while after != before:
        both = now.union(now.select("root", "node"))
        now = stored(_to_smallest(_to_smallest(both, larger_only=True), larger_only=False), "links")
        before, after = after, state(now)
    return now
