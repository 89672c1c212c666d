"""Connected components of a graph given as a table of links, without gathering the graph anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystream.session import materialize


def _nearest(links: DataFrame) -> DataFrame:
    """Each link ``(a, b)`` with the smallest node that ``a`` is linked to, itself included."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    return links.join(least, "a")


def components(links: DataFrame) -> DataFrame:
    """The component of every linked node, as ``(id, component)``; ``component`` is its smallest node.

    ``links`` has columns ``a`` and ``b`` of one orderable type; direction and repeats don't matter.
    Each pass moves links towards the smallest neighbour, first from larger nodes, then from the
    node itself (alternating large and small stars), so even a long chain takes a logarithmic number
    of passes. A node with very many links costs one small aggregate row per task. No links give no rows.
    """
    now = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return now.select(F.col("a").alias("id"), F.col("b").alias("component")).union(now.select("b", "b").distinct())
        before = state
        both = now.union(now.select("b", "a"))
        large = _nearest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _nearest(large)
        now = materialize(
            small.select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("x"))
            .select("x.a", "x.b")
            .where("a <> b")
            .distinct(),
            "links",
        )
