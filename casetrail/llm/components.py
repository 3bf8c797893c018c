"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored


def _with_least(edges: DataFrame) -> DataFrame:
    """Each link (u, v) with the least node among u and all that u is linked to."""
    least = edges.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return edges.join(least, "u")


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def component_roots(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns u and v, of one orderable
    type), where root is the least node that can be reached from it.

    Large-star and small-star steps take turns: each hangs the neighbours of a node
    under the least of them, so the number of rounds grows with the logarithm of the
    longest chain, no node's neighbours are gathered in one place, and every round
    starts from stored files.  Links to itself and repeated links do no harm; a link
    with a NULL end is left out.
    """
    edges = stored(links.where("u is not null and v is not null and u <> v").select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")
    before = _state(edges)
    while before[0]:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _with_least(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        hung = _with_least(large)
        small = hung.select(F.col("v").alias("u"), F.col("m").alias("v")).union(hung.select("u", F.col("m").alias("v")))
        edges = stored(small.where("u <> v").distinct(), "links")
        now = _state(edges)
        if now == before:
            break
        before = now
    children = edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return children.union(edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
