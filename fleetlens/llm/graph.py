"""Connected components of links between documents, without gathering them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.frames import materialize


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every linked node of ``links`` (``a``, ``b``, both
    64-bit integers): ``root`` is the smallest node that can be reached. Nodes
    that are their own root, NULLs and self-links give no row.

    Each round lets a node pass its smallest neighbour on to its larger, then to
    its smaller neighbours, until every component is a star around its root.
    Rounds grow with the logarithm of the longest path.
    """
    stars = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .filter("a > b").distinct(), "links")
    before = None
    while before != (now := _fingerprint(stars)):
        before = now
        both = stars.union(stars.select("b", "a"))
        wide = _pass_on(both).filter("other > node").select(F.col("other").alias("a"), "least")
        wide = wide.toDF("a", "b").filter("a > b").distinct()
        near = _pass_on(wide)
        small = (near.select("other", "least").union(near.select("node", "least")).toDF("a", "b")
                 .filter("a > b").distinct())
        stars = materialize(small, "links")
    return stars.toDF("node", "root")


def _pass_on(links: DataFrame) -> DataFrame:
    """Each link ``(node, other)`` with the least of the node and its neighbours."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return (links.join(least, "a")
            .select(F.col("a").alias("node"), F.col("b").alias("other"),
                    F.least("a", "least").alias("least")))


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())
