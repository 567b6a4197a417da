"""Connected components of a graph given as links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (``a``, ``b``) with the smallest node it can reach.

    Returns ``node`` and ``component``; links with a null end are left out.
    Each step points nodes at the smallest neighbour, once for their larger
    neighbours and once for their smaller ones, until the links form stars.
    That takes about as many rounds as the logarithm of the number of nodes.
    Only each node's smallest neighbour is aggregated, never its whole list.
    """
    edges = staged(_downward(links.select("a", "b")), "links")
    shape = _shape(edges)
    while True:
        # Every node hands its larger neighbours to its smallest neighbour.
        both = edges.select("a", "b").union(edges.select("b", "a")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        large = both.join(least, "node").where("other > node").select(F.col("other").alias("a"), F.col("least").alias("b"))
        edges = staged(_downward(large), "links")
        # Every node hands its smaller neighbours, and itself, to the smallest of them.
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        small = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least)
        edges = staged(_downward(small), "links")
        before, shape = shape, _shape(edges)
        if shape == before:
            break
    roots = edges.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()


def _shape(edges: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    mixed = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(mixed.cast("decimal(20,0)")), F.bit_xor(mixed)).first())
