"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.frames import saved


def _least(edges: DataFrame) -> DataFrame:
    """Join each edge (u, v) with the least v of its u."""
    least = saved(edges.groupBy("u").agg(F.min("v").alias("m")), "least")
    return edges.join(least, "u")


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in links (src, dst): the least node that it can reach.

    Alternates two rewirings until nothing changes: every node hands its
    larger neighbours, then its smaller ones, to the least node it knows. The
    edges stay as many as they were at most, and the number of passes grows
    with the logarithm of the longest path. Nulls and self-links count for
    nothing, so an empty table gives an empty result.
    """
    edges = links.where("src <> dst").select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
    edges = saved(edges.distinct(), "edges")
    before = _digest(edges)
    while True:
        both = saved(edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))), "edges")
        up = _least(both).where("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v"))
        up = saved(up.distinct(), "edges")
        down = _least(up)
        down = down.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")).union(down.select("u", F.col("m").alias("v")))
        edges = saved(down.distinct(), "edges")
        now = _digest(edges)
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        before = now
