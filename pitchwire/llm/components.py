"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchwire.session import materialize


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _with_least(links: DataFrame) -> DataFrame:
    """Add ``least``, the smallest of ``a`` and its neighbours ``b``."""
    least = links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return links.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a, b``) that is not the
    smallest of its component; ``root`` is that smallest node.

    Each round ties a node's larger neighbours, then its smaller ones, to the
    smallest of them, which at least halves long chains. The links are stored
    between rounds and never leave the cluster; a round ends up with as many
    as it began with at most, or one per node.
    """
    links = materialize(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        large = _with_least(_both_ways(links)).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        small = _with_least(large.distinct())
        tied = small.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(small.select("a", F.col("least").alias("b")))
        links = materialize(tied.where("a != b").distinct(), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
