"""Groups of things that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transect.sources.snapshots import written


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) for every id in ``links``.

    ``links`` has the columns ``a`` and ``b`` of one type that can be ordered; order, repeats and
    self-links do not matter. Two steps alternate until nothing changes: each id's larger neighbours
    are linked to its smallest neighbour, then its smaller ones are. Links shrink to stars around the
    smallest ids in a number of rounds that grows with the logarithm of the longest chain. Each round
    is written, so a lost executor costs one round at most.
    """
    links = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("m"))
        larger = both.where("b >= a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        larger = written(larger, "links")
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = written(smaller.union(least).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component"))
        before = now
