"""Groups of rows handled in Python tasks, and groups linked into components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transect.llm.staging import staged


def map_groups(df: DataFrame, keys: list[str], function: Callable[[pd.DataFrame], pd.DataFrame | None],
               schema: str, combine: Callable[[pd.DataFrame], pd.DataFrame] = lambda found: found) -> DataFrame:
    """Apply ``function`` to the rows of each value of ``keys`` (whole numbers, no nulls).

    Like ``applyInPandas``, but made for very many small groups: rows travel in large batches
    and are cut into groups in the task. A group is held in memory, so callers bound its size.
    ``combine`` may thin out what the groups of one batch found together.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for frame in frames:
            frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
            at = frame[keys].to_numpy(np.int64)
            starts = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]).any(axis=1)])
            yield from results(frame.iloc[a:b] for a, b in zip(starts[:-1], starts[1:]))
            rest = frame.iloc[starts[-1]:]
        if rest is not None:
            yield from results([rest])

    def results(groups) -> Iterator[pd.DataFrame]:
        done = [out for out in map(function, groups) if out is not None and len(out)]
        if done:
            yield combine(pd.concat(done, ignore_index=True))

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(run, schema)


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) for every id in ``links``.

    ``links`` has the long columns ``a`` and ``b``; order, repeats and self-links do not matter.
    Alternates two steps until nothing changes: every id's larger neighbours are linked to its
    smallest neighbour, then its smaller ones are. The links become stars around the smallest id
    in a number of rounds that grows with the logarithm of the longest chain. Each round is
    written, so a lost executor costs one round at most.
    """
    links = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = staged(large, "links")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
        links = staged(small.union(least).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
