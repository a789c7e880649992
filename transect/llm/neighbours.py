"""Approximate nearest neighbours by cosine: multiprobe p-stable hashing, exact reranking.

Every vector is hashed in several tables: a few Gaussian projections, each cut into slots of equal
width, name its bucket. A query visits not only its own bucket but those around it, in the order
of their estimated chance to hold a neighbour, until the chances add up to the wanted recall. The
estimate uses the cosine that neighbours really have, measured by searching a few queries against
every row, so dense data need few buckets and scattered data many. Candidates of all tables are
ranked by their exact cosine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transect.llm.groups import map_groups
from transect.llm.staging import read_corpus, staged
from transect.llm.vectors import cosines, matrix, unit_rows, usable

TABLES = 2
SLOT_WIDTH = 1.25
#: Vectors per bucket the number of projections aims at, and rows compared at once.
BUCKET_ROWS = 1000
BLOCK_ROWS = 4096
#: Queries that search a block at once, and pairs whose exact cosine is taken at once.
QUERY_ROWS = 2048
PAIRS_AT_ONCE = 100_000
RECALL = 0.98
#: Queries searched exactly to learn how near neighbours are.
CALIBRATION_QUERIES = 64


def nearest_rows(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` nearest of ``rows`` for each query (never itself): exact cosine, ties to the smaller id."""
    rough = unit_rows(queries) @ unit_rows(rows).T
    rough[query_ids[:, None] == ids[None, :]] = -np.inf
    keep = min(k, len(ids))
    least = np.partition(rough, -keep, axis=1)[:, -keep]
    q, r = np.nonzero((rough >= least[:, None] - 1e-9) & np.isfinite(rough))
    scores = [cosines(queries[q[at:at + PAIRS_AT_ONCE]], rows[r[at:at + PAIRS_AT_ONCE]]) for at in range(0, len(q), PAIRS_AT_ONCE)]
    found = pd.DataFrame({"query_id": query_ids[q], "vec_id": ids[r], "score": np.concatenate([np.zeros(0), *scores])})
    return best_rows(found, k)


def best_rows(found: pd.DataFrame, k: int) -> pd.DataFrame:
    found = found.drop_duplicates().sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return found.groupby("query_id").head(k)


def _rank(candidates: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    # A candidate found in several tables has the same score in each.
    return (candidates.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _neighbour_cosine(rows: DataFrame, indexed: DataFrame, k: int) -> float:
    """A cosine that nine in ten queries reach with all their ``k`` neighbours."""
    sample = rows.where("is_query").orderBy(F.xxhash64("vec_id")).limit(CALIBRATION_QUERIES).toPandas()
    if sample.empty:
        return 1.0
    query_ids, queries = sample["vec_id"].to_numpy(), matrix(sample["vector"])

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                yield nearest_rows(query_ids, queries, frame["vec_id"].to_numpy(), matrix(frame["vector"]), k)

    found = indexed.mapInPandas(search, "query_id long, vec_id long, score double")
    last = _rank(found, k).groupBy("query_id").agg(F.min("score").alias("last")).toPandas()["last"]
    return float(np.quantile(last, 0.1)) if len(last) else 1.0


def probe_buckets(projected: np.ndarray, shifts: np.ndarray, cosine: float, wanted: float) -> list[np.ndarray]:
    """Slots to visit for one query, likeliest first, until a neighbour is found with chance ``wanted``.

    The projection of a neighbour at cosine c of a point projected to x is normal around c x with
    variance 1 - c^2. Slots are combined one projection at a time, dropping the least likely
    combinations as far as the wanted chance allows.
    """
    spread = max(math.sqrt(max(0.0, 1 - cosine * cosine)), 1e-6)
    reach = int(math.ceil(4.5 / SLOT_WIDTH))
    slots, chances = np.zeros((1, 0), np.int64), np.ones(1)
    for x, shift in zip(projected, shifts):
        around = np.arange(-reach, reach + 1) + int(math.floor((x + shift) / SLOT_WIDTH))
        edges = (np.append(around, around[-1] + 1) * SLOT_WIDTH - shift - cosine * x) / spread
        below = np.array([0.5 * (1 + math.erf(e / math.sqrt(2))) for e in edges])
        chances = (chances[:, None] * np.diff(below)[None, :]).ravel()
        slots = np.hstack([np.repeat(slots, len(around), axis=0), np.tile(around, len(slots))[:, None]])
        order = np.argsort(-chances, kind="stable")
        lost = (1 - wanted) / len(projected)
        enough = np.searchsorted(np.cumsum(chances[order]), chances.sum() - lost) + 1
        slots, chances = slots[order[:enough]], chances[order[:enough]]
    return slots


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, recall: float = RECALL, seed: int = 3) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` nearest rows found.

    ``vectors`` has ``vec_id`` and ``embedding``. Vectors that have no id, are null or
    zero, or hold null or non-finite components take no part; vectors must have one length. A query that finds fewer
    than ``k`` neighbours in its buckets is compared with every row.
    """
    rows = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"))
    rows = staged(rows, "vectors")
    total = rows.count()
    width = rows.select(F.coalesce(F.max(F.size("vector")), F.lit(1))).first()[0]
    # Ties go to the smaller id, so of equal vectors no query can find more than the first k + 1.
    copies = Window.partitionBy("vector").orderBy("vec_id")
    distinct = staged(rows.select("vec_id", "vector").withColumn("copy", F.dense_rank().over(copies))
                      .where(F.col("copy") <= k + 1).drop("copy").distinct(), "indexed_vectors")
    cosine = _neighbour_cosine(rows, distinct, k)
    per_table = max(1, round(math.log(max(total / BUCKET_ROWS, 1)) / math.log(3)))
    random = np.random.default_rng(seed)
    directions, shifts = random.normal(size=(TABLES, per_table, width)), random.uniform(0, SLOT_WIDTH, (TABLES, per_table))
    wanted = 1 - (1 - recall) ** (1 / TABLES)

    def hashed(frames: Iterator[pd.DataFrame], probing: bool) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if not len(frame):
                continue
            units = unit_rows(matrix(frame["vector"]))
            for table in range(TABLES):
                projected = units @ directions[table].T
                if probing:
                    buckets = [probe_buckets(p, shifts[table], cosine, wanted) for p in projected]
                else:
                    buckets = np.floor((projected + shifts[table]) / SLOT_WIDTH).astype(np.int64)[:, None, :]
                each = np.array([len(b) for b in buckets])
                # Slots of one table as one number; slots lie within 32 of zero.
                numbers = np.concatenate(buckets) + 32
                bucket = (numbers % 64 * 64 ** np.arange(per_table)).sum(axis=1)
                yield pd.DataFrame({"table": table, "bucket": bucket, "vec_id": np.repeat(frame["vec_id"].to_numpy(), each)})

    keys = "table int, bucket long, vec_id long"
    rows_in = distinct.mapInPandas(lambda f: hashed(f, False), keys)
    rows_in = staged(rows_in, "buckets")
    # A full bucket is compared in blocks, each with every block of the bucket's queries.
    buckets = staged(rows_in.groupBy("table", "bucket").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks")), "bucket_sizes")
    probes = rows.where("is_query").select("vec_id", "vector").mapInPandas(lambda f: hashed(f, True), keys)

    def part(blocks: Column) -> Column:
        return F.pmod(F.xxhash64("vec_id"), blocks).cast("int")

    def each(blocks: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), blocks - 1))

    def nearest(group: pd.DataFrame) -> pd.DataFrame | None:
        asks = group["asks"].to_numpy(bool)
        if asks.all() or not asks.any():
            return None
        ids, values = group["vec_id"].to_numpy(), matrix(group["vector"])
        return nearest_rows(ids[asks], values[asks], ids[~asks], values[~asks], k)

    def compare(indexed: DataFrame, asking: DataFrame, keys: list[str]) -> DataFrame:
        """The nearest rows that each query meets in its groups."""
        both = (indexed.select(*keys, "vec_id", F.lit(False).alias("asks"))
                .unionByName(asking.select(*keys, "vec_id", F.lit(True).alias("asks")))
                .join(rows.select("vec_id", "vector"), "vec_id"))
        found = map_groups(both, keys, nearest, "query_id long, vec_id long, score double", combine=lambda found: best_rows(found, k))
        return _rank(found, k)

    probes = staged(probes.select("table", "bucket", "vec_id"), "probes")
    asked = probes.groupBy("table", "bucket").agg(F.ceil(F.count("*") / QUERY_ROWS).cast("int").alias("query_blocks"))
    sizes = staged(buckets.join(asked, ["table", "bucket"]), "searched_buckets")
    blocks, query_blocks = F.col("blocks"), F.col("query_blocks")
    indexed = rows_in.join(sizes, ["table", "bucket"]).withColumn("block", part(blocks)).withColumn("query_block", each(query_blocks))
    asking = probes.join(sizes, ["table", "bucket"]).withColumn("query_block", part(query_blocks)).withColumn("block", each(blocks))
    found = staged(compare(indexed, asking, ["table", "bucket", "block", "query_block"]), "neighbours")
    complete = found.groupBy("query_id").count().where(F.col("count") >= min(k, total - 1))
    short = staged(rows.where("is_query").select("vec_id").join(complete, F.col("vec_id") == F.col("query_id"), "anti"), "short_queries")
    if short.isEmpty():
        return found
    # These queries meet every row: blocks of queries with blocks of rows.
    blocks, query_blocks = (F.lit(math.ceil(df.count() / size)) for df, size in ((distinct, BLOCK_ROWS), (short, QUERY_ROWS)))
    indexed = distinct.select("vec_id", part(blocks).alias("block"), each(query_blocks).alias("query_block"))
    asking = short.select("vec_id", part(query_blocks).alias("query_block"), each(blocks).alias("block"))
    return (found.join(short, F.col("query_id") == short["vec_id"], "anti")
            .union(compare(indexed, asking, ["block", "query_block"])))


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest ``embeddings`` of every fiftieth one."""
    return nearest_neighbours(read_corpus(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
