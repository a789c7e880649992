"""Link near-duplicate embeddings with spherical-cap filters.

A filter is a direction; a vector falls into it when their product is large, that is, when it lies
in a cap around the direction. Near-duplicates share many caps, others hardly any. Directions come
from random product codes: one vector from each of two small codebooks, side by side after a
random rotation. The caps that hold a vector are then listed from two short tables of products
instead of trying every direction. Several codes, each with its own rotation, keep a vector from
lying badly in all of them. Vectors that share a cap are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transect.llm.groups import connected_components, map_groups
from transect.llm.staging import read_corpus, staged
from transect.llm.vectors import cosines, matrix, unit_rows, usable

SIMILAR = 0.93
#: Unrelated vectors per cap and label that the height of the caps aims at.
CAP_ROWS = 32
#: Caps that two vectors at the least linked cosine share on average; missing all is then rare.
SHARED_CAPS = 20
CODES = 8
BLOCK_ROWS = 1024


def padded_width(width: int) -> int:
    """Even, for two halves, and at least 4."""
    return max(4, width + width % 2)


def cap_height(rows: int, cosine: float, width: int) -> tuple[float, int]:
    """Least product with a cap's direction, and the size of each code's two codebooks.

    Both follow from how products of random unit vectors of this width are really distributed: an
    angle between them has a density of sin^(width - 2). The normal approximation has far too
    many large products, and the more so the higher the caps.
    """
    width = padded_width(width)
    share = min(0.02, CAP_ROWS / max(rows, 1))

    def shares_within(angles: np.ndarray, power: int) -> np.ndarray:
        density = np.sin(angles) ** power
        sums = np.r_[0, np.cumsum((density[1:] + density[:-1]) / 2)]
        return sums / sums[-1]

    angles = np.linspace(0, math.pi, 200_001)
    widest = float(np.interp(share, shares_within(angles, width - 2), angles))
    least = math.cos(widest)
    # Of the vectors at each angle within a cap, the part whose partner lies in it too.
    edges = np.linspace(0, widest, 4001)
    within = np.diff(np.interp(edges, angles, shares_within(angles, width - 2)))
    at = (edges[1:] + edges[:-1]) / 2
    needed = (least - cosine * np.cos(at)) / (math.sqrt(max(1 - cosine * cosine, 1e-12)) * np.sin(at))
    partner = np.interp(np.arccos(np.clip(needed, -1, 1)), angles, shares_within(angles, width - 3))
    return least, math.ceil(math.sqrt(SHARED_CAPS / CODES / float((within * partner).sum())))


class Caps:
    """The random product codes; ``holding`` lists the caps around each vector."""

    def __init__(self, width: int, size: int, least: float, seed: int = 11):
        random = np.random.default_rng(seed)
        self.width = padded_width(width)
        self.rotations = np.linalg.qr(random.normal(size=(CODES, self.width, self.width)))[0]
        books = random.normal(size=(CODES, 2, size, self.width // 2))
        self.books = books / np.linalg.norm(books, axis=3, keepdims=True) / math.sqrt(2)
        self.least = least

    def holding(self, units: np.ndarray) -> list[np.ndarray]:
        padded = np.pad(units, ((0, 0), (0, self.width - units.shape[1])))
        half, size = self.width // 2, self.books.shape[2]
        found: list[list[np.ndarray]] = [[] for _ in units]
        for code, (rotation, (left_book, right_book)) in enumerate(zip(self.rotations, self.books)):
            turned = padded @ rotation
            right = turned[:, half:] @ right_book.T
            order = np.argsort(-right, axis=1)
            for i, left in enumerate(turned[:, :half] @ left_book.T):
                # Each left code word goes with the right ones whose product makes up the rest.
                reach = np.searchsorted(-right[i, order[i]], left - self.least, side="right")
                pairs = np.repeat(np.arange(size), reach) * size
                ranks = np.arange(reach.sum()) - np.repeat(np.cumsum(reach) - reach, reach)
                found[i].append(code * size * size + pairs + order[i][ranks])
        return [np.concatenate(caps) for caps in found]


def linked_in_cap(group: pd.DataFrame, cosine: float) -> pd.DataFrame | None:
    """Links among one cap's rows: per row, its new links (copies counted) and the group's smallest id.

    Two vectors meet in several caps; their link counts in the first cap they share.
    """
    ids, values = group["id"].to_numpy(), matrix(group["vector"])
    part, copies = group["part"].to_numpy(), group["copies"].to_numpy()
    units = unit_rows(values)
    products = units @ units.T
    a, b = np.nonzero(np.abs(products - cosine) < 1e-9)
    products[a, b] = cosines(values[a], values[b])
    linked = products >= cosine
    np.fill_diagonal(linked, False)
    first, second = group["first"].iloc[0], group["second"].iloc[0]
    if first != second:
        linked &= part[:, None] != part[None, :]
    some = linked.any(axis=1)
    if not some.any():
        return None
    linked, ids, copies = linked[some][:, some], ids[some], copies[some]
    earlier = group["earlier"].to_numpy()[some]
    known, column = np.unique(np.concatenate(earlier), return_inverse=True)
    held = np.zeros((len(ids), len(known)), np.float32)
    held[np.repeat(np.arange(len(ids)), [len(e) for e in earlier]), column] = 1
    new = linked & (held @ held.T == 0)
    root = ids.copy()
    while True:
        nearest = np.minimum(root, np.where(linked, root[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (nearest == root).all():
            break
        root = nearest
    return pd.DataFrame({"id": ids, "links": new @ copies, "root": root})


def link_vectors(vectors: DataFrame, cosine: float = SIMILAR) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``. Only vectors of one label are linked;
    those without id, label or direction (null, zero, non-finite) stay alone. Equal vectors are
    compared once and counted as often as they occur. Vectors must have one length.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), "label", F.col("embedding").alias("vector"))
    comparable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable(F.col("vector"))
    distinct = vectors.where(comparable).groupBy("label", "vector").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    distinct = staged(distinct.withColumn("key", F.xxhash64("label", "vector")), "distinct_vectors")
    labels = distinct.groupBy("label").count().agg(F.max("count"), F.count("*")).first()
    width = distinct.select(F.coalesce(F.max(F.size("vector")), F.lit(2))).first()[0]
    least, size = cap_height(labels[0] or 0, cosine, width)
    caps = Caps(width, size, least)

    vector_type = distinct.schema["vector"].dataType.simpleString()

    def in_caps(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in frames:
            for start in range(0, len(whole), BLOCK_ROWS):
                frame = whole.iloc[start:start + BLOCK_ROWS]
                yield frame.assign(caps=caps.holding(unit_rows(matrix(frame["vector"]))))

    rows = distinct.withColumn("group", F.xxhash64("label")).select("id", "group", "copies", "vector").mapInPandas(
        in_caps, f"id long, group long, copies long, vector {vector_type}, caps array<int>")
    rows = staged(rows, "vectors_in_caps")
    sizes = rows.select("group", F.explode("caps").alias("cap")).groupBy("group", "cap").count().where("count > 1")
    # A crowded cap is compared in pairs of blocks.
    sizes = sizes.select("group", "cap", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("parts"))
    placed = (rows.withColumn("cap", F.explode("caps")).join(sizes, ["group", "cap"])
              .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
              .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
              .withColumn("first", F.least("part", "other")).withColumn("second", F.greatest("part", "other"))
              .withColumn("earlier", F.filter("caps", lambda c: c < F.col("cap")))
              .drop("parts", "other", "caps"))
    found = staged(map_groups(placed, ["group", "cap", "first", "second"], lambda g: linked_in_cap(g, cosine),
                              "id long, links long, root long"), "cap_links")
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = staged(distinct.join(links, "id", "left").join(components, "id", "left").select(
        "key", F.col("vector").alias("class_vector"), F.col("label").alias("class_label"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id")), "vector_classes")
    keyed = vectors.withColumn("key", F.when(comparable, F.xxhash64("label", "vector")))
    linked = keyed.where("key IS NOT NULL").join(classes, "key").where("vector = class_vector AND label = class_label")
    alone = keyed.where("key IS NULL").withColumns({"n_links": F.lit(0).cast("long"), "component_id": F.col("vec_id")})
    result = ["vec_id", "n_links", "component_id"]
    return linked.select(*result).union(alone.select(*result)).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def deduplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Link all ``embeddings`` of equal label at a cosine of at least 0.93."""
    return link_vectors(read_corpus(spark, folder, "embeddings"))
