"""Mix documents from several sources so that each source has its target share of the words.

Each source's words, in a shuffled document order, are cut into equal blocks. A source's target
fixes how many blocks are drawn (some more than once, at most ``max_repeats`` times), and a
splitting tree deals these quotas out: each node gives its left half of the output shards a
multivariate hypergeometric draw of its quotas, so every shard gets a random mix and the quotas
add up exactly. A block's place in its source's permutation decides which shard draws it, so no
two draws meet, and a hash orders the blocks within a shard.
"""

from __future__ import annotations

import math
import re
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType

from transect.llm.staging import packed_columns, read_corpus, staged, with_running_total

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
MAX_BLOCK_WORDS = 1024
SHARD_WORDS = 1_000_000
#: The hypergeometric generator takes fewer than a billion blocks; larger corpora get larger blocks.
MAX_BLOCKS = 400_000_000
DRAWS = "array<struct<epoch: bigint, first_word: bigint, words: bigint, draw: bigint, shard: bigint>>"
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: list[int], weights: tuple[int, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> list[float]:
    """Words to take from each source: all words shared by weight (repeating in source order).

    No source gives more than ``max_repeats`` times its size; what is over goes to the others by
    weight.
    """
    targets = [0.0] * len(sizes)
    open_, left = [i for i, size in enumerate(sizes) if size], float(sum(sizes))
    while open_:
        each = left / sum(weights[i % len(weights)] for i in open_)
        over = [i for i in open_ if each * weights[i % len(weights)] > max_repeats * sizes[i]]
        for i in over or open_:
            targets[i] = float(max_repeats * sizes[i]) if over else each * weights[i % len(weights)]
        left -= sum(targets[i] for i in over)
        open_ = [i for i in open_ if i not in over] if over else []
    return targets


def block_quota(size: int, target: float, total: int) -> tuple[int, int, int]:
    """Words per block, blocks and blocks to draw for a source; 0 blocks for an empty one."""
    words = max(1, min(MAX_BLOCK_WORDS, size // 1024), MAX_REPEATS * total // MAX_BLOCKS)
    blocks = math.ceil(size / words)
    if not blocks:
        return words, 0, 0
    full = int(target // size)
    return words, blocks, full * blocks + min(blocks, round((target - full * size) / words))


def shard_of_draws(quotas: list[int], shards: int, seed: int):
    """A column function (source number, draw numbers) -> their output shards, walking the splitting tree."""
    total = sum(quotas)

    def walk(source: np.ndarray, draw: np.ndarray) -> np.ndarray:
        out = np.zeros(len(source), np.int64)
        nodes = [(0, shards, np.array(quotas, np.int64), np.arange(len(source)), draw)]
        while nodes:
            low, high, colors, rows, at = nodes.pop()
            if high - low == 1 or not len(rows):
                out[rows] = low
                continue
            middle = (low + high) // 2
            left_blocks = middle * total // shards - low * total // shards
            random = np.random.default_rng([seed, low, high])
            left = random.multivariate_hypergeometric(colors, left_blocks, method="marginals")
            goes_left = at < left[source[rows]]
            nodes.append((low, middle, left, rows[goes_left], at[goes_left]))
            nodes.append((middle, high, colors - left, rows[~goes_left],
                          (at - left[source[rows]])[~goes_left]))
        return out

    def shard(source: pd.Series, draws: pd.Series) -> pd.Series:
        sizes = draws.map(len).to_numpy(np.int64)
        found = walk(np.repeat(source.to_numpy(np.int64), sizes), np.concatenate([*draws, []]).astype(np.int64))
        return pd.Series(np.split(found, np.cumsum(sizes)[:-1])) if len(sizes) else pd.Series([], dtype=object)

    return F.pandas_udf(shard, ArrayType(LongType()))


def draw_blocks(docs: DataFrame, seed: int = 17, weights: tuple[int, ...] = WEIGHTS):
    """What ``mix_sources`` adds, but with draws that lack their shard, and ``source_number``; also the
    column function that finds the shards (see ``shard_of_draws``)."""
    spark = docs.sparkSession
    found = docs.groupBy("source").agg(F.sum("size").alias("n")).collect()
    found.sort(key=lambda r: (r.source is None, r.source or ""))
    sizes = [r.n or 0 for r in found]
    targets = source_targets(sizes, weights)
    recipe = []
    for i, (row, size, target) in enumerate(zip(found, sizes, targets)):
        words, blocks, quota = block_quota(size, target, sum(sizes))
        step = np.random.default_rng([seed, i]).integers(1, max(2, blocks))
        while math.gcd(int(step), max(1, blocks)) != 1:
            step += 1
        recipe.append((row.source, i, size, target, words, max(1, blocks), quota, int(step)))
    quotas = [r[6] for r in recipe]
    recipe = spark.createDataFrame(
        recipe, "recipe_source string, source_number int, source_size long, target double, block_words long,"
                " blocks long, quota long, step long")
    rows = docs.join(recipe, docs["source"].eqNullSafe(recipe["recipe_source"]))
    rows = with_running_total(rows, ["source_number"], F.col("doc_id"), F.col("size"), "word_offset")
    # Every epoch draws the blocks in another order: their numbers times a step, shifted.
    draws = """
        IF(size = 0, array(), filter(flatten(transform(
            sequence(0L, (quota - 1) DIV blocks), epoch -> transform(
                sequence(word_offset DIV block_words, (word_offset + size - 1) DIV block_words),
                block -> struct(
                    epoch,
                    greatest(block * block_words - word_offset, 0L) AS first_word,
                    least((block + 1) * block_words - word_offset, size)
                        - greatest(block * block_words - word_offset, 0L) AS words,
                    epoch * blocks + (block * step + epoch * (blocks DIV 3)) % blocks AS draw)))),
            d -> d.draw < quota))"""
    shard = shard_of_draws(quotas or [0], max(1, math.ceil(sum(sizes) / SHARD_WORDS)), seed)
    drawn = (rows.withColumn("draws", F.expr(draws))
             .withColumn("taken", F.expr("aggregate(draws, 0L, (n, d) -> n + d.words)"))
             .select(*docs.columns, "source_size", "target", "taken", "draws", "source_number"))
    return drawn, shard


def mix_sources(docs: DataFrame, seed: int = 17, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Add to every document its part in the mix.

    Needs ``doc_id``, ``source`` (null: a source of its own, ordered last) and ``size`` in words.
    Adds ``source_size``, ``target`` (both of the source), ``draws`` (array of: ``epoch`` from 0,
    ``first_word`` in the document, ``words``, ``draw`` and its output ``shard``; empty when nothing is
    taken) and ``taken``. Documents without words are never taken. One
    row per source comes to the driver; ``docs`` is read several times.
    """
    drawn, shard = draw_blocks(docs, seed, weights)
    return (drawn.withColumn("shards", shard("source_number", F.col("draws.draw")))
            .withColumn("draws", F.expr("arrays_zip(draws.epoch, draws.first_word, draws.words, draws.draw, shards)").cast(DRAWS))
            .drop("shards", "source_number"))


def _compress(text: pd.Series) -> pd.Series:
    return pd.Series([None if t is None else zlib.compress(t.encode(), 1) for t in text], dtype=object)


def _decompress(packed: pd.Series) -> pd.Series:
    return pd.Series([None if p is None else zlib.decompress(p).decode() for p in packed], dtype=object)


def _take_parts(packed: pd.Series, size: pd.Series, epochs: pd.Series, shards: pd.Series, first_words: pd.Series,
                words: pd.Series) -> pd.Series:
    """What each time and shard take of a compressed text: the whole, or its spans of words joined by a line break."""
    out = []
    for whole, n, *draws in zip(packed, size, epochs, shards, first_words, words):
        spans: dict[tuple[int, int], list[list[int]]] = {}
        for epoch, shard, first, length in zip(*draws):
            taken = spans.setdefault((int(epoch), int(shard)), [])
            if taken and taken[-1][1] == first:
                taken[-1][1] += length
            else:
                taken.append([first, first + length])
        text, places, parts = None, None, []
        for (epoch, shard), taken in spans.items():
            is_part = taken != [[0, n]]
            if is_part and text is None:
                text = zlib.decompress(whole).decode()
                places = [m.span() for m in re.finditer(WORD, text)]
            piece = "\n".join(text[places[a][0]:places[b - 1][1]] for a, b in taken) if is_part else None
            parts.append({"epoch": epoch, "shard": shard, "is_part": is_part,
                          "packed": zlib.compress(piece.encode(), 1) if is_part else whole})
        out.append(parts)
    return pd.Series(out, dtype=object)


def shard_documents(docs: DataFrame, seed: int = 17) -> DataFrame:
    """The mix as documents with their output ``shard``, in a shuffled order within each shard.

    A document has a row for each time and shard in which some of it is taken, with the words taken.
    Keeps the columns of ``docs``; a document taken whole keeps its text as it is, and a part has its
    own ``n_chars``. A column named ``shard`` is replaced. Texts are shuffled twice, into their source's
    order and into shards, and travel compressed.
    """
    columns = docs.columns
    docs, restored = packed_columns(docs, ["doc_id", "source", "text"])
    mixed, shard = draw_blocks(docs.select("doc_id", "source", "_others", word_count(F.col("text")).alias("size"),
                                           F.pandas_udf(_compress, BinaryType())("text").alias("packed")), seed)
    shards_of = shard.func

    # Shards are found where parts are taken: a second function would keep a second Python process per task.
    @F.pandas_udf("array<struct<epoch: bigint, shard: bigint, is_part: boolean, packed: binary>>")
    def parts(packed: pd.Series, size: pd.Series, source: pd.Series, draws: pd.Series, epochs: pd.Series,
              first_words: pd.Series, words: pd.Series) -> pd.Series:
        return _take_parts(packed, size, epochs, shards_of(source, draws), first_words, words)

    drawn = mixed.where("taken > 0").select("doc_id", "source", "_others", F.inline(
        parts("packed", "size", "source_number", "draws.draw", "draws.epoch", "draws.first_word", "draws.words")))
    # Shards are equally large, so tasks are too.
    drawn = (drawn.repartition("shard").sortWithinPartitions("shard", F.xxhash64("doc_id", "epoch", F.lit(seed)))
             .withColumn("text", F.pandas_udf(_decompress, StringType())("packed")))
    if "n_chars" in columns:
        n_chars = F.when(F.col("is_part"), F.char_length("text")).otherwise(F.col("_others.n_chars")).cast("long")
        drawn = drawn.withColumn("_others", F.col("_others").withField("n_chars", n_chars))
    return drawn.select(*[c for c, name in zip(restored, columns) if name != "shard"], "shard")


def mixed_documents(docs: DataFrame, seed: int = 17) -> DataFrame:
    """The mix as documents with the columns of ``docs``, shard by shard (see ``shard_documents``)."""
    packed, columns = packed_columns(docs, ["doc_id", "source", "text", *[c for c in docs.columns if c == "n_chars"]])
    return shard_documents(packed, seed).select(*columns)


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each of the ``documents``, repeats counted."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix_sources(staged(docs, "document_sizes")).select(
        "doc_id", "size", "source_size", "target", "taken", F.array_distinct("draws.shard").alias("shards"))
