"""Rank all documents for each of a set of texts, by the words they share.

A document is a vector of impacts, one per word, and a text a vector of word weights; a score is
their product. Each task holds the best documents per text that it has seen and goes through its
documents in buckets of falling vector length. By the Cauchy-Schwarz inequality a bucket can't
matter to a text if both lengths together stay below the text's last good score. In the other
buckets, bounds on the text's heaviest coordinates rule out documents, and the rest are scored in
whole numbers. Nothing that could rank is left out.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transect.llm.staging import read_corpus, staged

BEST = 20
#: Words in UTF-8: ASCII letters and digits, and everything beyond ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Characters of texts ranked in one pass over the documents.
BLOCK_CHARS = 1_000_000
#: Numbers in one bucket's table of documents and words.
BUCKET_CELLS = 2_000_000
#: Bytes of a document that are split at once.
PIECE = 1 << 20
#: Heaviest words of a text whose bounds are tested.
FOCUS = 3
#: Room for rounding in the bounds; scores themselves are whole numbers.
SLACK = 1 + 1e-9


def words(text: bytes) -> Iterator[list[bytes]]:
    """All words of a UTF-8 text, in lists of bounded length; only A-Z are lower-cased."""
    start = 0
    while start < len(text):
        end = start + PIECE
        if end < len(text):
            rest = WORD.match(text[end:end + PIECE].lower())
            while rest and rest.end() == PIECE:  # a word longer than a piece stays whole
                end += PIECE
                rest = WORD.match(text[end:end + PIECE].lower())
            end += rest.end() if rest else 0
        yield WORD.findall(text[start:end].lower())
        start = end


def impacts(counts: np.ndarray, sizes: np.ndarray, documents: int, total: int) -> np.ndarray:
    """What each occurrence count is worth in a document of the given size."""
    length = 75 + 25 * sizes * documents // total
    return 1_000_000_000 * counts // (1000 * counts + 12 * length)


class Best:
    """The best documents per text so far: highest score first, equal scores by id."""

    def __init__(self, texts: int):
        self.scores = [np.zeros(0, np.int64)] * texts
        self.ids = [np.zeros(0, np.int64)] * texts
        self.least = np.zeros(texts, np.int64)  # a document needs this score, and more than 0

    def add(self, text: int, scores: np.ndarray, ids: np.ndarray) -> None:
        good = (scores > 0) & (scores >= self.least[text])
        if good.any():
            scores, ids = np.r_[self.scores[text], scores[good]], np.r_[self.ids[text], ids[good]]
            order = np.lexsort((ids, -scores))[:BEST]
            self.scores[text], self.ids[text] = scores[order], ids[order]
            if len(order) == BEST:
                self.least[text] = scores[order[-1]]


def search_bucket(table: np.ndarray, ids: np.ndarray, lengths: np.ndarray, texts: list[tuple[np.ndarray, np.ndarray]],
                  text_lengths: np.ndarray, best: Best) -> None:
    """Update ``best`` with a bucket of documents: their impacts in ``table``, one column per word,
    and the ``lengths`` of these vectors, longest first."""
    possible = text_lengths * lengths[0] * SLACK >= best.least
    for i in np.flatnonzero(possible & (text_lengths > 0)):
        terms, weights = texts[i]
        rows = np.arange(len(ids))
        if best.least[i]:
            # The cosine that a document needs, and what it means for the share of each heavy word.
            cosine = best.least[i] / (text_lengths[i] * lengths * SLACK)
            rows = np.flatnonzero(cosine <= 1)
            for k in range(min(FOCUS, len(terms))):
                need, share = cosine[rows], weights[k] / text_lengths[i]
                middle, reach = share * need, np.sqrt((1 - need * need) * max(0.0, 1 - share * share)) + 1e-6
                held = table[rows, terms[k]] / lengths[rows]
                rows = rows[(held >= middle - reach) & ((held <= middle + reach) | (share >= need))]
        if len(rows):
            best.add(i, table[rows[:, None], terms] @ weights, ids[rows])


def _counted(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, number of words ``n``, and the ``terms`` of the vocabulary with their ``counts``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch.column("text"):
                found, n = Counter(), 0
                for piece in words(text.as_py() or b""):
                    found.update(piece)
                    n += len(piece)
                known = [(vocabulary[w], c) for w, c in found.items() if w in vocabulary]
                sizes.append(n)
                terms.append([t for t, _ in known])
                counts.append([c for _, c in known])
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n": pa.array(sizes, pa.int64()),
                                   "terms": pa.array(terms, pa.list_(pa.int32())), "counts": pa.array(counts, pa.list_(pa.int64()))})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text")).mapInArrow(
        count, "doc_id long, n long, terms array<int>, counts array<long>")


def _best_per_task(counted: DataFrame, texts: list[tuple[np.ndarray, np.ndarray]], vocabulary: int, documents: int,
                   total: int) -> DataFrame:
    """``text`` (its number), ``doc_id`` and ``score`` of the best documents in each task's share."""
    text_lengths = np.array([math.sqrt(float((w.astype(float) ** 2).sum())) for _, w in texts])
    height = max(16, BUCKET_CELLS // max(1, vocabulary))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(texts))
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            held = batch.column("terms").value_lengths().to_numpy(zero_copy_only=False)
            rows = np.repeat(np.arange(len(ids)), held)
            terms, counts = (batch.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("terms", "counts"))
            worth = impacts(counts, batch.column("n").to_numpy(zero_copy_only=False)[rows], documents, total)
            lengths = np.sqrt(np.bincount(rows, worth.astype(float) ** 2, len(ids)))
            order = np.argsort(-lengths, kind="stable")
            order = order[lengths[order] > 0]
            starts = np.cumsum(held) - held
            for at in range(0, len(order), height):
                bucket = order[at:at + height]
                table = np.zeros((len(bucket), vocabulary), np.int64)
                n = held[bucket]
                cells = np.repeat(starts[bucket] - np.cumsum(n) + n, n) + np.arange(n.sum())
                table[np.repeat(np.arange(len(bucket)), n), terms[cells]] = worth[cells]
                search_bucket(table, ids[bucket], lengths[bucket], texts, text_lengths, best)
        yield pa.record_batch({
            "text": pa.array(np.repeat(np.arange(len(texts)), [len(i) for i in best.ids]), pa.int64()),
            "doc_id": pa.array(np.concatenate(best.ids), pa.int64()), "score": pa.array(np.concatenate(best.scores), pa.int64())})

    return counted.mapInArrow(search, "text long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the ``BEST`` documents for each item.

    Needs ``doc_id`` and ``text``, and ``item_id`` and ``text``; null texts have no words. Equal scores
    rank by ``doc_id``; documents that share no word with an item are not ranked. Repeated item rows
    count once, and different texts of one ``item_id`` are ranked each for itself. Documents without
    an id count in the statistics but are not ranked. Items are read in blocks, and every block is a
    pass over the documents.
    """
    spark = docs.sparkSession
    items = items.select("item_id", F.col("text").cast("string")).where("text IS NOT NULL").distinct()
    blocks = 1 + (items.agg(F.sum(F.char_length("text"))).first()[0] or 0) // BLOCK_CHARS
    ranked = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        found = [Counter(w for piece in words(r.text.encode()) for w in piece) for r in part]
        vocabulary = {w: i for i, w in enumerate(sorted(set().union(*found)))}
        if not vocabulary:
            continue
        counted = staged(_counted(docs, vocabulary), "word_counts")
        documents, total = counted.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
        if not documents:
            continue
        held = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        texts = []
        for item in found:
            weights = {vocabulary[w]: n * math.floor(1000 * math.log((2 * documents + 2) / (2 * held.get(vocabulary[w], 0) + 1)))
                       for w, n in item.items()}
            heaviest = sorted(weights, key=weights.get, reverse=True)
            texts.append((np.array(heaviest, np.int64), np.array([weights[t] for t in heaviest], np.int64)))
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(part)],
                                      f"text long, item_id {items.schema['item_id'].dataType.simpleString()}")
        best = _best_per_task(counted.where("doc_id IS NOT NULL"), texts, len(vocabulary), documents, total)
        by_score = Window.partitionBy("text").orderBy(F.desc("score"), "doc_id")
        best = best.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= BEST)
        ranked.append(best.join(names, "text").select("item_id", "rank", "doc_id", "score"))
    if not ranked:
        return items.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"),
                            F.lit(0).cast("long").alias("score")).limit(0)
    return reduce(DataFrame.union, ranked)


def rank_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The best of all ``documents`` for each ``benchmark`` item."""
    return rank_documents(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark"))
