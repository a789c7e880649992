"""Pack tokenized documents into training sequences with little padding.

Shortest-pack-first over the histogram of piece lengths: lengths are placed longest first, each
into the packs that are shortest so far, and only the counts of equal packs are updated. The
resulting slots name a range of ranks within a length, so pieces find their place by their rank,
and the planning works on at most ``capacity`` lengths however many documents there are.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from transect.llm.staging import read_corpus, staged, with_running_total
from transect.llm.tokens import text_encoder

CAPACITY = 4096
END_ID = 2
MAX_BROADCAST_PARTS = 100_000
PIECES = "piece_id long, doc_id long, start long, ids array<int>, length long, ids_crc32 long, doc_tokens long"


def ids_crc32(ids: np.ndarray) -> int:
    """CRC-32 of token ids as little-endian unsigned 32-bit numbers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


def tokenized_pieces(docs: DataFrame, tokenizer_json: str, end_id: int = END_ID,
                     capacity: int = CAPACITY) -> DataFrame:
    """Token ids of every whole text followed by ``end_id``, cut into pieces of ``capacity`` ids.

    Needs ``doc_id`` and ``text`` (null: empty, so that the document is its end id alone); other
    columns are ignored. The result is a written table with a unique ``piece_id`` per row.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_json)
        for batch in batches:
            rows: list[tuple] = []
            held = 0
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.array([*encoder(text.as_py() or ""), end_id], np.int32)
                for start in range(0, len(ids), capacity):
                    piece = ids[start:start + capacity]
                    rows.append((doc_id, start, piece, len(piece), ids_crc32(piece), len(ids)))
                held += len(ids)
                if held > 1_000_000:
                    yield _piece_batch(rows)
                    rows, held = [], 0
            if rows:
                yield _piece_batch(rows)

    pieces = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, PIECES.partition(", ")[2])
    return staged(pieces.withColumn("piece_id", F.monotonically_increasing_id()), "token_pieces")


def _piece_batch(rows: list[tuple]) -> pa.RecordBatch:
    doc_id, start, ids, length, crc, doc_tokens = zip(*rows)
    ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids), pa.int32()))
    longs = [pa.array(c, pa.int64()) for c in (doc_id, start, length, crc, doc_tokens)]
    return pa.RecordBatch.from_arrays(
        [*longs[:2], lists, *longs[2:]], ["doc_id", "start", "ids", "length", "ids_crc32", "doc_tokens"])


def plan_slots(histogram: dict[int, int], capacity: int = CAPACITY,
               max_padding: float = 0.01) -> tuple[list[tuple], int, int]:
    """Slots for ``histogram`` (pieces per length), the first free sequence, and the loose total.

    A slot (length, first_rank, pieces, first_sequence, per_sequence, offset, stream_at,
    stream_step) takes ``pieces`` ranks of a length: ``per_sequence`` of them side by side from
    ``offset`` on in each sequence. Where no pack has room for a length, new packs take as many
    copies of it as fit. Packs that would stay padded by more than ``max_padding`` are dissolved:
    ``stream_at`` (null for others) is where the first of them begins in one stream of loose
    tokens, ``stream_step`` tokens apart, which is then cut to full sequences.
    """
    heap: list[tuple[int, int, int]] = []  # minus free room, first sequence, number of packs
    slots: list[tuple] = []
    sequences = 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            if heap and -heap[0][0] >= length:
                free, first, packs = heapq.heappop(heap)
                taken, each, free = min(left, packs), 1, -free
                if taken < packs:
                    heapq.heappush(heap, (-free, first + taken, packs - taken))
                pieces = packs = taken
            else:
                each = min(left, capacity // length)
                packs, free, first = left // each, capacity, sequences
                pieces, sequences = packs * each, sequences + packs
            slots.append((length, rank, pieces, first, each, capacity - free))
            heapq.heappush(heap, (each * length - free, first, packs))
            rank, left = rank + pieces, left - pieces
    loose, streamed = [], 0
    for free, first, packs in sorted(heap, key=lambda pack: pack[1]):
        used = capacity + free
        if -free > max_padding * capacity and used & (used - 1):
            loose.append((first, first + packs, streamed, used))
            streamed += packs * used
    return _with_stream(slots, loose), sequences, streamed


def _with_stream(slots: list[tuple], loose: list[tuple]) -> list[tuple]:
    """Split slots where dissolved packs begin or end and give the latter their stream position."""
    from bisect import bisect_right

    out = []
    begins = [pack[0] for pack in loose]
    for length, rank, pieces, first, each, offset in slots:
        end = first + pieces // each
        k = max(0, bisect_right(begins, first) - 1)
        at = first
        while at < end:
            while k < len(loose) and loose[k][1] <= at:
                k += 1
            inside = k < len(loose) and loose[k][0] <= at
            stop = min(end, loose[k][1] if inside else loose[k][0] if k < len(loose) else end)
            stream = (loose[k][2] + (at - loose[k][0]) * loose[k][3], loose[k][3]) if inside else (None, None)
            out.append((length, rank + (at - first) * each, (stop - at) * each, at, each, offset, *stream))
            at = stop
    return out


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, max_padding: float = 0.01) -> DataFrame:
    """Place every piece: one row per piece, or per part of a piece cut to fill a sequence.

    Adds to the columns of ``pieces`` but ``ids``: ``cut`` (ids of the piece before this part),
    ``part_length``, ``sequence_id`` and ``offset`` (the part's place in its sequence). Sequences
    are padded to ``capacity`` unless their length is a power of two; the rest of the loose
    stream becomes sequences of such lengths. Ranks follow a hash of ``piece_id``.
    """
    spark = pieces.sparkSession
    narrow = pieces.drop("ids")
    histogram = {r.length: r["count"] for r in narrow.groupBy("length").count().collect()}
    slots, sequences, streamed = plan_slots(histogram, capacity, max_padding)
    slot_table = spark.createDataFrame(
        slots, "length long, first_rank long, slot_pieces long, first_sequence long, per_sequence long,"
               " slot_offset long, stream_at long, stream_step long")
    ranked = with_running_total(narrow, ["length"], F.col("piece_id"), F.lit(1), "rank")
    # The slots are bounded by the number of lengths, not by the documents.
    placed = (ranked.join(F.broadcast(slot_table), "length")
              .where("rank >= first_rank AND rank < first_rank + slot_pieces")
              .withColumn("nth", F.expr("(rank - first_rank) DIV per_sequence"))
              .withColumn("at", F.expr("slot_offset + (rank - first_rank) % per_sequence * length")))
    full = streamed // capacity
    last, start = [], full * capacity
    for bit in reversed(range(capacity.bit_length())):
        if (streamed - full * capacity) >> bit & 1:
            last.append(f"struct({start}L AS a, {start + 2**bit}L AS b, {sequences + full + len(last)}L AS s)")
            start += 2**bit
    tail = f"array({', '.join(last)})" if last else "array(struct(0L AS a, 0L AS b, 0L AS s))"
    areas = (f"flatten(transform(sequence(position DIV {capacity}, (position + length - 1) DIV {capacity}),"
             f" k -> IF(k < {full}, array(struct(k * {capacity} AS a, (k + 1) * {capacity} AS b,"
             f" {sequences} + k AS s)), {tail})))")
    columns = [*narrow.columns, "cut", "part_length", "sequence_id", "offset"]
    whole = placed.where("stream_at IS NULL").withColumns({
        "cut": F.lit(0).cast("long"), "part_length": F.col("length"),
        "sequence_id": F.col("first_sequence") + F.col("nth"), "offset": F.col("at")})
    loose = (placed.where("stream_at IS NOT NULL")
             .withColumn("position", F.expr("stream_at + nth * stream_step + at"))
             .withColumn("area", F.explode(F.expr(areas)))
             .withColumn("from", F.greatest("position", "area.a"))
             .withColumn("to", F.least(F.expr("position + length"), "area.b"))
             .where("from < to")
             .withColumns({"cut": F.expr("from - position"), "part_length": F.expr("to - from"),
                           "sequence_id": F.col("area.s"), "offset": F.expr("from - area.a")}))
    return whole.select(*columns).unionByName(loose.select(*columns))


def part_ids(parts: DataFrame, pieces: DataFrame) -> DataFrame:
    """``parts`` with the token ids of each part, to write the training sequences out."""
    ids = pieces.select("piece_id", F.col("ids").alias("piece_ids"))
    return (parts.join(ids, "piece_id")
            .withColumn("ids", F.expr("slice(piece_ids, CAST(cut + 1 AS INT), CAST(part_length AS INT))"))
            .drop("piece_ids"))


@F.udf(LongType(), useArrow=True)
def _crc32_of_ids(ids: list[int]) -> int:
    return ids_crc32(np.array(ids))


def packed_documents(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Where each stretch of each document lies in the packed sequences, with its checksum.

    Every token lies in exactly one row. Checksums of uncut pieces were taken when they were
    encoded, so ids are read again only for the pieces that were cut to fill a sequence.
    """
    pieces = tokenized_pieces(docs, tokenizer_json)
    parts = staged(pack_pieces(pieces), "packed_parts")
    uncut = F.col("part_length") == F.col("length")
    cut = parts.where(~uncut)
    if cut.count() <= MAX_BROADCAST_PARTS:
        # Few enough to go to every executor, which spares the token ids a shuffle.
        cut = F.broadcast(cut)
    cut = part_ids(cut, pieces).withColumn("ids_crc32", _crc32_of_ids("ids"))
    return parts.where(uncut).unionByName(cut.drop("ids")).select(
        "doc_id", (F.col("start") + F.col("cut")).alias("start"), F.col("part_length").alias("length"),
        "ids_crc32", "doc_tokens", "sequence_id", "offset")


def pack_documents(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Pack the ``documents`` table; the vocabulary defaults to one in ``$TOKENIZER_DIR``."""
    return packed_documents(read_corpus(spark, folder, "documents"), read_tokenizer(tokenizer_file))


def read_tokenizer(tokenizer_file: str | None = None) -> str:
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()
