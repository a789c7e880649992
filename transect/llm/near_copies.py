"""Find near-copies of texts by order MinHash, verified by banded alignment.

Texts are sequences of five-word shingles, each labelled with its how-manieth occurrence it is. A
sketch takes the few shingles with the smallest hashes and keeps them in text order, so two texts
share it the more likely, the more shingles they share in the same order. All texts of a sketch
group are compared, also when many come from one template and are no copies of each other: shared
shingles are counted for all pairs at once, and the words of pairs with enough of them are aligned.
Near-copies have ``SIMILAR`` of all their words in common, in order, which one changed word in ten
still meets. A large group is first compared with its first text; what that leaves open is compared
in pairs of blocks.

Texts travel as two bytes per word: different words look alike once in 65,536 times, which changes no
alignment that matters.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transect.llm.groups import connected_components, map_groups
from transect.llm.staging import read_corpus, staged

SHINGLE_WORDS = 5
SIMILAR = 0.8
#: Texts that similar share at least this much of their shingles, even if changes are spread evenly.
SHARED_SHINGLES = 0.25
SKETCHES = 16
SKETCH_SHINGLES = 3
#: Texts of a sketch group in one block.
BLOCK_TEXTS = 500
#: Shared shingles counted at once.
COUNTED_AT_ONCE = 2_000_000
#: Kinds of words counted to rule out pairs before they are aligned.
WORD_KINDS = 1024
_WORD = re.compile(r"\w+")
_FACTORS = np.random.default_rng(23).integers(1, 2**63, SKETCHES, dtype=np.uint64) | np.uint64(1)


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def word_numbers(text: str) -> np.ndarray:
    """One number per word of a text; case makes no difference."""
    return np.array([zlib.crc32(w.encode("utf-8", "surrogatepass")) for w in _WORD.findall(text.lower())], np.uint32)


def shingles(words: np.ndarray) -> np.ndarray:
    """One number per five-word shingle, in text order; the second time a shingle occurs it gets
    another number. A text of fewer than five words is one shingle, a text without words none."""
    words = words.astype(np.uint64)
    if not len(words):
        return words
    length = min(SHINGLE_WORDS, len(words))
    numbers = np.zeros(len(words) - length + 1, np.uint64)
    for k in range(length):
        numbers = _mixed(numbers + words[k:len(words) - length + 1 + k] + np.uint64(k + 1))
    order = np.argsort(numbers, kind="stable")
    ordered = numbers[order]
    first = np.r_[True, ordered[1:] != ordered[:-1]]
    if not first.all():
        at = np.arange(len(ordered))
        occurrence = np.empty(len(ordered), np.uint64)
        occurrence[order] = at - np.maximum.accumulate(np.where(first, at, 0))
        numbers = _mixed(numbers + occurrence * np.uint64(0xD1B54A32D192ED03))
    return numbers


def sketch_keys(numbers: np.ndarray) -> np.ndarray:
    """The sketches of a text; texts that share one are compared."""
    if not len(numbers):
        return np.zeros(0, np.int64)
    keys = []
    for k, factor in enumerate(_FACTORS):
        hashes = _mixed(numbers * factor)
        least = np.argpartition(hashes, SKETCH_SHINGLES - 1)[:SKETCH_SHINGLES] if len(hashes) > SKETCH_SHINGLES else np.arange(len(hashes))
        key = np.array([k + 1], np.uint64)
        for at in np.sort(least):
            key = _mixed(key * np.uint64(3) + numbers[at])
        keys.append(key)
    return np.concatenate(keys).view(np.int64)


def _in_order(values: np.ndarray) -> np.ndarray:
    """Positions of a longest rising run of picks from ``values``."""
    if (np.diff(values) > 0).all():
        return np.arange(len(values))
    ends: list[int] = []  # the smallest last value of a run of each length, where it stands, and what it follows
    at: list[int] = []
    before = []
    for i, x in enumerate(values.tolist()):
        k = bisect_left(ends, x)
        before.append(at[k - 1] if k else -1)
        ends[k:k + 1], at[k:k + 1] = [x], [i]
    chosen = [at[-1]]
    while before[chosen[-1]] >= 0:
        chosen.append(before[chosen[-1]])
    return np.array(chosen[::-1])


def _common(a: list[int], b: list[int]) -> int:
    """Most words in common and in order. One bit per word of ``b`` tells where the count grows, so a
    word of ``a`` is aligned with all of them at once."""
    places: dict[int, int] = {}
    for i, word in enumerate(b):
        places[word] = places.get(word, 0) | 1 << i
    everywhere = grows = (1 << len(b)) - 1
    for word in a:
        if met := grows & places.get(word, 0):
            grows = (grows + met | grows - met) & everywhere
    return len(b) - grows.bit_count()


def aligned_share(a: np.ndarray, b: np.ndarray, least: float = SIMILAR) -> float:
    """Words in common and in order, as a share of all words; 0 below ``least``.

    Shared shingles in order hold the alignment, and the words between two of them are aligned with
    each other. Shingles further apart than the band cannot belong to an alignment that reaches
    ``least``.
    """
    total = len(a) + len(b)
    needed = total * least / (1 + least) - 1e-6
    if min(len(a), len(b)) < needed or not total:
        return 0.0
    _, at, to = np.intersect1d(shingles(a), shingles(b), assume_unique=True, return_indices=True)
    order = np.argsort(at)
    order = order[np.abs(at - to)[order] <= total * (1 - least) / (1 + least)]
    if len(order):
        order = order[_in_order(to[order])]
    at, to = (np.r_[-1, x[order], n] for x, n in ((at, len(a)), (to, len(b))))
    common = len(order)
    gaps = np.flatnonzero((np.diff(at) > 1) & (np.diff(to) > 1))
    if common + np.minimum(np.diff(at), np.diff(to))[gaps].sum() - len(gaps) < needed:
        return 0.0
    for g in gaps:
        common += _common(a[at[g] + 1:at[g + 1]].tolist(), b[to[g] + 1:to[g + 1]].tolist())
    return common / (total - common) if common >= needed else 0.0


def _sketched(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        words = [word_numbers(text) for text in frame["text"]]
        exact = [hashlib.md5(w.tobytes() if len(w) else t.strip().encode("utf-8", "surrogatepass")).digest()
                 for w, t in zip(words, frame["text"])]
        yield pd.DataFrame({"doc_id": frame["doc_id"], "exact": exact, "keys": [sketch_keys(shingles(w)) for w in words]})


def _stored_words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        yield pd.DataFrame({"doc_id": frame["doc_id"], "words": [word_numbers(t).astype(np.uint16).tobytes() for t in frame["text"]]})


def word_kinds(words: np.ndarray) -> np.ndarray:
    """How many words of each kind a text has. Two texts can't have more in common than of each kind."""
    return np.bincount(words % WORD_KINDS, minlength=WORD_KINDS).astype(np.int32)


def connecting_pairs(words: list[np.ndarray]) -> list[tuple[int, int]]:
    """Positions of near-copies among texts: enough pairs to connect all of them."""
    texts, kinds, sizes = [shingles(w) for w in words], np.stack([word_kinds(w) for w in words]), np.array([len(w) for w in words])
    lengths = np.array([len(t) for t in texts])
    owners = np.repeat(np.arange(len(texts)), lengths)
    _, shingle, counts = np.unique(np.concatenate(texts), return_inverse=True, return_counts=True)
    holders = owners[np.argsort(shingle, kind="stable")]
    starts, ends = np.cumsum(counts) - counts, np.cumsum(lengths)
    root, pairs = np.arange(len(texts)), []
    for i in range(1, len(texts)):
        own = shingle[ends[i] - lengths[i]:ends[i]]
        own = own[counts[own] > 1]
        common = np.zeros(len(texts), np.int64)
        for piece in np.array_split(own, counts[own].sum() // COUNTED_AT_ONCE + 1):
            n = counts[piece]
            at = np.repeat(starts[piece] - np.cumsum(n) + n, n) + np.arange(n.sum())
            common += np.bincount(holders[at], minlength=len(texts))
        enough = common * (1 + SHARED_SHINGLES) >= SHARED_SHINGLES * (lengths + lengths[i])
        near = np.flatnonzero(enough[:i] & (root[:i] != root[i]))
        most = np.minimum(kinds[near], kinds[i]).sum(axis=1)
        near = near[most * (1 + SIMILAR) >= SIMILAR * (sizes[near] + sizes[i]) - 1e-6]
        # The likeliest first: once two texts are connected, no pair between their groups is aligned.
        for j in near[np.argsort(lengths[near] - common[near], kind="stable")]:
            if root[j] != root[i] and aligned_share(words[j], words[i]) > 0:
                pairs.append((int(j), i))
                root[root == root[i]] = root[j]
    return pairs


def _words(stored: pd.Series) -> list[np.ndarray]:
    return [np.frombuffer(text, np.uint16) for text in stored]


def _similar_to_first(group: pd.DataFrame) -> pd.DataFrame | None:
    """Members of a group that are near-copies of its first text."""
    leads = (group["doc_id"] == group["first_id"]).to_numpy()
    if leads.all() or not leads.any():
        return None
    lead = _words(group["words"][leads])[0]
    members, known = group[~leads], shingles(lead)

    def near(words: np.ndarray) -> bool:
        found = shingles(words)
        common = len(np.intersect1d(known, found, assume_unique=True))
        return (common * (1 + SHARED_SHINGLES) >= SHARED_SHINGLES * (len(known) + len(found))
                and aligned_share(lead, words) > 0)

    same = [near(words) for words in _words(members["words"])]
    return members.loc[same, ["doc_id", "first_id"]]


def _similar_to_any(group: pd.DataFrame) -> pd.DataFrame | None:
    """Links between the near-copies in a group."""
    ids, pairs = group["doc_id"].to_numpy(), connecting_pairs(_words(group["words"]))
    return pd.DataFrame([(ids[i], ids[j]) for i, j in pairs], columns=["a", "b"]) if pairs else None


def _links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect the near-copies of every sketch group.

    ``pairs`` has each member (``id``) of a group with the group's first text (``first_id``).
    """
    sizes = staged(pairs.groupBy("first_id").agg(F.count("*").alias("n")), "candidate_groups")
    small, large = sizes.where(F.col("n") < BLOCK_TEXTS), sizes.where(F.col("n") >= BLOCK_TEXTS)
    whole = pairs.join(small, "first_id").select(F.col("id").alias("doc_id"), "first_id").union(
        small.select("first_id", "first_id"))
    links = map_groups(whole.join(texts, "doc_id"), ["first_id"], _similar_to_any, "a long, b long")
    if large.isEmpty():
        return links

    def part(blocks: str) -> Column:
        return F.pmod(F.xxhash64("doc_id"), F.col(blocks)).cast("int")

    large = large.withColumn("blocks", F.ceil(F.col("n") / BLOCK_TEXTS).cast("int")).drop("n")
    members = pairs.join(large, "first_id").select(F.col("id").alias("doc_id"), "first_id", "blocks")
    leads = large.select(F.col("first_id").alias("doc_id"), "first_id", F.explode(F.expr("sequence(0, blocks - 1)")).alias("block"))
    compared = members.withColumn("block", part("blocks")).drop("blocks").union(leads).join(texts, "doc_id")
    near = staged(map_groups(compared, ["first_id", "block"], _similar_to_first, "doc_id long, first_id long"), "near_first")
    # The near-copies of the first text are connected; every other member meets all members.
    members = staged(members.drop("blocks").join(near.withColumn("near", F.lit(True)), ["doc_id", "first_id"], "left")
                     .withColumn("near", F.coalesce("near", F.lit(False))), "large_groups")
    blocks = members.groupBy("first_id").agg(
        F.ceil(F.count_if(~F.col("near")) / BLOCK_TEXTS).cast("int").alias("open_blocks"),
        F.ceil(F.count_if("near") / BLOCK_TEXTS).cast("int").alias("near_blocks")).where("open_blocks > 0")
    met = (members.join(blocks, "first_id")
           .withColumn("part", F.when(F.col("near"), F.col("open_blocks") + part("near_blocks")).otherwise(part("open_blocks")))
           .withColumn("other", F.explode(F.expr("sequence(0, open_blocks - 1 + IF(near, 0, near_blocks))")))
           .select("doc_id", "first_id", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")))
    rest = map_groups(met.join(texts, "doc_id"), ["first_id", "low", "high"], _similar_to_any, "a long, b long")
    return links.union(near.select("doc_id", "first_id")).union(rest)


def group_copies(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``group_id`` (the smallest id among its copies and near-copies) and ``kept``.

    Needs ``doc_id`` and ``text``. Case, punctuation and spacing make no difference. Texts
    without words are copies of each other if they are equal; null counts as empty. Rows without
    a ``doc_id`` are not compared: they have no group and are kept.
    """
    unnamed = docs.where("doc_id IS NULL").select(
        F.col("doc_id").cast("long"), F.lit(None).cast("long").alias("group_id"), F.lit(True).alias("kept"))
    texts = docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    sketched = staged(texts.mapInPandas(_sketched, "doc_id long, exact binary, keys array<long>"), "text_sketches")
    # Exact copies have equal keys; one of them stands for all.
    different = staged(sketched.groupBy("exact").agg(F.min("doc_id").alias("id"), F.any_value("keys").alias("keys")), "different_texts")
    keyed = different.select("id", F.explode("keys").alias("key"))
    firsts = keyed.groupBy("key").agg(F.min("id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    pairs = staged(keyed.join(firsts, "key").where("id != first_id").select("id", "first_id").distinct(), "copy_candidates")
    members = staged(pairs.select("id").union(pairs.select("first_id")).distinct(), "candidate_ids")
    candidates = texts.join(members, F.col("doc_id") == F.col("id"), "semi")
    # Words grow with the documents, so they are never sent to all executors, not even while they are few.
    members = staged(candidates.mapInPandas(_stored_words, "doc_id long, words binary"), "candidate_words").hint("merge")
    components = connected_components(_links(pairs, members))
    groups = staged(different.join(components, "id", "left").select("exact", F.coalesce("component", "id").alias("group_id")), "copy_groups")
    return sketched.select("doc_id", "exact").join(groups, "exact").select(
        "doc_id", "group_id", (F.col("doc_id") == F.col("group_id")).alias("kept")).union(unnamed)


def distinct_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of copies and near-copies: that of the smallest id.

    Of rows with one ``doc_id``, one stays; rows without one all stay.
    """
    kept = group_copies(docs).where("kept").select("doc_id")
    distinct = docs.join(kept, "doc_id", "semi").select(*docs.columns).dropDuplicates(["doc_id"])
    return distinct.union(docs.where("doc_id IS NULL"))


def deduplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group all ``documents`` that are copies or near-copies of each other."""
    return group_copies(read_corpus(spark, folder, "documents"))
