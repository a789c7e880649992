"""Find secrets in texts: known forms by pattern, random strings by how badly they tokenize.

A byte-pair vocabulary spends few tokens on words and identifiers, but about one token for every
one or two characters of a random string. Strings of the length of a digest, UUIDs, plain numbers and
strings of short parts (dates, paths) are known identifiers and are left out.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transect.llm.staging import packed_columns, read_corpus

#: Kinds in their order at equal starts.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
SHORTEST_VALUE = 12
#: Strings whose tokens are counted: unbroken, with a letter and a part of some length.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{12,}")
PART = re.compile(r"[A-Za-z0-9]{6}")
#: Digits, or capitals after small letters; all else may be a word of any language.
VARIED = re.compile(r"[0-9]|[a-z][^A-Z]*[A-Z]")
KNOWN = re.compile(
    r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12})")
#: Random letters and digits reach about 1.4 characters a token, names and most words 3 and more. Some
#: words of rare languages come near 1.5, so strings that may be words need to be worse than that.
MOST_CHARS_PER_TOKEN = 2.0
MOST_CHARS_IN_WORDS = 1.45
WORD_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def token_counter(vocabulary: bytes) -> Callable[[str], int]:
    """Counts the tokens of a string under a ``tiktoken`` rank file."""
    import tiktoken

    ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, vocabulary.splitlines())}
    encoding = tiktoken.Encoding("secrets", pat_str=WORD_SPLIT, mergeable_ranks=ranks, special_tokens={})
    return lambda text: len(encoding.encode_ordinary(text))


def find_secrets(text: str, tokens: Callable[[str], int]) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret, by start, then kind; a random string is reported unless it
    lies within a pattern's match."""
    spans = [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= SHORTEST_VALUE]
    spans += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    spans += [(*m.span(), "hex") for m in HEX.finditer(text)]
    known = list(spans)
    for m in CANDIDATE.finditer(text):
        most = MOST_CHARS_PER_TOKEN if VARIED.search(m[0]) else MOST_CHARS_IN_WORDS
        if (PART.search(m[0]) and not KNOWN.fullmatch(m[0]) and len(m[0]) <= most * tokens(m[0])
                and not any(a <= m.start() and m.end() <= b for a, b, _ in known)):
            spans.append((*m.span(), "random"))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def with_secrets(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """Add ``secrets`` to ``docs``: an array of ``start``, ``end`` (exclusive, in code points) and
    ``kind`` for each secret in the whole of ``text``; empty for null and empty texts."""
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = token_counter(vocabulary)
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
        for texts in batches:
            yield pa.array([[dict(zip(("start", "end", "kind"), s)) for s in find_secrets(t.as_py() or "", tokens)]
                            for t in texts], kind)

    udf = F.arrow_udf(find, "array<struct<start: bigint, end: bigint, kind: string>>")
    return docs.withColumn("secrets", udf(F.col("text").cast("string")))


def read_vocabulary(file: str | None = None) -> bytes:
    with open(file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as ranks:
        return ranks.read()


def masked_documents(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[secret]``; no document is dropped."""
    # Pieces of text between secrets; spans may overlap, so each begins at the furthest end so far.
    pieces = """
        aggregate(secrets, struct(1L AS at, '' AS done), (a, s) -> struct(
            greatest(a.at, s.end + 1) AS at,
            IF(s.start + 1 >= a.at,
               a.done || substring(text, CAST(a.at AS INT), CAST(s.start + 1 - a.at AS INT)) || '[secret]', a.done) AS done),
            a -> a.done || substring(text, CAST(a.at AS INT)))"""
    packed, columns = packed_columns(docs, ["text"])
    found = with_secrets(packed, vocabulary)
    text = F.when(F.size("secrets") > 0, F.expr(pieces)).otherwise(F.col("text"))
    return found.withColumn("text", text).select(*columns)


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all ``documents``: counts per pattern, a digest of the pattern spans, all spans."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    spans = with_secrets(docs, read_vocabulary())

    def joined(which: str) -> str:
        return f"array_join(transform({which}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    base = "filter(secrets, s -> s.kind != 'random')"
    return spans.select(
        "doc_id",
        *[F.expr(f"CAST(size(filter(secrets, s -> s.kind = '{k}')) AS BIGINT) AS n_{k}") for k in KINDS[:3]],
        F.sha2(F.expr(joined(base)).cast("binary"), 256).alias("base_sha256"),
        F.expr(joined("secrets")).alias("spans"))
