"""The Merkle manifest against a tree built in plain Python. All rows are made up for the test."""

from __future__ import annotations

import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from transect.llm.manifest import verify_documents

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string"


def _h(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(row) -> str:
    return _h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def _tree(nodes: list[str]) -> tuple[str, list[list[tuple[list[str], int]]]]:
    """The root, and for each first node its (run, place) at every level."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, i in zip(ways, range(len(ways))):
            way.append((nodes[at[i] // 8 * 8:][:8], at[i] % 8))
            at[i] //= 8
        nodes = [_h("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], ways


def _expected(rows):
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    groups = [sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0], _leaf(r))) for lang in langs]
    trees = [_tree([_leaf(r) for r in g]) for g in groups]
    root, top_ways = _tree([t[0] for t in trees])
    out = []
    for group, (subroot, ways), top in zip(groups, trees, top_ways):
        for r, way in zip(group, ways):
            beside = "".join("".join(run[:p] + run[p + 1:]) for run, p in way + top)
            digest = _leaf((*r[:4], r[4] and r[4].replace("A", "a")))
            for run, p in way + top:
                digest = _h("".join([*run[:p], digest, *run[p + 1:]]))
            out.append((r[0], _leaf(r), subroot, root, _h(beside), digest, digest == root))
    return sorted(out)


@pytest.mark.parametrize("sizes", [{"en": 1}, {None: 1, "de": 9}, {"en": 8, "é": 1, None: 65, "": 3},
                                   {"en": 700, **{f"l{i}": 1 + i % 9 for i in range(20)}}])
def test_manifest_matches_plain_tree(spark, sizes):
    rnd = random.Random(1)
    ids = rnd.sample(range(-5000, 5000), sum(sizes.values()))
    rows = [(ids.pop(), rnd.choice(["web", None]), lang, rnd.choice([3, None]), rnd.choice(["A b", "ä b", "", None, "x" * 5000]), "clash")
            for lang, n in sizes.items() for _ in range(n)]
    rows += rows[:1] * 2 if len(rows) > 50 else []
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = verify_documents(docs, F.translate("text", "A", "a")).collect()
    assert sorted(map(tuple, got)) == _expected(rows)


def test_manifest_of_no_documents(spark):
    assert verify_documents(spark.createDataFrame([], SCHEMA), F.col("text")).collect() == []


def test_a_changed_text_is_found(spark):
    rows = [(i, "s", "en", 1, "Text", None) for i in range(20)]
    changed = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0, F.lower("text")).otherwise(F.col("text"))
    got = {r.doc_id: r.verified for r in verify_documents(spark.createDataFrame(rows, SCHEMA), changed).collect()}
    assert got == {i: zlib.crc32(str(i).encode()) % 3 != 0 for i in range(20)}
