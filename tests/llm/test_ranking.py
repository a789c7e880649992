"""The word ranking against a plain loop over all documents. All rows are made up for the test."""

from __future__ import annotations

import math
import random
import re

import pytest

from transect.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def _expected(docs, items):
    found = [(d[0], _terms(d[1])) for d in docs]
    n, total = sum(bool(t) for _, t in found), sum(len(t) for _, t in found)
    out = []
    for item, text in {(i[0], i[1]) for i in items}:
        scores = []
        for doc_id, terms in found:
            score = 0
            for word in _terms(text):
                tf, df = terms.count(word), sum(word in t for _, t in found)
                if tf:
                    w = math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1)))
                    score += w * (10**9 * tf // (1000 * tf + 12 * (75 + 25 * len(terms) * n // total)))
            scores.append((-score, doc_id))
        ranked = sorted(s for s in scores if s[0] < 0 and s[1] is not None)[:ranking.BEST]
        out += [(item, i + 1, doc_id, -score) for i, (score, doc_id) in enumerate(ranked)]
    return sorted(out)


@pytest.mark.parametrize("bucket_cells", [ranking.BUCKET_CELLS, 1])
def test_ranking_matches_plain_loop(spark, monkeypatch, bucket_cells):
    monkeypatch.setattr(ranking, "BUCKET_CELLS", bucket_cells)
    monkeypatch.setattr(ranking, "PIECE", 64)  # long texts are split in many pieces
    rnd = random.Random(2)
    vocabulary = ["the", "Of", "É", "é", "straße", "x1", "a_b", "KK", "😀", *[f"w{i}" for i in range(80)]]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]

    def text(n):
        return rnd.choice([" ", ", ", "\n"]).join(rnd.choices(vocabulary, weights, k=n))

    docs = [(i, text(rnd.choice([1, 5, 30, 300])), "extra", 1) for i in range(300)]
    items = [(i, text(rnd.choice([1, 8, 40])), "extra") for i in range(12)]
    docs += [(1000 + i, items[i % 3][1], None, None) for i in range(60)]  # many copies: equal scores
    docs += [(2000, None, "", 0), (2001, "", "", 0), (2002, "... --", "", 0), (None, items[0][1], "", 0),
             (2003, "w" * 500 + " w1 " + "é" * 300 + "w2", "", 0)]
    items += [items[0], (77, None, ""), (78, "--", ""), (79, "unseen", ""), (80, "é" * 300 + "w2", "")]
    got = ranking.rank_documents(
        spark.createDataFrame(docs, "doc_id long, text string, item_id string, score int").repartition(4),
        spark.createDataFrame(items, "item_id int, text string, doc_id string")).collect()
    assert sorted(map(tuple, got)) == _expected(docs, items)


def test_ranking_of_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    for d, i in ((docs.limit(0), items), (docs, items.limit(0)), (docs.selectExpr("doc_id", "'' AS text"), items)):
        got = ranking.rank_documents(d, i)
        assert got.columns == ["item_id", "rank", "doc_id", "score"] and got.count() == 0
