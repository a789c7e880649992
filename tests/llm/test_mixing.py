"""Mixing: targets, exact quotas and repeats."""

import numpy as np
import pandas as pd
import pytest

from transect.llm import mixing


def test_targets_stop_at_three_times_the_size():
    targets = mixing.source_targets([10, 1000, 1000, 0])
    assert targets[0] == 30 and targets[3] == 0
    assert sum(targets) == pytest.approx(2010) and targets[1] == pytest.approx(2 * targets[2])


def test_shards_split_the_quotas_exactly():
    quotas, shards = [700, 41, 0, 259], 8
    shard = mixing.shard_of_draws(quotas, shards, seed=1).func
    source = pd.Series(np.repeat(range(4), quotas))
    draws = pd.Series([[i, q - 1 - i][:1 + (i != q - 1 - i)] for q in quotas for i in range(q)])
    found = shard(source, draws)
    assert found.map(len).equals(draws.map(len))
    by_draw = {(s, d): n for s, ds, ns in zip(source, draws, found) for d, n in zip(ds, ns)}
    assert len(by_draw) == 1000 and np.bincount(list(by_draw.values())).tolist() == [125] * 8
    assert found.map(list).equals(shard(source, draws).map(list))


def test_mix_of_documents(spark):
    # Made-up sources: one hot, one tiny, one without name, one without words.
    rows = [(i, "a", "one two three " * (i % 50 + 1), 5) for i in range(300)]
    rows += [(1000 + i, "b", "few words here", 5) for i in range(10)] + [(2000 + i, None, "x y " * 40, 5) for i in range(20)]
    rows += [(3000, "c", None, 5), (3001, "c", "", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size int")
    sized = docs.select("doc_id", "source", mixing.word_count(docs["text"]).alias("size"))
    mixed = mixing.mix_sources(sized).toPandas()
    assert len(mixed) == len(rows) and (mixed.taken <= 3 * mixed["size"]).all()
    by_source = mixed.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"))
    assert by_source.target.sum() == pytest.approx(mixed["size"].sum())
    assert (abs(by_source.taken - by_source.target) <= 0.01 * by_source.target + 2).all()
    documents = mixing.mixed_documents(docs)
    assert documents.columns == docs.columns
    assert documents.select(mixing.word_count(documents["text"]).alias("n")).toPandas().n.sum() == mixed.taken.sum()


def test_documents_follow_the_quotas_of_their_shards(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_WORDS", 3000)
    rows = [(i, s, " ".join(f"{s}{i}_{k}" for k in range(1 + i * 7 % 90))) for i in range(400) for s in "ab"[:1 + (i % 4 == 0)]]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    sized = docs.select("doc_id", "source", mixing.word_count(docs["text"]).alias("size"))
    wanted = {}  # words per shard and source by the draws alone
    for r in mixing.mix_sources(sized).collect():
        for d in r.draws:
            wanted[d.shard, r.source] = wanted.get((d.shard, r.source), 0) + d.words
    written = mixing.shard_documents(docs).collect()
    got = {}
    for r in written:
        got[r.shard, r.source] = got.get((r.shard, r.source), 0) + len(r.text.split())
    assert got == wanted and len({s for s, _ in got}) > 4
    totals = [sum(n for (s, _), n in got.items() if s == shard) for shard in sorted({s for s, _ in got})]
    assert max(totals) - min(totals) <= 0.15 * max(totals)  # a source's last block is short
    # Within a shard the sources are mixed, and no word is taken more often than allowed.
    first = [r.source for r in written if r.shard == 0]
    assert sum(a != b for a, b in zip(first, first[1:])) > len(first) / 10
    taken = pd.Series([w for r in written for w in r.text.split()]).value_counts()
    assert taken.max() <= mixing.MAX_REPEATS


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert mixing.mixed_documents(docs).count() == 0


def test_a_task_needs_one_python_process(spark, capsys):
    docs = spark.createDataFrame([(1, "a", "one two")], "doc_id long, source string, text string")
    mixing.mixed_documents(docs).explain()
    # Texts are compressed, taken in parts and restored, each in a stage of its own.
    assert capsys.readouterr().out.count("ArrowEvalPython [") == 3
