"""Neighbour search and embedding links against brute force on small made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from transect.llm import neighbours, vector_dedup
from transect.llm.groups import connected_components, map_groups

ODD = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] + [1.0] * 15), (9004, [None] + [1.0] * 15), (9005, [float("inf")] * 16)]


@pytest.fixture(scope="module")
def vectors():
    random = np.random.default_rng(8)
    rows = random.normal(size=(400, 16))
    rows[100:160] = rows[100] + random.normal(size=(60, 16)) * 0.12
    rows[200:230] = rows[200]
    return rows


def frame(spark, vectors):
    rows = [(i, 1 if i % 7 else None, v.tolist()) for i, v in enumerate(vectors)] + [(i, 1, v) for i, v in ODD]
    return spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")


def test_neighbours(spark, vectors):
    found = neighbours.nearest_neighbours(frame(spark, vectors), F.col("vec_id") % 20 == 0).toPandas()
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 400, 20):
        scores = units @ units[query]
        scores[query] = -2
        best = np.lexsort([np.arange(400), -scores.round(12)])[:5]
        rows = found[found.query_id == query].sort_values("rank")
        assert rows["rank"].tolist() == [1, 2, 3, 4, 5]
        assert np.allclose(rows.score, scores[rows.vec_id])
        hits += len(set(best) & set(rows.vec_id))
    assert hits >= 0.9 * 100
    assert found[found.query_id == 200].vec_id.tolist() == [201, 202, 203, 204, 205]


def test_many_queries_among_copies_are_searched_in_bounded_groups(spark, vectors, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERY_ROWS", 50, raising=False)
    groups = []

    def noting(df, keys, *args, **kwargs):
        sizes = df.groupBy(*keys).agg(F.count_if("asks").alias("queries"), F.count_if(~F.col("asks")).alias("rows"))
        groups.append(sizes.agg(F.max("queries"), F.max("rows")).first())
        return map_groups(df, keys, *args, **kwargs)

    monkeypatch.setattr(neighbours, "map_groups", noting)
    copies = frame(spark, np.repeat(vectors[:1], 600, axis=0))
    found = neighbours.nearest_neighbours(copies, F.col("vec_id") < 400).orderBy("query_id", "rank").collect()
    assert [r.vec_id for r in found] == [i for q in range(400) for i in [x for x in range(6) if x != q][:5]]
    assert all(queries <= 100 and rows <= 6 for queries, rows in groups)


def test_queries_without_neighbours_in_their_buckets_meet_every_row(spark, vectors, monkeypatch):
    # No row lies in the slots that these queries visit.
    monkeypatch.setattr(neighbours, "probe_buckets", lambda projected, *rest: np.full((1, len(projected)), 31))
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 90)
    monkeypatch.setattr(neighbours, "QUERY_ROWS", 7)
    found = neighbours.nearest_neighbours(frame(spark, vectors), F.col("vec_id") % 20 == 0).toPandas()
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert len(found) == 100
    for query, rows in found.groupby("query_id"):
        scores = units @ units[query]
        scores[query] = -2
        best = np.lexsort([np.arange(400), -scores.round(12)])[:5]
        assert rows.sort_values("rank").vec_id.tolist() == best.tolist()


def test_few_vectors_are_all_returned(spark, vectors):
    few = frame(spark, vectors[:3])
    assert neighbours.nearest_neighbours(few, F.col("vec_id") == 0).count() == 2
    assert neighbours.nearest_neighbours(few.where("vec_id < 0"), F.lit(True)).count() == 0


def test_links_equal_brute_force(spark, vectors):
    found = vector_dedup.link_vectors(frame(spark, vectors)).toPandas().set_index("vec_id").sort_index()
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = units @ units.T >= 0.93
    linked &= (np.arange(400) % 7 > 0)[:, None] & (np.arange(400) % 7 > 0)[None, :]
    np.fill_diagonal(linked, False)
    assert found.n_links[:400].tolist() == linked.sum(axis=1).tolist()
    root = np.arange(400)
    for _ in range(20):
        root = np.minimum(root, np.where(linked, root[None, :], 400).min(axis=1))
    assert found.component_id[:400].tolist() == root.tolist()
    odd = found.loc[[i for i, _ in ODD]]
    assert (odd.n_links == 0).all() and odd.kept.all()


@pytest.mark.parametrize("rows", [1_000, 100_000, 10_000_000])
def test_near_vectors_share_caps_at_every_size(rows):
    random = np.random.default_rng(5)
    first, other = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in random.normal(size=(2, 100, 64)))
    other -= (first * other).sum(axis=1, keepdims=True) * first
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    least, size = vector_dedup.cap_height(rows, 0.93, 64)
    caps = vector_dedup.Caps(64, size, least)
    near = 0.93 * first + np.sqrt(1 - 0.93 ** 2) * other
    shared = np.array([len(np.intersect1d(a, b)) for a, b in zip(caps.holding(first), caps.holding(near))])
    assert shared.mean() == pytest.approx(vector_dedup.SHARED_CAPS, rel=0.25)
    assert (shared == 0).mean() <= 0.01


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(9)] + [(50, 60 + i) for i in range(30)] + [(5, 5), (99, 99)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(10)} | {50: 50} | {60 + i: 50 for i in range(30)}
