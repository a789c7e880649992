"""The scalable operators give the same answer as their plain (single-task) forms, whatever
the block sizes and partitioning. Values are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from transect.operators import (
    add_group_count,
    balanced_outer_join,
    dedupe_keep_nulls,
    fill_forward,
    first_row_per_key,
    number_within_group,
    previous_in_order,
    row_changes,
    sorted_distinct_text,
    stable_sort,
)
from transect.operators.ordering import bucket_of, ordered_buckets


def _readings(seed: int, n: int = 400):
    rnd = random.Random(seed)
    base = dt.datetime(2019, 8, 1)
    rows = []
    for i in range(n):
        ts = None if rnd.random() < 0.15 else base + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 3))
        value = None if rnd.random() < 0.1 else float(rnd.randrange(0, 4))
        rows.append((i * 7 % n + n * (i % 3), ts, value, rnd.choice(["a", "b", None])))
    return rows


def _hot_time_readings(seed: int, n: int = 600):
    # A third of the rows share one time (a bulk sync), some have no time at all.
    rows = _readings(seed, n)
    hot = dt.datetime(2019, 8, 2, 6, 0, 0)
    return [(r, hot if i % 3 == 0 else ts, v, g) for i, (r, ts, v, g) in enumerate(rows)]


@pytest.mark.parametrize("seed,block,parts,hot", [
    (1, 1 << 20, 1, False), (2, 5, 7, False), (3, 50, 3, False), (6, 7, 4, True), (7, 40, 2, True),
])
def test_previous_in_order_matches_global_lag(spark, seed, block, parts, hot):
    rows = _hot_time_readings(seed) if hot else _readings(seed)
    df = spark.createDataFrame(rows, "row long, ts timestamp, v double, g string").repartition(parts)
    got = previous_in_order(df, ["v", "g"], ts="ts", tie="row", rows_per_bucket=block)
    w = Window.orderBy(F.col("ts").asc_nulls_last(), F.col("row"))
    want = df.withColumn("prev_v", F.lag("v").over(w)).withColumn("prev_g", F.lag("g").over(w))
    cols = ["row", "prev_v", "prev_g"]
    assert _order(got.select(cols).collect()) == _order(want.select(cols).collect())


@pytest.mark.parametrize("block", [1, 3, 1 << 20])
def test_number_within_group_matches_row_number(spark, block):
    rnd = random.Random(block)
    rows = [(rnd.choice(["x", "y", "z", None]), i, rnd.randrange(3)) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, r long, pos int").repartition(5)
    got = number_within_group(df, ["g"], ["r", "pos"], block_of="r", block_rows=block)
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy("r", "pos")).cast("long"))
    assert _order(got.select("g", "r", "pos", "n").collect()) == _order(want.select("g", "r", "pos", "n").collect())


def _order(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def _join_sides(spark):
    # A hot key ('k1'), repeated keys on both sides, unmatched keys and null keys on both sides.
    left = [("k1", f"l{i}") for i in range(40)] + [("k2", "l40"), ("k3", "l41"), (None, "l42"), (None, "l43")]
    right = [("k1", "r0"), ("k2", "r1"), ("k2", "r2"), ("k4", "r3"), (None, "r4")]
    return (spark.createDataFrame(left, "lk string, lv string").repartition(3),
            spark.createDataFrame(right, "rk string, rv string").repartition(2))


@pytest.mark.parametrize("how", ["left", "full"])
def test_balanced_outer_join_matches_plain_join(spark, how):
    left, right = _join_sides(spark)
    got = balanced_outer_join(left, right, "lk", "rk", how=how).select("lk", "lv", "rk", "rv")
    want = left.join(right, left["lk"] == right["rk"], how).select("lk", "lv", "rk", "rv")
    assert _order(got.collect()) == _order(want.collect())


def test_full_join_shuffles_the_unmatched_side_once(spark):
    left = spark.range(0, 900, 2).selectExpr("string(id) AS lk", "id AS lv")
    right = spark.range(600).selectExpr("string(id) AS rk", "id AS rv")
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = balanced_outer_join(left, right, "lk", "rk", how="full")
        assert len(joined.collect()) == 450 + 300
        plan = joined._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert "ReusedExchange [rk" in plan


def test_balanced_outer_join_same_key_name(spark):
    left = spark.createDataFrame([("a", 1), (None, 2), ("b", 3)], "k string, x int")
    right = spark.createDataFrame([("a", 10), ("c", 30), (None, 40)], "k string, y int")
    got = {(r.k, r.x, r.y) for r in balanced_outer_join(left, right, "k", "k", how="full").collect()}
    assert got == {("a", 1, 10), (None, 2, None), ("b", 3, None), ("c", None, 30), (None, None, 40)}


def test_first_row_is_carried_once(spark):
    rows = spark.range(200).selectExpr("id % 100 AS k", "id", "sha2(string(id), 256) AS wide")
    first = first_row_per_key(rows, ["k"], ["id"])
    assert {(r.k, r.id) for r in first.collect()} == {(k, k) for k in range(100)}
    # With min_by, the row would travel as the value and again in the order.
    assert "min_by" not in first._jdf.queryExecution().optimizedPlan().toString()


def test_first_row_per_key_and_dedupe(spark):
    rows = [("a", 3, "x"), ("a", 1, "y"), ("a", None, "z"), (None, 5, "n1"), (None, 2, "n2"), ("b", 1, "q"), ("b", 1, "p")]
    df = spark.createDataFrame(rows, "k string, o int, v string").repartition(4)
    first = {(r.k, r.o, r.v) for r in first_row_per_key(df, ["k"], ["o"]).collect()}
    # Ties on the order ('b', 1) go to the smallest remaining values; null is one key.
    assert first == {("a", 1, "y"), (None, 2, "n2"), ("b", 1, "p")}
    kept = sorted((r.k or "", r.o or 0, r.v) for r in dedupe_keep_nulls(df, "k", ["o"]).collect())
    assert kept == sorted([("a", 1, "y"), ("", 5, "n1"), ("", 2, "n2"), ("b", 1, "p")])
    assert dedupe_keep_nulls(dedupe_keep_nulls(df, "k", ["o"]), "k", ["o"]).count() == 4
    by_id = sorted((r.k or "", r.o or 0, r.v) for r in dedupe_keep_nulls(df, "k", ["o"], row_id=["v"]).collect())
    assert by_id == kept


def test_add_group_count_and_sorted_text(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), (None,), ("b",)], "k string")
    counts = sorted((r.k or "", r.n) for r in add_group_count(df, ["k"]).collect())
    assert counts == [("", 2), ("", 2), ("a", 2), ("a", 2), ("b", 1)]
    text = sorted_distinct_text(df, "k", null_text="NA").first()
    assert (text.n, text.ids) == (3, "a,b,NA")
    plain = sorted_distinct_text(df.where("k is null"), "k").first()
    assert (plain.n, plain.ids) == (0, "")


@pytest.mark.parametrize("seed,block,hot", [(4, 1 << 20, False), (5, 3, False), (8, 11, True)])
def test_fill_forward_matches_global_window(spark, seed, block, hot):
    rows = _hot_time_readings(seed) if hot else _readings(seed)
    df = spark.createDataFrame(rows, "row long, ts timestamp, v double, g string").repartition(4)
    got = fill_forward(df, "g", ts="ts", tie="row", rows_per_bucket=block)
    w = Window.orderBy(F.col("ts").asc_nulls_last(), F.col("row")).rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("g", F.last("g", ignorenulls=True).over(w))
    assert _order(got.select("row", "g").collect()) == _order(want.select("row", "g").collect())


def test_ordered_buckets_split_a_hot_time(spark):
    df = spark.createDataFrame(_hot_time_readings(9, 900), "row long, ts timestamp, v double, g string").repartition(3)
    staged = ordered_buckets(df, "ts", "row", rows_per_bucket=30)
    sizes = {r._b: r.n for r in staged.groupBy("_b").agg(F.count(F.lit(1)).alias("n")).collect()}
    # The 300 rows at the hot time do not share one bucket; no bucket is far above its target.
    assert len(sizes) >= 15
    assert max(sizes.values()) <= 120
    # Buckets rise with the order (time nulls last, then row).
    ordered = [r._b for r in staged.orderBy(F.col("ts").asc_nulls_last(), "row").collect()]
    assert ordered == sorted(ordered)


def test_bucket_of_counts_bounds_at_or_below(spark):
    bounds = [(10, 1), (10, 5), (20, 0), (30, 3)]
    keys = [(0, 0), (10, 0), (10, 1), (10, 4), (10, 5), (15, 9), (20, 0), (29, 99), (30, 3), (99, 0)]
    df = spark.createDataFrame(keys, "k1 long, k2 long")
    got = [r.b for r in df.select(bucket_of(F.col("k1"), F.col("k2"), bounds).alias("b")).collect()]
    assert got == [sum(1 for b in bounds if b <= k) for k in keys]


def test_row_changes_matches_except_all(spark):
    # Repeated rows (one repeated many times), nulls and NaN on both sides; values made up.
    old_rows = [("a", 1.0)] * 30 + [("b", None), ("b", None), (None, 2.0), ("c", float("nan")), ("d", 4.0)]
    new_rows = [("a", 1.0)] * 27 + [("b", None), (None, 2.0), (None, 2.0), ("c", float("nan")), ("e", 5.0)]
    old = spark.createDataFrame(old_rows, "k string, v double").repartition(3)
    new = spark.createDataFrame(new_rows, "k string, v double").repartition(2)
    got = row_changes(old, new)
    assert got.columns == ["change", "copies", "k", "v"]
    expanded = [(r.change, r.k, r.v) for r in got.collect() for _ in range(r.copies)]
    want = [("added", r.k, r.v) for r in new.exceptAll(old).collect()] + [
        ("removed", r.k, r.v) for r in old.exceptAll(new).collect()
    ]
    assert _order(expanded) == _order(want)
    assert row_changes(old, old).count() == 0


def test_stable_sort_puts_missing_last_and_breaks_ties(spark):
    rows = [("a", 2, 5), ("b", None, 1), ("c", 2, 3), ("d", 7, 9), ("e", None, None), ("f", 2, 3)]
    df = spark.createDataFrame(rows, "name string, total int, day int").repartition(3)
    up = [r.name for r in stable_sort(df, ["total", "day"], tie=["name"]).collect()]
    assert up == ["c", "f", "a", "d", "b", "e"]
    down = [r.name for r in stable_sort(df, ["total"], descending=[True], tie=["name"]).collect()]
    assert down == ["d", "a", "c", "f", "b", "e"]


def _property_rows(draw_rows):
    base = dt.datetime(2019, 8, 1)
    return [(i, None if t is None else base + dt.timedelta(minutes=t), v, g) for i, (t, v, g) in enumerate(draw_rows)]


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rows=st.lists(st.tuples(st.one_of(st.none(), st.sampled_from([0, 5, 5, 5, 90])),
                            st.one_of(st.none(), st.sampled_from([1.0, 2.0])),
                            st.one_of(st.none(), st.sampled_from(["a", "b"]))), min_size=1, max_size=60),
    block=st.integers(min_value=1, max_value=25),
    parts=st.integers(min_value=1, max_value=5),
)
def test_ordered_operators_match_global_windows_on_random_rows(spark, rows, block, parts):
    # Random made-up readings; most times repeat, so buckets must split equal times.
    df = spark.createDataFrame(_property_rows(rows), "row long, ts timestamp, v double, g string").repartition(parts)
    order = Window.orderBy(F.col("ts").asc_nulls_last(), F.col("row"))
    want_prev = df.withColumn("prev_v", F.lag("v").over(order)).select("row", "prev_v")
    got_prev = previous_in_order(df, ["v"], ts="ts", tie="row", rows_per_bucket=block).select("row", "prev_v")
    assert _order(got_prev.collect()) == _order(want_prev.collect())
    running = order.rowsBetween(Window.unboundedPreceding, 0)
    want_fill = df.withColumn("g", F.last("g", ignorenulls=True).over(running)).select("row", "g")
    got_fill = fill_forward(df, "g", ts="ts", tie="row", rows_per_bucket=block).select("row", "g")
    assert _order(got_fill.collect()) == _order(want_fill.collect())
