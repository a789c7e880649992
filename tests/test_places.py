"""Regions, sites, nearest records and misspelled labels against brute force, on made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from transect.functions.chance import chi_square_tail
from transect.operators import closest_texts, group_places, last_region, nearest_in_time, nearest_place
from transect.plans.environment import compare_species_environment
from transect.schemas import SURVEY_TABLE


def test_last_region_matches_brute_force(spark):
    rnd = random.Random(3)
    boxes = []
    for i in range(400):
        lon, lat = rnd.choice([(rnd.uniform(-3, 3), rnd.uniform(-3, 3)), (0.5, 0.5)])
        width, height = rnd.choice([0.0, 0.01, 0.3, 2.0, 90.0]), rnd.choice([0.0, 0.02, 0.25, 5.0])
        boxes.append((i, lon, lat, lon + width, lat + height))
    boxes += [(900, None, 0.0, 1.0, 1.0), (901, 1.0, 1.0, 0.0, 0.0), (902, float("nan"), 0.0, 1.0, 1.0),
              (-1, -float("inf"), -float("inf"), float("inf"), float("inf"))]
    points = [(i, rnd.uniform(-4, 4), rnd.uniform(-4, 4)) for i in range(300)]
    points += [(300 + b[0], b[1], b[4]) for b in boxes[:200]]  # on corners
    points += [(1000, None, 1.0), (1001, 1.0, float("nan")), (1002, None, None), (1003, 0.5, 0.5), (1004, 0.5, 0.5)]
    rnd.shuffle(boxes)
    got = {r.i: r.region_id for r in last_region(
        spark.createDataFrame(points, "i int, longitude double, latitude double"),
        spark.createDataFrame(boxes, "region_id long, min_lon double, min_lat double, max_lon double, max_lat double")).collect()}

    def inside(b, x, y):
        return None not in b and None not in (x, y) and b[1] <= x <= b[3] and b[2] <= y <= b[4]

    assert got == {i: max((b[0] for b in boxes if inside(b, x, y)), default=None) for i, x, y in points}


def test_last_region_without_regions(spark):
    none = spark.createDataFrame([], "region_id long, min_lon double, min_lat double, max_lon double, max_lat double")
    points = spark.createDataFrame([(1.0, 2.0)], "longitude double, latitude double")
    assert last_region(points, none).first() == (1.0, 2.0, None)


def _metres(a, b):
    (lon1, lat1), (lon2, lat2) = a, b
    h = (math.sin(math.radians(lat2 - lat1) / 2) ** 2 + math.cos(math.radians(lat1)) * math.cos(math.radians(lat2))
         * math.sin(math.radians(lon2 - lon1) / 2) ** 2)
    return 2 * 6378137.0 * math.asin(min(1.0, math.sqrt(h)))


@pytest.mark.parametrize("pairs_compared", [1000, 1])
def test_group_places_matches_brute_force(spark, pairs_compared):
    rnd = random.Random(5)
    step = 100 / 111319.49
    at = []
    for lon, lat in [(-155.5, 19.5), (180.0, 0.0), (10.0, 89.9999), (0.0, -90.0)]:
        for _ in range(60):
            y = max(-90.0, min(90.0, lat + rnd.uniform(-6, 6) * step))
            x = lon + rnd.uniform(-6, 6) * step / max(0.001, math.cos(math.radians(y)))
            at.append(((x + 180) % 360 - 180, y))
    # Two crowds some 101 metres apart, and two that touch at one pair of points.
    for lon in (20.0, 30.0):
        gap = 1.01 if lon == 20.0 else 0.97
        at += [(lon - rnd.random() * 0.3 * step, 0.1 * step * rnd.random()) for _ in range(40)]
        at += [(lon + (gap + rnd.random() * 0.3) * step, 0.1 * step * rnd.random()) for _ in range(40)]
    at += [(30.0, 0.0), (30.0 + 0.999 * step, 0.0)]
    rows = at + at[:5] + [(None, 1.0), (float("nan"), 1.0)]
    df = spark.createDataFrame(rows, "lon double, lat double")
    got = {}
    for r in group_places(df, "lon", "lat", 100.0, pairs_compared).collect():
        got.setdefault(r.place, set()).add((r["at"].lon, r["at"].lat))
    group = list(range(len(at)))
    for i in range(len(at)):
        for j in range(i):
            if group[i] != group[j] and _metres(at[i], at[j]) <= 100:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    want = {}
    for g, p in zip(group, at):
        want.setdefault(g, set()).add(p)
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, want.values()))
    assert 5 < len(want) < len(at) / 2


@pytest.mark.parametrize("pairs_compared", [1000, 1])
def test_nearest_place_matches_brute_force(spark, pairs_compared):
    rnd = random.Random(13)
    # Places crowd together in a few spots, among them a pole, the date line and one repeated position.
    places = [(lon + rnd.gauss(0, 0.01), max(-90.0, lat - abs(rnd.gauss(0, 0.01))))
              for lon, lat in [(-155.5, 19.5), (179.999, 0.0), (10.0, 90.0), (-155.49, 19.5)] for _ in range(40)]
    places += [(0.0, 90.0), (120.0, 90.0)] + [(-155.5, 19.5)] * 30
    points = [(rnd.uniform(-180, 180), math.degrees(math.asin(rnd.uniform(-1, 1)))) for _ in range(100)]
    points += [(-155.5 + rnd.gauss(0, 0.02), 19.5 + rnd.gauss(0, 0.02)) for _ in range(100)]
    points += places[:20] + [(-179.999, 0.0), (77.0, 90.0), (0.0, -90.0)]
    odd = [(None, 1.0), (float("nan"), 1.0), (1.0, None)]

    def frame(rows):
        return spark.createDataFrame(rows, "lon double, lat double")

    got = {tuple(r["at"]): r.metres for r in nearest_place(frame(points + odd + points[:9]), frame(places + odd), "lon", "lat", pairs_compared).collect()}
    assert got.keys() == set(points)
    for p, metres in got.items():
        assert metres == pytest.approx(min(_metres(p, q) for q in places), rel=1e-9, abs=1e-3)
    assert nearest_place(frame(points), frame(odd), "lon", "lat").isEmpty()


def test_nearest_in_time_matches_brute_force(spark):
    rnd = random.Random(7)
    start = dt.datetime(2019, 8, 1)
    # One collector holds most rows.
    moments = {(rnd.choice(["busy"] * 8 + ["a", "b", "none"]), start + dt.timedelta(minutes=rnd.randrange(3000))) for _ in range(900)}
    rows = [(g, t, None if g == "none" or rnd.random() < 0.8 else rnd.randrange(10**6)) for g, t in sorted(moments)]
    df = spark.createDataFrame(rows, "who string, t timestamp, v long")
    for per_bucket in (20, 10**6):
        got = {(r.who, r.t): r.nearest for r in nearest_in_time(df, "who", "t", "v", per_bucket).collect()}
        for g, t, _ in rows:
            near = [(abs(u - t), u, v) for h, u, v in rows if h == g and v is not None]
            assert got[g, t] == (min(near)[1:] if near else None)


def test_lone_places_take_no_part_in_linking(spark, monkeypatch):
    from transect.operators import nearby

    seen, components = [], nearby.connected_components
    monkeypatch.setattr(nearby, "connected_components", lambda links: seen.append(links.collect()) or components(links))
    rows = [(-157.0, float(lat)) for lat in range(50)] + [(-157.0, 10.0008)]
    df = spark.createDataFrame(rows, "lon double, lat double")
    for metres in (100.0, 1.0):
        places = {tuple(r["at"]): r.place for r in group_places(df, "lon", "lat", metres).collect()}
        assert len(places) == 51 and len(set(places.values())) == (50 if metres == 100.0 else 51)
    assert [len(links) for links in seen] == [1, 0]


def test_numbered_labels_two_edits_apart_are_not_paired_needlessly(spark, monkeypatch):
    from transect.operators import spelling

    met, within = [], spelling._within
    monkeypatch.setattr(spelling, "_within", lambda texts, candidates, edits: met.append(
        sorted(r.text for r in texts.collect())) or within(texts, candidates, edits))
    labels = spark.range(1000, 3000).selectExpr("concat('S-', id) AS text")
    typed = spark.createDataFrame([("S1234",), ("S12x5",), ("blank",)], "text string")
    got = {tuple(r) for r in closest_texts(typed, labels).collect()}
    assert ("S1234", "S-1234", 1) in got and {r[0] for r in got} == {"S1234", "S12x5"}
    assert {r[1] for r in got if r[0] == "S12x5"} == {f"S-12{d}5" for d in range(10)}
    # Only labels without a candidate one edit away are compared at two.
    assert met == [["S1234", "S12x5", "blank"], ["S12x5", "blank"]]


def test_closest_texts_match_brute_force(spark):
    rnd = random.Random(11)

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    def typo(text):
        text = list(text)
        for _ in range(rnd.randrange(4)):
            at = rnd.randrange(len(text) + 1)
            rnd.choice([lambda: text.insert(at, rnd.choice("ab-é😀")), lambda: text.__delitem__(slice(at, at + 1)),
                        lambda: text.__setitem__(slice(at, at + 1), rnd.choice("ab1"))])()
        return "".join(text)

    known = ["".join(rnd.choice("ab1") for _ in range(n)) for n in [0, 1, 2, 3, 5, 7, 7, 7, 15, 16, 17, 18, 19, 20, 21, 40, 300] * 3]
    typed = [typo(rnd.choice(known)) for _ in range(150)]
    got = {tuple(r) for r in closest_texts(
        spark.createDataFrame([(t,) for t in typed + [None]], "text string"),
        spark.createDataFrame([(t,) for t in known + [None]], "text string")).collect()}
    want = set()
    for t in set(typed):
        near = {k: distance(t, k) for k in set(known)}
        want |= {(t, k, d) for k, d in near.items() if d == min(near.values()) and d <= 2}
    assert got == want


def test_chi_square_tail():
    # From printed tables of the distribution.
    for value, freedom, p in [(3.841459, 1, 0.05), (5.991465, 2, 0.05), (7.814728, 3, 0.05), (18.307038, 10, 0.05),
                              (6.634897, 1, 0.01), (37.566235, 20, 0.01), (0.0, 4, 1.0)]:
        assert chi_square_tail(value, freedom) == pytest.approx(p, rel=1e-5)


def test_compare_species_environment_by_hand(spark):
    # Ranks with ties: a = 1, 2.5, 2.5; b = 4, 5; c = 6. h before its correction is 12/42 * (12 + 40.5 + 36) - 21.
    values = {"C. elegans": [10.0, 11.0, 11.0], "C. oiwi": [12.0, 13.0], "C. briggsae": [20.25]}
    rows, n = [], 0
    for species, readings in values.items():
        for v in readings:
            n += 1
            rows.append(dict(collection_id=f"C-{n}", worms_on_sample="Yes", ITS2_pcr_product=1.0, species_id=species,
                             ambient_humidity=v, altitude=-32768.0, substrate_moisture=5.0))
    rows.append(dict(collection_id="C-99", worms_on_sample="No", ambient_humidity=1.0))
    survey = spark.createDataFrame([tuple(r.get(f.name) for f in SURVEY_TABLE.fields) for r in rows + rows[:2]], SURVEY_TABLE)
    got = {r.measure: tuple(r)[1:] for r in compare_species_environment(survey).collect()}
    h = (12 / 42 * (6 ** 2 / 3 + 9 ** 2 / 2 + 6 ** 2) - 21) / (1 - 6 / 210)
    assert got["ambient_humidity"] == (6, 3, pytest.approx(h), pytest.approx(math.exp(-h / 2)))
    assert got["substrate_moisture"] == (6, 3, None, None)
    assert got["altitude"] == got["ambient_temperature"] == (0, 0, None, None)
    assert len(got) == 5
