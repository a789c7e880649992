"""Column functions on small made-up rows, including odd ones (nulls, edges, bad text)."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from transect.config import DEFAULT_CONFIG, SurveyConfig
from transect.functions import (
    blank_to_null,
    box_name,
    class_rank,
    extra_photo_count,
    first_photo,
    format_share_percent,
    geodesic_distance_m,
    haversine_m,
    number_with_unit,
    outcome_class,
    parse_utc_timestamp,
    photo_id_from_path,
    repair_fahrenheit,
    slugify,
    utc_date,
)
from transect.functions.geo import vincenty_inverse


def _one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_parse_utc_timestamp(spark):
    texts = [
        "2019-08-01 10:15:30 UTC", "2019-08-01T10:15:30Z", "2019-08-01 00:15:30 -1000", "2019-08-01 10:15:30",
        "2019-08-01 20:15:30 +1000", "2019-08-01 10:15:30 HST", "8/1/2019 10:15", "2019-02-30 10:00:00", None, "",
    ]
    got = _one(spark, parse_utc_timestamp(F.col("t")), [(t,) for t in texts], "t string")
    when = dt.datetime(2019, 8, 1, 10, 15, 30)
    assert got == [when, when, when, when, when, None, None, None, None, None]


def test_utc_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Honolulu")
    try:
        got = _one(spark, utc_date(parse_utc_timestamp(F.col("t"))), [("2019-08-01 02:00:00 UTC",)], "t string")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.date(2019, 8, 1)]


def test_repair_fahrenheit_threshold_is_strict(spark):
    got = _one(spark, repair_fahrenheit(F.col("x"), 35.0), [(35.0,), (36.0,), (None,), (98.6,)], "x double")
    assert got[0] == 35.0 and got[2] is None
    assert got[1] == pytest.approx(2.2222222, abs=1e-6) and got[3] == pytest.approx(37.0, abs=1e-9)


def test_photo_text_helpers(spark):
    rows = [("a,b,c",), ("a",), (",a",), (None,), ("a,,",)]
    assert _one(spark, first_photo(F.col("p")), rows, "p string") == ["a", "a", "", None, "a"]
    assert _one(spark, extra_photo_count(F.col("p")), rows, "p string") == [2, 0, 1, 0, 2]
    paths = [("/survey/photos/id/x.jpg",), ("/a/b/y.JPG",), ("z.jpg.jpg",)]
    assert _one(spark, photo_id_from_path(F.col("p")), paths, "p string") == ["x", "y.JPG", "z.jpg"]


def test_slugify_and_units(spark):
    rows = [("Leaf litter",), ("Rotting wood / bark",), (None,), ("Écorce 2",)]
    assert _one(spark, slugify(F.col("s")), rows, "s string") == ["leaf_litter", "rotting_wood___bark", "NA", "écorce_2"]
    alts = [("123.4 m",), ("-3.2 m",), ("12 m Above Sea Level",), ("m",), (None,), ("1e3 m",)]
    assert _one(spark, number_with_unit(F.col("s"), "m"), alts, "s string") == [123.4, -3.2, None, None, None, 1000.0]


def test_blank_to_null(spark):
    rows = [("  S-1 ",), ("NA",), ("#N/A",), ("",), (" \t",), ("na",), (None,)]
    got = _one(spark, blank_to_null(F.col("s"), ("", "NA", "#N/A")), rows, "s string")
    assert got == ["S-1", None, None, None, None, "na", None]


def test_boxes_edges_overlap_and_nulls(spark):
    boxes = DEFAULT_CONFIG.island_boxes
    rows = [
        (-158.3617, 21.1968),   # Oahu corner, edges inclusive
        (-156.7, 21.05),        # Molokai and Maui overlap: the later box (Maui) wins
        (-150.0, 20.0),         # no box
        (None, 21.0),           # missing longitude
        (-155.5, None),         # missing latitude
    ]
    got = _one(spark, box_name(F.col("lon"), F.col("lat"), boxes, "?"), rows, "lon double, lat double")
    assert got == ["Oahu", "Maui", "?", "?", "?"]
    loc = _one(spark, box_name(F.col("lon"), F.col("lat"), DEFAULT_CONFIG.location_boxes, None),
               [(-157.72, 21.31), (-157.0, 21.0)], "lon double, lat double")
    assert loc == ["Kuliouou Ridge Trail", None]


def test_haversine(spark):
    rows = [(-155.5, 19.501, -155.5, 19.5), (1.0, 1.0, 1.0, 1.0), (None, 1.0, 1.0, 1.0)]
    got = _one(spark, haversine_m(F.col("a"), F.col("b"), F.col("c"), F.col("d")), rows,
               "a double, b double, c double, d double")
    assert got[0] == pytest.approx(111.3195, abs=1e-3) and got[1] == 0.0 and got[2] is None


def test_vincenty_known_distances():
    # Equator, one degree of longitude: a * pi / 180.
    assert vincenty_inverse([0.0], [0.0], [1.0], [0.0])[0] == pytest.approx(6378137.0 * math.pi / 180, rel=1e-9)
    # Meridian arc from the equator to 1 degree north on WGS84.
    assert vincenty_inverse([0.0], [0.0], [0.0], [1.0])[0] == pytest.approx(110574.389, rel=1e-6)
    # Flinders Peak to Buninyong, the classic test line (54,972.271 m).
    lat1 = -(37 + 57 / 60 + 3.72030 / 3600)
    lon1 = 144 + 25 / 60 + 29.52440 / 3600
    lat2 = -(37 + 39 / 60 + 10.15610 / 3600)
    lon2 = 143 + 55 / 60 + 35.38390 / 3600
    assert vincenty_inverse([lon1], [lat1], [lon2], [lat2])[0] == pytest.approx(54972.271, rel=1e-6)
    assert vincenty_inverse([10.0], [10.0], [10.0], [10.0])[0] == 0.0


def test_geodesic_distance_in_spark(spark):
    rows = [(0.0, 0.0, 1.0, 0.0), (-155.5, 19.5, -155.5, 19.501), (None, 0.0, 1.0, 0.0)]
    got = _one(spark, geodesic_distance_m(F.col("a"), F.col("b"), F.col("c"), F.col("d")), rows,
               "a double, b double, c double, d double")
    assert got[0] == pytest.approx(111319.4908, rel=1e-6)
    assert got[1] == pytest.approx(110.7, abs=0.5)
    assert got[2] is None


def test_outcome_classes_and_ranks(spark):
    cfg = SurveyConfig()
    rows = [
        (None, 1.0, "C. elegans"), ("No", None, None), ("?", 1.0, "x"), ("Tracks", None, None),
        ("Yes", None, "C. elegans"), ("Yes", 0.0, "C. elegans"), ("Yes", 1.0, None), ("Yes", 1.0, "Oscheius sp."),
        ("Yes", 1.0, "C. oiwi"), ("Yes", 1.0, "Pristionchus sp."), ("Yes", 1.0, "oscheius sp."),
    ]
    schema = "w string, p double, s string"
    got = _one(spark, outcome_class(F.col("w"), F.col("p"), F.col("s"), cfg.other_pcr_species), rows, schema)
    assert got == [None, "No Nematode", "No Nematode", "Tracks only", "Not genotyped", "PCR -", "Other PCR +",
                   "Other PCR +", "C. oiwi", "Pristionchus sp.", "oscheius sp."]
    ranks = _one(spark, class_rank(F.col("c"), cfg.class_priority),
                 [("C. elegans",), ("No Nematode",), ("Pristionchus sp.",), (None,)], "c string")
    assert ranks == [1, 9, 10, 10]


def test_share_percent_rounds_half_to_even(spark):
    got = _one(spark, format_share_percent(F.col("s")), [(1 / 16,), (0.125,), (1.0,), (0.0,), (None,)], "s double")
    assert got == ["6.2%", "12.5%", "100.0%", "0.0%", None]


def test_distance_between_opposite_points(spark):
    from transect.functions.geo import geodesic_distance_m

    # Half a meridian of the WGS84 ellipsoid lies between opposite points on the equator.
    rows = spark.createDataFrame([(0.0, 0.0, 180.0, 0.0), (0.0, 0.0, 179.9, 0.1), (0.0, None, 180.0, 0.0)],
                                 "a double, b double, c double, d double")
    got = [r.m for r in rows.select(geodesic_distance_m(*(rows[c] for c in "abcd")).alias("m")).collect()]
    assert abs(got[0] - 20003931.4586) < 0.01
    assert 19_900_000 < got[1] < got[0] and got[2] is None


def test_only_plain_numbers_are_numbers(spark):
    from transect.functions import plain_number

    texts = ["1", "-2.5e1", "NaN", "inf", "1d", "1\n", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r.n for r in rows.select(plain_number(rows["t"]).alias("n")).collect()] == [1.0, -25.0, *[None] * 6]
