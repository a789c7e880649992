"""Updating a saved survey and following samples, on made-up exports and records."""

from __future__ import annotations

import datetime as dt
import random

from tests.frames import FrameInputs, table
from tests.test_golden import CFG, inputs
from transect.plans.samples import follow_samples
from transect.plans.updates import changed_keys, update_survey
from transect.plans.workspace import SurveyWorkspace
from transect.sources.snapshots import WORK_DIR_CONF


def _edited(spark, base, rnd: random.Random):
    """The same inputs with a few records dropped, edited, moved or repeated, and numbered anew."""
    edits = {
        "field_sampling": {"ambient_humidity": [70.0, 80.0], "c_label": ["C-1", "C-3", "C-6"], "created_by": ["col_a", "other"]},
        "isolations": {"c_label": ["f1", "f3", "f5", None], "worms_on_sample": ["Yes", "No"], "fulcrum_id": ["i1", "i3a"]},
        "s_plates": {"fulcrum_parent_id": ["i1", "i3b", "i6"], "s_label": ["S-1", "S-3", None, "no plates"]},
        "genotype_sheet": {"species_id": ["C. oiwi"], "s_label": ["S-1", "S-3"]},
    }
    frames = {}
    for name, values in edits.items():
        rows = [r.asDict() for r in getattr(base, name).collect()]
        for _ in range(rnd.randrange(3)):
            row = rnd.choice(rows)
            change = rnd.choice(["edit", "edit", "drop", "move", "repeat"])
            if change == "edit":
                column = rnd.choice(list(values))
                row[column] = rnd.choice(values[column])
            elif change == "repeat":
                rows.append(dict(row))
            else:
                rows.remove(row)
                rows += [row] if change == "move" else []
        if name != "genotype_sheet":
            for i, r in enumerate(rows):
                r["export_row"] = i + 5
        frames[name] = table(spark, name, rows)
    return FrameInputs(spark, photo_exif=base.photo_exif, collection_altitudes=base.collection_altitudes, **frames)


def test_update_equals_full_build(spark):
    rnd = random.Random(2)
    old = inputs(spark)
    for _ in range(2):
        new = _edited(spark, old, rnd)
        before, after = SurveyWorkspace(old, CFG), SurveyWorkspace(new, CFG)
        got, want = update_survey(before, after), after.survey()
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
        old = new


def test_changes_are_followed_by_numbers(spark, tmp_path):
    work_dir = spark.conf.get(WORK_DIR_CONF)
    spark.conf.set(WORK_DIR_CONF, str(tmp_path))
    try:
        base = inputs(spark)
        update_survey(SurveyWorkspace(base, CFG), SurveyWorkspace(_edited(spark, base, random.Random(3)), CFG))
        for name in ("changed_collections", "changed_isolations", "changed_plates", "touched_isolations", "needed_isolations"):
            assert {kind for _, kind in spark.read.parquet(f"{tmp_path}/steps/{name}/*").dtypes} == {"bigint"}
    finally:
        spark.conf.set(WORK_DIR_CONF, work_dir)


def test_changed_keys_tell_copies_from_repeated_records(spark):
    def frame(rows):
        return spark.createDataFrame(rows, "k string, v string, export_row long")

    copies = frame([("a", "1", 1), ("a", "1", 1), (None, "1", 2), (None, "1", 2)])
    repeated = frame([("a", "1", 1), ("a", "1", 2), (None, "1", 3), (None, "1", 4)])
    assert {r.k for r in changed_keys(copies, repeated, "k", []).collect()} == {"a", None}
    assert changed_keys(copies, copies, "k", []).isEmpty()


def test_changed_keys_ignore_new_numbers_but_not_a_new_order(spark):
    def frame(rows):
        return spark.createDataFrame(rows, "k string, v string, w string, export_row long")

    old = frame([("a", "1", None, 1), ("a", "2", None, 2), ("b", "1", None, 3), ("c", "1", None, 4), (None, "1", None, 5), ("d", "1", None, 6)])
    new = frame([("d", "1", None, 10), ("a", "2", None, 11), ("a", "1", None, 12), ("b", "1", None, 13), ("c", None, "1", 14), (None, "1", None, 15)])
    assert {r.k for r in changed_keys(old, new, "k", []).collect()} == {"a", "c"}
    assert changed_keys(old, old, "k", []).isEmpty()


def test_samples_are_followed_over_several_arrivals(spark, tmp_path):
    rnd = random.Random(4)
    start = dt.datetime(2019, 8, 1)
    collected = [dict(fulcrum_id=f"f{rnd.randrange(12)}", c_label=rnd.choice(["c-1", None]), created_by="col_a",
                      created_at="2019-08-01 10:00:00 UTC", export_row=i) for i in range(20)]
    # A third of the inspections are of one sample, and some records arrive twice.
    inspected = [dict(fulcrum_id=f"i{rnd.randrange(30)}", c_label=rnd.choice(["f1", "f1", "f2", "f3", "f99", None]), export_row=i,
                      system_created_at=start + dt.timedelta(hours=rnd.randrange(99)), worms_on_sample=rnd.choice(["Yes", None])) for i in range(40)]
    arrivals = [("field_sampling", r) for r in collected] + [("isolations", r) for r in inspected + inspected[:9]]
    rnd.shuffle(arrivals)
    paths = {name: str(tmp_path / f"{name}.parquet") for name in ("field_sampling", "isolations")}
    seen = {name: [] for name in paths}
    for part in (arrivals[:30], arrivals[30:], []):
        for name, path in paths.items():
            rows = [r for n, r in part if n == name]
            seen[name] += rows
            if rows:
                table(spark, name, rows).coalesce(1).write.mode("append").parquet(path)
        got = {r.fulcrum_id: r for r in follow_samples(spark, *paths.values(), str(tmp_path / "state")).collect()}
        assert got.keys() == {r["fulcrum_id"] for r in seen["field_sampling"]}
        for sample, r in got.items():
            newest = max((c for c in seen["field_sampling"] if c["fulcrum_id"] == sample), key=lambda c: c["export_row"])
            found = [i for i in seen["isolations"] if i["c_label"] == sample]
            assert (r.export_row, r.c_label) == (newest["export_row"], newest["c_label"] and newest["c_label"].upper())
            assert r.inspections == len({i["fulcrum_id"] for i in found})
            assert r.first_inspected_at == min((i["system_created_at"] for i in found), default=None)
            assert r.worms_on_sample == (max(found, key=lambda i: i["export_row"])["worms_on_sample"] if found else None)
