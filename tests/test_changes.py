"""Comparing two builds of the survey table: the row diff equals the two multiset differences."""

from __future__ import annotations

import tempfile

from tests.conftest import TABLES, data_dir
from transect import jobs


def _expand(df):
    return sorted(((r.change, tuple(r[2:])) for r in df.collect() for _ in range(r.copies)),
                  key=lambda x: (x[0], tuple((v is None, str(v)) for v in x[1])))


def test_survey_changes_between_two_exports(spark):
    old_folder, new_folder = data_dir("odd"), data_dir("sf0.001")
    got = jobs.survey_changes(spark, new_folder, previous=old_folder)
    old = jobs.build_survey_table(spark, old_folder)
    new = jobs.build_survey_table(spark, new_folder)
    assert got.columns == ["change", "copies", *new.columns]
    want = spark.createDataFrame([], got.schema)
    for change, rows in (("added", new.exceptAll(old)), ("removed", old.exceptAll(new))):
        want = want.unionByName(rows.selectExpr(f"'{change}' AS change", "1L AS copies", "*"))
    assert _expand(got) == _expand(want)
    assert got.count() > 0


def test_survey_changes_of_a_build_with_itself_is_empty(spark):
    folder = data_dir("sf0.001")
    assert jobs.survey_changes(spark, folder, previous=folder).count() == 0


def test_command_line_runs_a_job_and_a_comparison(spark, capsys):
    from transect.__main__ import available_jobs, main

    assert {"collection_report", "survey_changes", "build_survey_table"} <= set(available_jobs())
    assert main(["personnel", data_dir("sf0.001"), "--show", "3"]) == 0
    assert "role" in capsys.readouterr().out
    folder = data_dir("sf0.001")
    assert main(["survey_changes", folder, "--previous", folder, "--show", "1"]) == 0
    assert "change" in capsys.readouterr().out


def test_a_new_terrain_grid_gives_a_new_lookup(spark, tmp_path):
    import os
    import shutil

    from transect.sources.tables import read_table

    # A made-up copy of the small tables whose terrain grid is then raised by 1000 m.
    folder = str(tmp_path / "survey")
    os.mkdir(folder)
    for table in TABLES:
        if table != "terrain_cells":
            shutil.copyfile(f"{data_dir('sf0.001')}/{table}.parquet", f"{folder}/{table}.parquet")
    read_table(spark, data_dir("sf0.001"), "terrain_cells").write.parquet(f"{folder}/terrain_cells.parquet")
    before = {(r.c_label, r.collection_latitude, r.collection_longitude): r.geonames_altitude
              for r in jobs.build_altitude_lookup(spark, folder).collect()}
    raised = read_table(spark, data_dir("sf0.001"), "terrain_cells").selectExpr(
        "cell_id", "lat_cell", "lon_cell", "elevation + 1000.0 AS elevation")
    raised.write.mode("overwrite").parquet(f"{folder}/terrain_cells.parquet")
    after = {(r.c_label, r.collection_latitude, r.collection_longitude): r.geonames_altitude
             for r in jobs.build_altitude_lookup(spark, folder).collect()}
    assert before.keys() == after.keys()
    moved = [k for k in before if before[k] is not None and before[k] != -32768.0]
    assert moved and all(after[k] == before[k] + 1000.0 for k in moved)


def test_building_the_survey_reports_what_cleaning_lost(spark, caplog):
    from tests.conftest import data_dir
    from transect import jobs

    folder = data_dir("sf0.001")
    spark.conf.set("spark.transect.workDir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    with caplog.at_level("WARNING", logger="transect"):
        jobs.build_survey_table(spark, folder)
    unparsed = jobs.unparsed_collection_times(spark, folder).count()
    extra = jobs.dropped_extra_photos(spark, folder).first()
    assert unparsed and extra.extra_photo_ids
    assert f"{unparsed} collection records have a creation time" in caplog.text
    assert (f"{extra.records_with_extra_photos} collection records list more than one photo; "
            f"{extra.extra_photo_ids} extra photo ids") in caplog.text
