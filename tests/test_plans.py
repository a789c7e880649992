"""Plan checks: the shapes that keep jobs scalable stay in the physical plans."""

from __future__ import annotations

import contextlib
import io

import pytest

from tests.conftest import data_dir
from transect import jobs

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


@pytest.mark.parametrize("name", ["clean_collections", "flag_repeated_readings", "photo_manifest", "project_overview",
                                  "collection_report", "link_plates", "collector_daily_runs",
                                  "island_altitude_outliers", "altitude_refresh_changes", "unpaired_plate_ids"])
def test_single_partition_only_over_aggregated_tables(spark, name):
    lines = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001"))).splitlines()
    for i, line in enumerate(lines):
        if "SinglePartition" in line:
            below = "\n".join(lines[i + 1:i + 6])
            assert "Aggregate" in below, f"single-partition exchange over raw rows in {name}:\n{below}"


@pytest.mark.parametrize("name", ["build_survey_table", "clean_collections", "flag_repeated_readings", "project_overview",
                                  "collection_report", "audit_isolation_ids", "photo_manifest", "top_blast_hit",
                                  "collector_daily_runs", "altitude_refresh_changes"])
def test_no_python_workers_outside_geodesy_and_exif(spark, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert not any(node in text for node in PYTHON_NODES)


def test_ellipsoid_distance_uses_arrow_batches(spark):
    assert "ArrowEvalPython" in plan_text(jobs.ellipsoid_distance(spark, data_dir("sf0.001")))


def test_scans_are_pruned_and_filtered(spark):
    island = plan_text(jobs.assign_island(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<latitude:double,longitude:double,export_row:bigint>" in island
    iso = plan_text(jobs.clean_isolations(spark, data_dir("sf0.001")))
    assert "PushedFilters: [In(created_by" in iso
    audit = plan_text(jobs.audit_plate_labels(spark, data_dir("sf0.001")))
    assert "PushedFilters: [In(created_by" in audit


def test_small_reports_come_in_reading_order(spark):
    from transect.config import DEFAULT_CONFIG

    days = [r.collection_date_UTC for r in jobs.daily_collections(spark, data_dir("sf0.001")).collect()]
    present = [d for d in days if d is not None]
    assert present == sorted(present) and days[:len(present)] == present
    islands = [r.collection_island for r in jobs.class_share_by_island(spark, data_dir("sf0.001")).collect()]
    levels = list(DEFAULT_CONFIG.island_levels)
    ranks = [levels.index(i) if i in levels else len(levels) for i in islands]
    assert ranks == sorted(ranks)
    totals = [r.collections for r in jobs.substrate_outcomes(spark, data_dir("sf0.001")).collect()]
    assert totals == sorted(totals, reverse=True)


def test_descriptions_stay_out_of_linking(spark):
    steps = jobs.workspace(spark, data_dir("sf0.001"))
    for table in (steps.positions(), steps.plates(), steps.altitudes()):
        assert not {"substrate_notes", "sample_photo_caption", "landscape"} & set(table.columns)
