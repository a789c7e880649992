"""Results do not depend on how many shuffle partitions a session uses (the ordered buckets,
first-row picks and balanced joins all change shape with it)."""

from __future__ import annotations

import tempfile

import pytest

from tests.conftest import data_dir, rows_of
from transect import jobs
from transect.sources.snapshots import WORK_DIR_CONF


@pytest.mark.parametrize("name", ["flag_repeated_readings", "clean_collections", "build_survey_table",
                                  "photo_manifest", "project_overview", "collector_daily_runs"])
def test_results_do_not_depend_on_shuffle_partitions(spark, name):
    folder = data_dir("odd")
    partitions, work_dir = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get(WORK_DIR_CONF)
    results = []
    try:
        for n in ("1", "5", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            # A fresh work folder per setting, so no staged table is shared between them.
            spark.conf.set(WORK_DIR_CONF, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
            results.append(rows_of(getattr(jobs, name)(spark, folder).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set(WORK_DIR_CONF, work_dir)
    assert results[0] and results[0] == results[1] == results[2]
