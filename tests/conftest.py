"""Shared fixtures: a local Spark session, the test-data folders and DuckDB views."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
import time

import duckdb
import pytest
from pyspark.sql import SparkSession

os.environ["TZ"] = "UTC"
time.tzset()

TABLES = (
    "field_sampling", "isolations", "s_plates", "genotype_sheet", "photo_exif",
    "collection_altitudes", "blast_hits", "terrain_cells",
    "previous_field_sampling", "previous_isolations", "previous_s_plates", "previous_genotype_sheet",
)


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("transect-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    session.conf.set("spark.transect.workDir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def rows_of(values) -> list[tuple]:
    out = [tuple(norm(x) for x in r) for r in values]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def assert_same_rows(spark_df, con, sql):
    got = rows_of(spark_df.collect())
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    want = rows_of(cur.fetchall())
    assert spark_df.columns == names
    assert len(got) == len(want)
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
