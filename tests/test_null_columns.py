"""Inputs whose optional columns are entirely null (no times, positions, readings, photos,
worm outcomes, species or heights), and shares that must add up per region. Every job with
reference SQL must still agree with DuckDB on such tables."""

from __future__ import annotations

import os
import tempfile
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.conftest import TABLES, assert_same_rows, data_dir, duck
from transect import jobs
from transect.config import DEFAULT_CONFIG
from transect.reference_sql import reference_sql

NULLED = {
    "field_sampling": ["created_at", "latitude", "longitude", "gps_altitude", "sample_photo", "ambient_temperature_c",
                       "ambient_humidity", "substrate_temperature", "substrate_moisture", "gridsect", "substrate"],
    "isolations": ["worms_on_sample", "system_created_at", "latitude", "longitude"],
    "photo_exif": ["GPSLatitude", "GPSLongitude", "GPSAltitude", "FOV"],
    "genotype_sheet": ["species_id", "ITS2_pcr_product"],
    "collection_altitudes": ["collection_latitude", "collection_longitude", "geonames_altitude"],
}


def make_null_column_tables() -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in TABLES:
        table = pq.read_table(os.path.join(data_dir("sf0.001"), f"{name}.parquet"))
        for column in NULLED.get(name, []):
            i = table.schema.get_field_index(column)
            table = table.set_column(i, column, pa.nulls(table.num_rows, table.schema.field(column).type))
        pq.write_table(table, os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.fixture(scope="module")
def nulled():
    return make_null_column_tables()


QUERIES = sorted(reference_sql())


@pytest.mark.parametrize("name", QUERIES)
def test_all_null_columns_match_reference_sql(spark, nulled, name):
    assert_same_rows(getattr(jobs, name)(spark, nulled), duck(nulled), reference_sql()[name])


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_class_shares_add_up_to_100_per_region(spark, dataset):
    listed = set(DEFAULT_CONFIG.island_levels)
    per_island = defaultdict(float)
    for r in jobs.class_share_by_island(spark, data_dir(dataset)).collect():
        if r.collection_island in listed:
            per_island[r.collection_island] += r.perc_class_island
    assert per_island and all(v == pytest.approx(100.0) for v in per_island.values())
    per_location = defaultdict(float)
    for r in jobs.class_share_by_location(spark, data_dir(dataset)).collect():
        per_location[r.collection_location] += r.perc_class_location
    assert per_location and all(v == pytest.approx(100.0) for v in per_location.values())
    shares = defaultdict(float)
    for r in jobs.method_share_by_island(spark, data_dir(dataset)).collect():
        shares[(r.collection_island, r.kind)] += r.share or 0.0
    assert shares and all(v == pytest.approx(1.0) for v in shares.values())
