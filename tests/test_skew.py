"""Hot keys: one collection holds a third of the isolations, one isolation a third of the plates,
one sheet label a third of the genotyping sheet, a third of the collection records share one
creation time, and many rows have null keys. Every job with reference SQL must still agree
with DuckDB. All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.conftest import assert_same_rows, duck
from transect import jobs
from transect.config import DEFAULT_CONFIG
from transect.reference_sql import reference_sql
from transect.schemas import INPUT_SCHEMAS

ARROW_TYPES = {"string": pa.string(), "double": pa.float64(), "bigint": pa.int64(),
               "timestamp": pa.timestamp("us", tz="UTC"), "date": pa.date32()}


def _write(folder: str, name: str, rows: list[dict]) -> None:
    schema = pa.schema([(f.name, ARROW_TYPES[f.dataType.simpleString()]) for f in INPUT_SCHEMAS[name.removeprefix("previous_")].fields])
    cols = {f.name: [r.get(f.name) for r in rows] for f in schema}
    pq.write_table(pa.table(cols, schema=schema), os.path.join(folder, f"{name}.parquet"))


def make_skewed_tables(seed: int = 7) -> str:
    rnd = random.Random(seed)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    collectors = list(DEFAULT_CONFIG.collectors) + ["someone.else@fieldlab.example"]
    isolators = list(DEFAULT_CONFIG.isolators) + ["visitor@fieldlab.example"]
    start = dt.datetime(2019, 8, 1, tzinfo=dt.timezone.utc)
    field, collections = [], []
    for i in range(600):
        fid = f"fc-{i:05d}"
        collections.append(fid)
        when = start + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 20))
        created = rnd.choice([when.strftime("%Y-%m-%d %H:%M:%S UTC"), when.strftime("%Y-%m-%dT%H:%M:%SZ"),
                              None, "8/1/2019 10:00"])
        if i % 3 == 1:
            # A third of the records were synced in one batch and share one creation time.
            created = "2019-08-05 06:00:00 UTC"
        lat = None if rnd.random() < 0.05 else round(rnd.uniform(18.9, 22.3), 6)
        field.append(dict(
            fulcrum_id=fid, c_label=rnd.choice([f"C-{i:05d}", f"c-{i % 50:05d}", None]),
            created_by=rnd.choice(collectors), created_at=created, time="10:00",
            latitude=lat, longitude=None if lat is None else round(rnd.uniform(-159.8, -154.9), 6),
            gps_altitude=rnd.choice([None, float(rnd.randrange(0, 3000))]),
            sample_photo=rnd.choice([None, f"ph-{i}", f"ph-{i},ph-{i}b", ""]),
            ambient_temperature_c=rnd.choice([None, 20.0, 77.0, 59.0]), ambient_humidity=rnd.choice([None, 70.0, 80.0]),
            substrate_temperature=rnd.choice([None, 20.0, 68.0]), gridsect=rnd.choice(["no", "yes", None]),
            substrate=rnd.choice(["Leaf litter", "Fruit", None]), export_row=i,
        ))
    hot_collection = collections[3]
    iso, isolation_ids = [], []
    for j in range(900):
        iid = f"is-{j:05d}"
        isolation_ids.append(iid)
        target = hot_collection if j % 3 == 0 else rnd.choice(collections + [None, "missing"])
        iso.append(dict(fulcrum_id=iid, c_label=target, created_by=rnd.choice(isolators),
                        system_created_at=start + dt.timedelta(hours=j), worms_on_sample=rnd.choice(["Yes", "No", "Tracks", None]),
                        date=dt.date(2019, 8, 2), time="09:00", export_row=j))
    hot_isolation = isolation_ids[0]
    plates = []
    for k in range(1500):
        parent = hot_isolation if k % 3 == 0 else rnd.choice(isolation_ids + [None, "gone"])
        label = rnd.choice([f"S-{k:05d}", f"S-{k % 200:05d}", None, "no plates"])
        plates.append(dict(fulcrum_id=f"pl-{k:05d}", fulcrum_parent_id=parent, s_label=label,
                           created_by=rnd.choice(isolators), system_created_at=start, export_row=k))
    sheet = []
    for m in range(800):
        label = "S-00001" if m % 3 == 0 else rnd.choice([f"S-{rnd.randrange(1500):05d}", "control", None, " s-1 "])
        sheet.append(dict(s_label=label, ITS2_pcr_product=rnd.choice(["1", "0", "", "NA", None]),
                          species_id=rnd.choice(["C. elegans", "Oscheius sp.", "#N/A", "Pristionchus sp.", None])))
    exif = [dict(SourceFile=f"/p/ph-{i}.jpg", GPSLatitude=round(rnd.uniform(18.9, 22.3), 6),
                 GPSLongitude=round(rnd.uniform(-159.8, -154.9), 6), GPSAltitude="12.5 m", scan_row=i)
            for i in range(0, 600, 2)]
    alts = [dict(c_label=f["c_label"].upper(), collection_latitude=f["latitude"], collection_longitude=f["longitude"],
                 geonames_altitude=float(rnd.randrange(0, 3000))) for f in field if f["c_label"]]
    cells = [dict(cell_id=n, lat_cell=2200 + n // 100, lon_cell=-19000 + n % 100, elevation=float(n)) for n in range(500)]
    hits = [dict(s_plate=f"S-{h % 300:05d}", hit_row=h, sseqid=f"acc{h}", pident=99.0, length=500, mismatch=1,
                 gapopen=0, evalue=0.0, bitscore=float(h % 17)) for h in range(900)]
    for name, rows in [("field_sampling", field), ("isolations", iso), ("s_plates", plates), ("genotype_sheet", sheet),
                       ("photo_exif", exif), ("collection_altitudes", alts), ("terrain_cells", cells), ("blast_hits", hits)]:
        _write(folder, name, rows)
    # An earlier export: the first half of each table, with some values from before a correction.
    for name, rows in [("field_sampling", field), ("isolations", iso), ("s_plates", plates), ("genotype_sheet", sheet)]:
        earlier = [dict(r, substrate="Soil") if "substrate" in r and i % 7 == 0 else r for i, r in enumerate(rows[: len(rows) // 2])]
        _write(folder, f"previous_{name}", earlier)
    return folder


@pytest.fixture(scope="module")
def skewed():
    return make_skewed_tables()


QUERIES = sorted(set(reference_sql()) - {"read_field_export_csv"})


@pytest.mark.parametrize("name", QUERIES)
def test_hot_keys_match_reference_sql(spark, skewed, name):
    assert_same_rows(getattr(jobs, name)(spark, skewed), duck(skewed), reference_sql()[name])
