"""Readers and writers: CSV exports, TSV hits, JPEG EXIF scans and saved snapshots.

Every file here is written by the test with made-up values; one JPEG is deliberately corrupt.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import struct
import tempfile

import pytest
from pyspark.sql.types import StructType
from pyspark.sql import functions as F

from transect import jobs
from transect.schemas import FIELD_SAMPLING, SURVEY_TABLE
from transect.sources.exports import number_by_place, read_blast_tsv, read_field_export_csv, read_genotype_sheet_csv
from transect.sources.snapshots import committed_attempt, load_snapshot, save_snapshot, snapshot, write_manifest


def _tmp() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_field_export_csv_by_header_name(spark):
    folder = _tmp()
    names = [f.name for f in FIELD_SAMPLING.fields]
    header = list(reversed(names))  # columns in another order than the schema
    rows = [
        {"fulcrum_id": "f1", "c_label": " c-1 ", "substrate_notes": 'wet, "soft"\nsecond line', "latitude": "19.5",
         "ambient_temperature_c": "NaN", "export_row": "0", "created_by": "NA", "gps_altitude": "1d"},
        {"fulcrum_id": "f2", "c_label": "", "substrate_notes": "", "latitude": " -155.25 ", "export_row": "1"},
    ]

    def cell(v):
        if v is None:
            return ""
        return '"' + v.replace('"', '""') + '"' if any(ch in v for ch in ',"\n') else v

    with open(os.path.join(folder, "export.csv"), "w", newline="") as fh:
        fh.write(",".join(header) + "\n")
        for r in rows:
            fh.write(",".join(cell(r.get(c)) for c in header) + "\n")
    df = read_field_export_csv(spark, folder)
    assert df.columns == names
    got = {r.fulcrum_id: r for r in df.collect()}
    assert len(got) == 2
    assert got["f1"].c_label == "c-1"
    assert got["f1"].substrate_notes == 'wet, "soft"\nsecond line'
    assert got["f1"].latitude == 19.5 and got["f1"].ambient_temperature_c is None
    assert got["f1"].created_by is None and got["f1"].gps_altitude is None and got["f1"].export_row == 0
    assert got["f2"].c_label is None and got["f2"].latitude == -155.25
    assert set(map(tuple, jobs.read_field_export_csv(spark, folder).collect())) == set(map(tuple, got.values()))


def test_genotype_sheet_csv_and_blast_tsv(spark):
    folder = _tmp()
    with open(os.path.join(folder, "sheet.csv"), "w") as fh:
        fh.write("s_label,c_label,pcr_date,lysis_date,ITS2_pcr_product,notes,species_id\n")
        fh.write("S-1,C-1,2019-10-01,9/1/2019,1,ok,C. elegans \n")
        fh.write("S-2,C-1,#N/A,NA,,,\n")
    sheet = {r.s_label: r for r in read_genotype_sheet_csv(spark, folder).collect()}
    assert sheet["S-1"].species_id == "C. elegans" and sheet["S-1"].lysis_date == "9/1/2019"
    assert sheet["S-2"].pcr_date is None and sheet["S-2"].ITS2_pcr_product is None
    tsv = os.path.join(_tmp(), "hits.tsv")
    with open(tsv, "w") as fh:
        fh.write("s_plate\tsseqid\tbitscore\n")
        for i, (plate, score) in enumerate([("S-1", 10.0), ("S-1", 99.0), ("S-2", 5.0)]):
            fh.write(f"{plate}\tacc{i}\t{score}\n")
    hits = read_blast_tsv(spark, tsv)
    from transect.plans.sequencing import top_blast_hit

    top = {r.s_plate: r.sseqid for r in top_blast_hit(hits).collect()}
    assert top == {"S-1": "acc0", "S-2": "acc2"}


def _rational(x, den=1000):
    return round(abs(x) * den), den


def _jpeg_le(lat, lon, alt, artist="cam-1", exposure=(1, 250), fnum=2.8, brightness=-1.5, focal35=28):
    """A minimal little-endian EXIF JPEG (the scanner must read both byte orders)."""

    def ifd(entries, start):
        entries = sorted(entries)
        body, data = b"", b""
        data_at = start + 2 + 12 * len(entries) + 4
        for tag, kind, count, payload in entries:
            if len(payload) <= 4:
                body += struct.pack("<HHI", tag, kind, count) + payload.ljust(4, b"\x00")
            else:
                body += struct.pack("<HHII", tag, kind, count, data_at + len(data))
                data += payload
        return struct.pack("<H", len(entries)) + body + struct.pack("<I", 0) + data

    exif_entries = [
        (0x829A, 5, 1, struct.pack("<II", *exposure)),
        (0x829D, 5, 1, struct.pack("<II", *_rational(fnum))),
        (0x9203, 10, 1, struct.pack("<ii", round(brightness * 100), 100)),
        (0xA405, 3, 1, struct.pack("<H", focal35)),
    ]
    gps_entries = []
    if lat is not None:
        gps_entries += [(1, 2, 2, (b"S" if lat < 0 else b"N") + b"\x00"),
                        (2, 5, 3, struct.pack("<IIIIII", round(abs(lat) * 1e6), 1000000, 0, 1, 0, 1))]
    if lon is not None:
        gps_entries += [(3, 2, 2, (b"W" if lon < 0 else b"E") + b"\x00"),
                        (4, 5, 3, struct.pack("<IIIIII", round(abs(lon) * 1e6), 1000000, 0, 1, 0, 1))]
    if alt is not None:
        gps_entries += [(5, 1, 1, bytes([1 if alt < 0 else 0])), (6, 5, 1, struct.pack("<II", *_rational(alt, 10)))]
    art = artist.encode() + b"\x00"
    # Sizes do not depend on the pointer values, so lay out once with zero pointers to measure.
    probe0 = ifd([(0x013B, 2, len(art), art), (0x8769, 4, 1, b"\0\0\0\0"), (0x8825, 4, 1, b"\0\0\0\0")], 8)
    exif_at = 8 + len(probe0)
    exif_block = ifd(exif_entries, exif_at)
    gps_at = exif_at + len(exif_block)
    ifd0 = ifd([(0x013B, 2, len(art), art), (0x8769, 4, 1, struct.pack("<I", exif_at)),
                (0x8825, 4, 1, struct.pack("<I", gps_at))], 8)
    tiff = b"II\x2a\x00" + struct.pack("<I", 8) + ifd0 + exif_block + ifd(gps_entries, gps_at)
    app1 = b"Exif\x00\x00" + tiff
    return b"\xff\xd8\xff\xe0\x00\x04\x00\x00" + b"\xff\xe1" + struct.pack(">H", len(app1) + 2) + app1 + b"\xff\xd9"


def test_snapshot_round_trip_keeps_types(spark):
    row = {f.name: None for f in SURVEY_TABLE.fields}
    row.update(project_id="P", collection_id="C-1", collection_datetime_UTC=dt.datetime(2019, 8, 1, 10, 0, 0, 123456),
               collection_date_UTC=dt.date(2019, 8, 1), collection_latitude=float("nan"), flag_ambient_temperature_run=True,
               notes="ünïcode, \"quoted\"\nline")
    df = spark.createDataFrame([tuple(row[f.name] for f in SURVEY_TABLE.fields)], SURVEY_TABLE)
    folder = os.path.join(_tmp(), "survey")
    save_snapshot(df, folder)
    back = load_snapshot(spark, folder, SURVEY_TABLE)
    assert back.schema == SURVEY_TABLE
    got = back.first()
    assert got.collection_datetime_UTC == dt.datetime(2019, 8, 1, 10, 0, 0, 123456)
    assert got.collection_date_UTC == dt.date(2019, 8, 1)
    assert math.isnan(got.collection_latitude) and got.notes == row["notes"] and got.altitude is None


def test_snapshot_builds_once(spark):
    folder = os.path.join(_tmp(), "stage")
    calls = []

    def build():
        calls.append(1)
        return spark.range(3).withColumn("x", F.col("id") * 2)

    assert committed_attempt(spark, folder) is None
    first = snapshot(spark, folder, build)
    second = snapshot(spark, folder, build)
    assert len(calls) == 1
    assert sorted(r.x for r in first.collect()) == sorted(r.x for r in second.collect()) == [0, 2, 4]


@pytest.mark.parametrize("dataset", ["sf0.001"])
def test_altitude_lookup_uses_grid(spark, dataset):
    from tests.conftest import data_dir

    lookup = jobs.build_altitude_lookup(spark, data_dir(dataset))
    rows = lookup.collect()
    assert rows and all((r.geonames_altitude is None) == (r.collection_latitude is None or r.collection_longitude is None)
                        for r in rows)


def test_exports_with_columns_in_different_order(spark):
    from transect.sources.exports import read_delimited

    folder = _tmp()
    for name, content in (("a.csv", "x,y\n1,one\n"), ("b.csv", "y,x\ntwo,2\n"), ("c.csv", 'x,y\n3,"three\nlines"\n')):
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(content)
    got = read_delimited(spark, folder, StructType().add("x", "double").add("y", "string")).collect()
    assert sorted((r.x, r.y) for r in got) == [(1.0, "one"), (2.0, "two"), (3.0, "three\nlines")]


def test_imported_rows_are_numbered_where_they_are(spark, tmp_path):
    rows = [(("b", 0, 7), "b1"), (("a", 5, 2), "a3"), (("a", 0, 4), "a1"), (("a", 0, 5), "a2"), (("b", 0, 8), "b2")]
    schema = "place struct<file: string, block: bigint, line: bigint>, cell string"
    read = spark.read.parquet(save_snapshot(spark.createDataFrame(rows, schema), str(tmp_path)))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for rows of any size
    try:
        numbered = number_by_place(read, "n")
        assert "SortMergeJoin" not in numbered._jdf.queryExecution().executedPlan().toString()
        assert {r.cell: r.n for r in numbered.collect()} == {"a1": 1, "a2": 2, "a3": 3, "b1": 4, "b2": 5}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_manifest_text_reads_back(spark):
    lines = ["cp 'a b.jpg' c.jpg", "", "cp ümlaut.jpg d.jpg"]
    attempt = write_manifest(spark.createDataFrame([(x, 1) for x in lines], "command string, other int"), "command", _tmp())
    assert sorted(r.value for r in spark.read.text(attempt).collect()) == sorted(lines)
