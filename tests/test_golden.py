"""A six-collection survey worked by hand: every linking rule shows up in its expected table.

All ids, labels, staff and readings are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from tests.frames import FrameInputs, table
from transect.config import SurveyConfig
from transect.plans import overview, reports
from transect.plans.workspace import SurveyWorkspace

CFG = SurveyConfig(collectors=("col_a",), isolators=("iso_a",), project_id="TEST-PROJECT")


def _ts(i: int) -> dt.datetime:
    return dt.datetime(2019, 8, 1, 8, 0, 0) + dt.timedelta(hours=i)


def inputs(spark, c3_altitude_rows: int = 1) -> FrameInputs:
    fs = [
        # fulcrum_id, c_label, created_by, photo, lat, lon, alt, substrate, ambient, humidity, gridsect
        ("f1", "c-1", "col_a", "p1,p1b", 19.5, -155.5, 100.0, 35.0, 20.0, 80.0, "no"),
        ("f2", "C-2", "other", None, 19.6, -155.5, 110.0, 20.0, 25.0, 70.0, "no"),
        ("f3", "C-3", "col_a", None, 21.05, -156.7, 200.0, 36.0, 77.0, 70.0, "no"),
        ("f4", "C-4", "col_a", "p4", 21.31, -157.72, None, 68.0, 50.0, 70.0, "yes"),
        ("f5", "C-5", "col_a", None, None, None, 5.0, None, 59.0, None, "no"),
        ("f6", "C-6", "col_a", None, 19.7, -155.1, 50.0, 20.0, 59.0, 60.0, "no"),
    ]
    field = [
        dict(fulcrum_id=f, c_label=c, created_by=by, sample_photo=p, latitude=la, longitude=lo, gps_altitude=al,
             substrate_temperature=st, ambient_temperature_c=at, ambient_humidity=h, gridsect=g,
             created_at=f"2019-08-01 0{i}:00:00 UTC", time=f"0{i}:00", export_row=i)
        for i, (f, c, by, p, la, lo, al, st, at, h, g) in enumerate(fs)
    ]
    iso = [
        dict(fulcrum_id=i, c_label=c, worms_on_sample=w, created_by="iso_a", system_created_at=_ts(n), export_row=n)
        for n, (i, c, w) in enumerate(
            [("i1", "f1", "Yes"), ("i3a", "f3", "Yes"), ("i3b", "f3", "Yes"), ("i4", "f4", "Tracks"),
             ("i6", "f6", "No"), ("i9", "f9", "Yes")])
    ]
    plates = [
        dict(fulcrum_id=f"pl{n}", fulcrum_parent_id=p, s_label=s, created_by="iso_a", system_created_at=_ts(n), export_row=n)
        for n, (p, s) in enumerate([("i1", "S-1"), ("i1", "S-2"), ("i3a", "S-1"), ("i3a", "S-3"), ("i4", "no plates"),
                                    ("i9", "S-9")])
    ]
    exif = [
        dict(SourceFile="/photos/id/p1.jpg", GPSLatitude=19.501, GPSLongitude=-155.5, scan_row=0),
        dict(SourceFile="/photos/id/p4.jpg", scan_row=1),
    ]
    sheet = [
        dict(s_label="S-1", ITS2_pcr_product="1", species_id="C. elegans"),
        dict(s_label="S-2", ITS2_pcr_product="NA", species_id="#N/A"),
        dict(s_label="S-3", ITS2_pcr_product="1", species_id="Oscheius sp."),
        dict(s_label="S-9", ITS2_pcr_product="1", species_id="C. briggsae"),
        dict(s_label="control", ITS2_pcr_product="0", species_id=""),
    ]
    alts = [
        dict(c_label="C-1", collection_latitude=19.501, collection_longitude=-155.5, geonames_altitude=120.0),
        *[dict(c_label="C-3", collection_latitude=21.05, collection_longitude=-156.7, geonames_altitude=120.0)]
        * c3_altitude_rows,
        dict(c_label="C-4", collection_latitude=21.31, collection_longitude=-157.72, geonames_altitude=120.0),
        dict(c_label="C-5"),
        dict(c_label="C-6", collection_latitude=19.7, collection_longitude=-155.1, geonames_altitude=120.0),
    ]
    return FrameInputs(
        spark,
        field_sampling=table(spark, "field_sampling", field),
        isolations=table(spark, "isolations", iso),
        s_plates=table(spark, "s_plates", plates),
        photo_exif=table(spark, "photo_exif", exif),
        genotype_sheet=table(spark, "genotype_sheet", sheet),
        collection_altitudes=table(spark, "collection_altitudes", alts),
    )


EXPECTED = {
    # (collection, plate): worms, substrate, ambient, run flag, method, altitude, altitude method, island, class
    ("C-1", "S-1"): ("Yes", 35.0, 20.0, None, "photo", 120.0, "geonames", "Big Island", "C. elegans"),
    ("C-1", "S-2"): ("Yes", 35.0, 20.0, None, "photo", 120.0, "geonames", "Big Island", "PCR -"),
    ("C-3", "S-3"): ("Yes", 2.2222, 25.0, True, "fulcrum", 200.0, "fulcrum", "Maui", "Other PCR +"),
    ("C-3", None): ("Yes", 2.2222, 25.0, True, "fulcrum", 200.0, "fulcrum", "Maui", "Not genotyped"),
    ("C-4", None): ("Tracks", 20.0, 50.0, False, "fulcrum", 120.0, "geonames", "Oahu", "Tracks only"),
    ("C-5", None): ("?", None, 15.0, False, "fulcrum", 5.0, "fulcrum", "?", "No Nematode"),
    ("C-6", None): ("No", 20.0, 15.0, None, "fulcrum", 50.0, "fulcrum", "Big Island", "No Nematode"),
    (None, "S-9"): (None, None, None, None, None, None, None, None, None),
}


@pytest.fixture(scope="module")
def survey(spark):
    return SurveyWorkspace(inputs(spark), CFG).survey().cache()


def test_survey_rows(survey):
    classified = overview.with_outcome_class(survey, CFG).collect()
    got = {}
    for r in classified:
        sub = None if r.substrate_temperature is None else round(r.substrate_temperature, 4)
        got[(r.collection_id, r.isolation_id)] = (
            r.worms_on_sample, sub, r.ambient_temperature, r.flag_ambient_temperature_run,
            r.collection_lat_long_method, r.altitude, r.altitude_method, r.collection_island, r.collection_type,
        )
    assert len(classified) == len(EXPECTED)
    assert got == EXPECTED


def test_survey_details(survey):
    rows = {(r.collection_id, r.isolation_id): r for r in survey.collect()}
    assert len(survey.columns) == 49
    assert {r.project_id for r in rows.values()} == {"TEST-PROJECT"}
    assert rows[("C-1", "S-1")].collection_lat_long_method_diff == pytest.approx(111.3195, abs=1e-3)
    assert rows[("C-1", "S-1")].sample_photo == "p1"
    assert [k for k, r in rows.items() if r.collection_location] == [("C-4", None)]
    assert rows[("C-4", None)].collection_location == "Kuliouou Ridge Trail"
    assert rows[(None, "S-9")].species_id == "C. briggsae"


def test_counts(survey):
    ids = {r.id_column: (r.distinct_with_null, r.distinct_non_null) for r in reports.distinct_id_counts(survey).collect()}
    assert ids == {"collection_id": (6, 5), "isolation_id": (5, 4)}
    assert reports.duplicated_collection_count(survey).first().n == 2
    assert reports.mean_plates_per_collection(survey).first().mean == 1.5
    counts = {r.collection_type: r.n for r in overview.genotype_counts(survey, CFG).collect()}
    assert counts == {"C. elegans": 1, "Other PCR +": 1, "PCR -": 1, "Not genotyped": 1}
    unpaired = reports.unpaired_plates(survey).first()
    assert (unpaired.n, unpaired.ids, unpaired.text) == (1, "S-9", "(1 plates) S-9")


def test_fan_out(spark):
    survey = SurveyWorkspace(inputs(spark, c3_altitude_rows=2), CFG).survey()
    assert survey.count() == 10
    assert reports.mean_plates_per_collection(survey).first().mean == 2.0
    dup = reports.duplicated_plate_list(survey).first()
    assert (dup.n, dup.ids) == (1, "S-3")


def test_empty_inputs(spark):
    survey = SurveyWorkspace(FrameInputs(spark), CFG).survey()
    assert survey.count() == 0
    assert reports.null_collection_id_count(survey).first().n == 0
    outcomes = {r.worms_on_sample: (r.collections, r.share) for r in reports.outcome_counts(survey).collect()}
    assert outcomes == {"Yes": (0, None), "Tracks": (0, None), "No": (0, None), "?": (0, None)}
    report = {r.metric: r.value for r in reports.collection_report(survey).collect()}
    assert len(report) == 19 and report["total_distinct"] == "0" and report["pct_nematodes"] is None
    unpaired = reports.unpaired_plates(survey).first()
    assert (unpaired.n, unpaired.ids, unpaired.text) == (0, "", "(0 plates) ")


def test_isolation_report_of_an_empty_survey(spark):
    from transect.plans.overview import genotype_counts
    from transect.plans.reports import isolation_report
    from transect.schemas import SURVEY_TABLE

    survey = spark.createDataFrame([], SURVEY_TABLE)
    rows = {r[0]: r[1] for r in isolation_report(survey, genotype_counts(survey)).collect()}
    assert rows["mean_per_collection"] == "" and rows["total_distinct_non_null"] == "0"


def test_audits_report_the_number_of_repeated_keys(spark, caplog):
    from tests.conftest import data_dir
    from transect import jobs

    folder = data_dir("sf0.001")
    expected = {r.audit: r.repeated_keys for r in jobs.audit_summary(spark, folder).collect()}
    with caplog.at_level("WARNING", logger="transect"):
        jobs.audit_plate_labels(spark, folder)
    assert f"plate_labels: {expected['plate_labels']} repeated keys" in caplog.text
