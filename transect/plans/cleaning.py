"""Cleaning jobs: one per raw input, plus the per-record checks they rely on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from transect.config import DEFAULT_CONFIG, SurveyConfig
from transect.functions import (
    blank_to_null,
    extra_photo_count,
    first_photo,
    nan_to_null,
    normalize_label,
    number_with_unit,
    parse_utc_timestamp,
    plain_number,
    photo_id_from_path,
    repair_fahrenheit,
    trim_space,
    utc_date,
)
from transect.operators import fill_forward, first_row_per_key, order_key, previous_in_order, running_count
from transect.sources.snapshots import written

READINGS = ("ambient_temperature_c", "ambient_humidity", "substrate_temperature", "substrate_moisture")

CLEAN_COLLECTION_COLUMNS = [
    "fulcrum_id", "c_label", "collection_by", "collection_datetime_UTC", "collection_date_UTC",
    "collection_local_time", "project", "latitude", "longitude", "gps_altitude", "sample_photo",
    "sample_photo_caption", "substrate_temperature", "ambient_temperature", "ambient_humidity",
    "substrate_moisture", "flag_ambient_temperature_run", "landscape", "sky_view", "substrate",
    "substrate_other", "substrate_notes", "gridsect", "gridsect_index", "grid_sect_direction",
    "gridsect_radius", "export_row",
]


def repair_readings(raw: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Readings with NaN as null, Fahrenheit repaired, and collection times parsed to UTC.

    Adds ``ambient_temperature`` (from ``ambient_temperature_c``), ``collection_datetime_UTC``
    and ``collection_date_UTC``; keeps every row and the raw columns.
    """
    df = raw
    for c in READINGS:
        df = df.withColumn(c, nan_to_null(F.col(c)))
    ts = parse_utc_timestamp(F.col("created_at"))
    return (
        df.withColumn("substrate_temperature",
                      repair_fahrenheit(F.col("substrate_temperature"), cfg.substrate_fahrenheit_above))
        .withColumn("ambient_temperature",
                    repair_fahrenheit(F.col("ambient_temperature_c"), cfg.ambient_fahrenheit_above))
        .withColumn("collection_datetime_UTC", ts)
        .withColumn("collection_date_UTC", utc_date(ts))
    )


def flag_temperature_runs(readings: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add ``flag_ambient_temperature_run``: humidity and ambient temperature both repeat the
    previous record's, with ``gridsect = 'no'`` (SQL three-valued AND).

    "Previous" is over all records of the export, ordered by collection time (nulls last), then
    export row: a stuck sensor shows up across collectors, so this runs before any staff filter.
    """
    prev = previous_in_order(
        readings,
        ["ambient_humidity", "ambient_temperature"],
        ts="collection_datetime_UTC",
        tie="export_row",
        rows_per_bucket=cfg.order_block_rows,
    )
    flag = (
        (F.col("ambient_humidity") == F.col("prev_ambient_humidity"))
        & (F.col("ambient_temperature") == F.col("prev_ambient_temperature"))
        & (F.col("gridsect") == F.lit("no"))
    )
    return prev.withColumn("flag_ambient_temperature_run", flag).drop(
        "prev_ambient_humidity", "prev_ambient_temperature"
    )


def clean_collections(
    raw: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG, checks: Observation | None = None
) -> DataFrame:
    """Normalise collection records, flag stuck sensors, then keep the survey's collectors.

    Labels are upper-cased, only the first photo id is kept, times are parsed to UTC and
    Fahrenheit readings are repaired. Repeated records stay.

    ``checks`` counts what that loses over the records of all collectors, while the result is
    written: ``unparsed_created_at``, ``records_with_extra_photos`` and ``extra_photo_ids``. They are
    counted after the last shuffle, where a repeated task does not count twice.
    """
    needed = [
        "fulcrum_id", "c_label", "created_by", "created_at", "time", "project", "latitude",
        "longitude", "gps_altitude", "sample_photo", "sample_photo_caption", *READINGS,
        "landscape", "sky_view", "substrate", "substrate_other", "substrate_notes", "gridsect",
        "gridsect_index", "grid_sect_direction", "gridsect_radius", "export_row",
    ]
    # The run flag needs every record, but only the survey's records keep their other columns:
    # blank those columns on the rest so the one shuffle of the flag window carries narrow rows.
    kept = F.col("created_by").isin(list(cfg.collectors))
    flag_inputs = {"export_row", "created_at", "gridsect", "ambient_temperature_c", "ambient_humidity"}
    slim = raw.select(
        *[F.col(c) if c in flag_inputs else F.when(kept, F.col(c)).alias(c) for c in needed],
        kept.alias("_kept"), *([] if checks is None else [extra_photo_count(F.col("sample_photo")).alias("_extra")]),
    )
    flagged = flag_temperature_runs(repair_readings(slim, cfg), cfg)
    if checks is not None:
        unparsed = F.col("created_at").isNotNull() & F.col("collection_datetime_UTC").isNull()
        flagged = flagged.observe(
            checks, F.count_if(unparsed).alias("unparsed_created_at"),
            F.count_if(F.col("_extra") > 0).alias("records_with_extra_photos"), F.sum("_extra").alias("extra_photo_ids"))
    return (
        flagged.where(F.col("_kept"))
        .withColumn("c_label", normalize_label(F.col("c_label")))
        .withColumn("sample_photo", first_photo(F.col("sample_photo")))
        .withColumnsRenamed({"created_by": "collection_by", "time": "collection_local_time"})
        .select(*CLEAN_COLLECTION_COLUMNS)
    )


def repair_temperatures(raw: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per record: repaired substrate and ambient temperatures and whether each was converted."""
    sub = nan_to_null(F.col("substrate_temperature"))
    amb = nan_to_null(F.col("ambient_temperature_c"))
    return raw.select(
        "export_row",
        repair_fahrenheit(sub, cfg.substrate_fahrenheit_above).alias("substrate_temperature"),
        repair_fahrenheit(amb, cfg.ambient_fahrenheit_above).alias("ambient_temperature"),
        (sub > F.lit(cfg.substrate_fahrenheit_above)).alias("substrate_repaired"),
        (amb > F.lit(cfg.ambient_fahrenheit_above)).alias("ambient_repaired"),
    )


def flag_repeated_readings(raw: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """The stuck-sensor flag of every record, all collectors, with the values it compares."""
    cols = ["export_row", "created_at", "gridsect", *READINGS]
    flagged = flag_temperature_runs(repair_readings(raw.select(*cols), cfg), cfg)
    return flagged.select(
        "export_row", "collection_datetime_UTC", "ambient_humidity", "ambient_temperature",
        "gridsect", "flag_ambient_temperature_run",
    )


def collector_daily_runs(raw: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per collector (e-mail trimmed and lower-cased) and UTC day: records, and records whose
    humidity and repaired temperature repeat the previous record's (the stuck-sensor flag,
    computed over everyone's records as in the survey), to find devices with stuck sensors.
    """
    cols = ["export_row", "created_at", "created_by", "gridsect", *READINGS]
    flagged = flag_temperature_runs(repair_readings(raw.select(*cols), cfg), cfg)
    collector = F.lower(trim_space(F.col("created_by")))
    per_day = flagged.groupBy(collector.alias("collector"), F.col("collection_date_UTC")).agg(
        F.count(F.lit(1)).cast("long").alias("records"),
        F.count_if(F.col("flag_ambient_temperature_run")).cast("long").alias("repeated_readings"),
    )
    return per_day.withColumn("share_repeated", F.col("repeated_readings") / F.col("records"))


def unparsed_collection_times(raw: DataFrame) -> DataFrame:
    """Records whose creation time is present but not a UTC time the parser accepts."""
    return raw.where(
        F.col("created_at").isNotNull() & parse_utc_timestamp(F.col("created_at")).isNull()
    ).select("export_row", "fulcrum_id", "created_by", "created_at")


def dropped_extra_photos(raw: DataFrame) -> DataFrame:
    """One row: records with more than one photo id, and how many ids keeping one drops."""
    extra = extra_photo_count(F.col("sample_photo"))
    return raw.agg(
        F.count_if(extra > 0).cast("long").alias("records_with_extra_photos"),
        F.coalesce(F.sum(extra), F.lit(0)).cast("long").alias("extra_photo_ids"),
    )


CLEAN_ISOLATION_RENAMES = {
    "c_label": "c_label_id",
    "fulcrum_id": "isolation_id",
    "system_created_at": "isolation_datetime_UTC",
    "created_by": "isolation_by",
    "date": "isolation_date_UTC",
    "time": "isolation_local_time",
    "latitude": "isolation_latitude",
    "longitude": "isolation_longitude",
}

CLEAN_ISOLATION_COLUMNS = [
    "c_label_id", "isolation_id", "isolation_datetime_UTC", "isolation_by", "worms_on_sample",
    "approximate_number_of_worms", "isolation_date_UTC", "isolation_local_time",
    "isolation_latitude", "isolation_longitude", "export_row",
]


def clean_isolations(raw: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Isolation records of the survey's isolating staff, projected and renamed.

    ``c_label_id`` holds the record id of the inspected collection, not its label.
    """
    return (
        raw.where(F.col("created_by").isin(list(cfg.isolators)))
        .withColumnsRenamed(CLEAN_ISOLATION_RENAMES)
        .select(*CLEAN_ISOLATION_COLUMNS)
    )


def clean_exif(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per photo id (its first scanned file) with numeric position, altitude and tags.

    ``columns`` narrows the output (``sample_photo`` and ``scan_row`` always stay), so a caller
    that needs only the position does not carry the camera tags through the shuffle.
    """
    photos = raw.select(
        photo_id_from_path(F.col("SourceFile")).alias("sample_photo"),
        number_with_unit(F.col("GPSAltitude"), "m").alias("altitude"),
        F.col("GPSLatitude").alias("latitude"),
        F.col("GPSLongitude").alias("longitude"),
        "ExposureTime",
        "Aperture",
        "BrightnessValue",
        number_with_unit(F.col("FOV"), "deg").alias("FOV"),
        "scan_row",
    )
    if columns is not None:
        photos = photos.select("sample_photo", *[c for c in columns if c not in ("sample_photo", "scan_row")], "scan_row")
    return first_row_per_key(photos, ["sample_photo"], ["scan_row"])


SHEET_COLUMNS = ["s_label", "c_label", "pcr_date", "lysis_date", "ITS2_pcr_product", "notes", "species_id"]


def read_genotype_cells(raw: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sheet cells trimmed, null tokens as null, and the PCR result as a number (null if not)."""
    cells = [blank_to_null(F.col(c), cfg.sheet_null_tokens).alias(c) for c in SHEET_COLUMNS]
    df = raw.select(*cells)
    return df.withColumn("ITS2_pcr_product", plain_number(F.col("ITS2_pcr_product")))


def clean_genotyping(raw: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sheet rows with a valid plate label; a missing PCR result counts as 0. No deduplication."""
    cells = read_genotype_cells(raw, cfg)
    return cells.where(
        F.col("s_label").isNotNull() & F.col("s_label").contains(cfg.plate_label_marker)
    ).select(
        "s_label", "pcr_date", "lysis_date",
        F.coalesce(F.col("ITS2_pcr_product"), F.lit(0.0)).alias("ITS2_pcr_product"),
        "notes", "species_id",
    )


def stuck_sensor_episodes(raw: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each unbroken stretch of repeated readings, with the record whose readings it repeats.

    Every record that does not repeat the one before may begin a stretch, so the number of such
    records so far is the same within a stretch and differs between stretches. Stretches are then
    summed up per number, wherever their records are stored.
    """
    cols = ["export_row", "created_at", "created_by", "gridsect", *READINGS]
    flagged = written(flag_temperature_runs(repair_readings(raw.select(*cols), cfg), cfg).select(
        "export_row", "collection_datetime_UTC", "ambient_humidity", "ambient_temperature",
        F.lower(trim_space(F.col("created_by"))).alias("collector"),
        F.coalesce("flag_ambient_temperature_run", F.lit(False)).alias("repeats")), "flagged_readings")
    stretches = running_count(flagged, ~F.col("repeats"), "collection_datetime_UTC", "export_row", cfg.order_block_rows, "stretch")
    place = F.struct(order_key(["collection_datetime_UTC"]).alias("at"), F.col("export_row"), F.col("collection_datetime_UTC"))
    found = stretches.groupBy("stretch").agg(
        F.min(place).alias("first"), F.max(place).alias("last"), F.count("*").alias("readings"),
        F.count_distinct("collector").alias("collectors"), F.max("ambient_humidity").alias("ambient_humidity"),
        F.max("ambient_temperature").alias("ambient_temperature")).where("readings > 1")
    return found.select(
        F.col("first.export_row").alias("first_export_row"), F.col("last.export_row").alias("last_export_row"),
        F.col("first.collection_datetime_UTC").alias("started_at"), F.col("last.collection_datetime_UTC").alias("ended_at"),
        "readings", "collectors", "ambient_humidity", "ambient_temperature")


def fill_project_ids(raw: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every record with its project, or else that of the nearest record before it in time that has
    one, and which record that was. Only null is missing."""
    own = F.when(F.col("project").isNotNull(), F.struct("project", "export_row"))
    rows = raw.select("export_row", "fulcrum_id", "project", parse_utc_timestamp(F.col("created_at")).alias("at"), own.alias("given"))
    filled = fill_forward(rows, "given", "at", "export_row", cfg.order_block_rows)
    return filled.select("export_row", "fulcrum_id", "project", F.col("given.project").alias("project_id"),
                         F.when(F.col("project").isNull(), F.col("given.export_row")).alias("from_export_row"))
