"""Declared schemas of the survey inputs and of the published survey table.

Inputs are read with these schemas (matched by column name) instead of inferring types, so a
column that changes type in an export fails loudly instead of silently becoming text.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(spec: str) -> StructType:
    types = {
        "string": StringType(),
        "double": DoubleType(),
        "bigint": LongType(),
        "timestamp": TimestampType(),
        "date": DateType(),
        "boolean": BooleanType(),
    }
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(StructField(name, types[kind], True))
    return StructType(fields)


def column_names(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields]


# Collection records exported by the field app; times are text as exported.
FIELD_SAMPLING = _schema(
    "fulcrum_id string, created_at string, updated_at string, created_by string, updated_by string,"
    " system_created_at string, system_updated_at string, version string, status string,"
    " project string, assigned_to string, latitude double, longitude double, geometry string,"
    " gps_altitude double, gps_horizontal_accuracy double, gps_vertical_accuracy double,"
    " gps_speed double, gps_course double, c_label string, sample_photo string,"
    " sample_photo_caption string, sample_photo_url string, substrate string, substrate_other string,"
    " substrate_notes string, landscape string, sky_view string, ambient_temperature_c double,"
    " ambient_humidity double, substrate_temperature double, substrate_moisture double,"
    " gridsect string, gridsect_index string, grid_sect_direction string, gridsect_radius string,"
    " date string, time string, change_type string, changeset_id string, export_row bigint"
)

# Lab inspections of collections; c_label holds the collection's record id.
ISOLATIONS = _schema(
    "fulcrum_id string, c_label string, system_created_at timestamp, system_updated_at timestamp,"
    " created_by string, status string, project string, worms_on_sample string,"
    " approximate_number_of_worms string, date date, time string, latitude double,"
    " longitude double, export_row bigint"
)

# Plates taken from isolations.
S_PLATES = _schema(
    "fulcrum_id string, fulcrum_parent_id string, s_label string, created_by string,"
    " system_created_at timestamp, export_row bigint"
)

# Hand-kept genotyping sheet; every cell is text as typed.
GENOTYPE_SHEET = _schema(
    "s_label string, c_label string, pcr_date string, lysis_date string,"
    " ITS2_pcr_product string, notes string, species_id string"
)

# One row per scanned photo file.
PHOTO_EXIF = _schema(
    "SourceFile string, GPSAltitude string, GPSLatitude double, GPSLongitude double,"
    " ExposureTime string, Artist string, Aperture double, BrightnessValue double, FOV string,"
    " scan_row bigint"
)

# Saved terrain-height lookup, one row per linked isolation of a collection.
COLLECTION_ALTITUDES = _schema(
    "c_label string, collection_latitude double, collection_longitude double,"
    " geonames_altitude double"
)

# Sequence similarity hits, in file order.
BLAST_HITS = _schema(
    "s_plate string, hit_row bigint, sseqid string, pident double, length bigint, mismatch bigint,"
    " gapopen bigint, evalue double, bitscore double, stitle string"
)

# Terrain grid of fixed-size cells.
TERRAIN_CELLS = _schema("cell_id bigint, lat_cell bigint, lon_cell bigint, elevation double")

INPUT_SCHEMAS = {
    "field_sampling": FIELD_SAMPLING,
    "isolations": ISOLATIONS,
    "s_plates": S_PLATES,
    "genotype_sheet": GENOTYPE_SHEET,
    "photo_exif": PHOTO_EXIF,
    "collection_altitudes": COLLECTION_ALTITUDES,
    "blast_hits": BLAST_HITS,
    "terrain_cells": TERRAIN_CELLS,
}

# The published survey table: one row per plate, plate-less isolation, isolation-less
# collection or unmatched genotyping row.
SURVEY_TABLE = _schema(
    "project_id string, collection_id string, isolation_id string, species_id string,"
    " collection_by string, collection_datetime_UTC timestamp, collection_date_UTC date,"
    " collection_local_time string, collection_island string, collection_location string,"
    " collection_latitude double, collection_longitude double,"
    " collection_fulcrum_latitude double, collection_fulcrum_longitude double,"
    " collection_lat_long_method string, collection_lat_long_method_diff double,"
    " ambient_temperature double, flag_ambient_temperature_run boolean, ambient_humidity double,"
    " substrate_temperature double, substrate_moisture double,"
    " fulcrum_altitude double, geonames_altitude double, altitude double,"
    " altitude_method string, altitude_method_diff double,"
    " landscape string, sky_view string, substrate string, substrate_other string,"
    " substrate_notes string, sample_photo string, sample_photo_caption string,"
    " gridsect string, gridsect_index string, grid_sect_direction string, gridsect_radius string,"
    " isolation_by string, isolation_datetime_UTC timestamp, isolation_date_UTC date,"
    " isolation_local_time string, isolation_latitude double, isolation_longitude double,"
    " worms_on_sample string, approximate_number_of_worms string,"
    " lysis_date string, pcr_date string, ITS2_pcr_product double, notes string"
)

SURVEY_COLUMNS = column_names(SURVEY_TABLE)
