"""Reference SQL (DuckDB) for the cleaning jobs, written from the same rules as the Spark code.

Tables are DuckDB views named like the inputs. ``*_CTE`` constants are building blocks that
the survey and report SQL reuse; ``*_SQL`` constants are whole queries.
"""

from __future__ import annotations

from transect.config import DEFAULT_CONFIG, Box


def sql_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def sql_box_case(lon: str, lat: str, boxes: tuple[Box, ...], default: str | None) -> str:
    whens = " ".join(
        f"WHEN {lon} BETWEEN {b.min_lon!r} AND {b.max_lon!r} AND {lat} BETWEEN {b.min_lat!r} AND {b.max_lat!r} "
        f"THEN '{b.name.replace(chr(39), chr(39) * 2)}'"
        for b in reversed(boxes)
    )
    other = "NULL" if default is None else f"'{default}'"
    return f"CASE {whens} ELSE {other} END"


COLLECTORS = sql_list(DEFAULT_CONFIG.collectors)
ISOLATORS = sql_list(DEFAULT_CONFIG.isolators)

# UTC instant of export time text: 'YYYY-MM-DD hh:mm:ss' (space or T), optional ' UTC', 'Z' or
# ' +hhmm'/' -hhmm' (offset applied); anything else is null.
PARSE_CREATED_AT = r"""CASE WHEN regexp_full_match(created_at,
    '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}( UTC|Z| [+-][0-9]{4})?')
  THEN try_strptime(substr(created_at, 1, 10) || ' ' || substr(created_at, 12, 8), '%Y-%m-%d %H:%M:%S')
       - (CASE WHEN regexp_full_match(created_at, '.* [+-][0-9]{4}')
               THEN (CASE WHEN substr(created_at, -5, 1) = '-' THEN -1 ELSE 1 END)
                    * (CAST(substr(created_at, -4, 2) AS INTEGER) * 60 + CAST(substr(created_at, -2, 2) AS INTEGER))
               ELSE 0 END) * INTERVAL 1 MINUTE
END"""


def _repair(col: str, above: float) -> str:
    return f"CASE WHEN {col} > {above!r} THEN ({col} - 32.0) * (5.0::DOUBLE / 9.0::DOUBLE) ELSE {col} END"


def _nan_null(col: str) -> str:
    return f"CASE WHEN isnan({col}) THEN NULL ELSE {col} END"


READINGS_CTE = f"""readings AS (
  SELECT * EXCLUDE (ambient_temperature_c, ambient_humidity, substrate_temperature, substrate_moisture),
    {_repair(_nan_null('substrate_temperature'), DEFAULT_CONFIG.substrate_fahrenheit_above)} AS substrate_temperature,
    {_repair(_nan_null('ambient_temperature_c'), DEFAULT_CONFIG.ambient_fahrenheit_above)} AS ambient_temperature,
    {_nan_null('ambient_humidity')} AS ambient_humidity,
    {_nan_null('substrate_moisture')} AS substrate_moisture,
    {PARSE_CREATED_AT} AS collection_datetime_UTC
  FROM field_sampling
),
flagged AS (
  SELECT *,
    (ambient_humidity = lag(ambient_humidity) OVER w)
      AND (ambient_temperature = lag(ambient_temperature) OVER w)
      AND (gridsect = 'no') AS flag_ambient_temperature_run
  FROM readings
  WINDOW w AS (ORDER BY collection_datetime_UTC ASC NULLS LAST, export_row)
)"""

CLEAN_COLLECTIONS_CTE = f"""{READINGS_CTE},
clean_collections AS (
  SELECT fulcrum_id, upper(c_label) AS c_label, created_by AS collection_by, collection_datetime_UTC,
    CAST(collection_datetime_UTC AS DATE) AS collection_date_UTC, time AS collection_local_time, project,
    latitude, longitude, gps_altitude, split_part(sample_photo, ',', 1) AS sample_photo,
    sample_photo_caption, substrate_temperature, ambient_temperature, ambient_humidity,
    substrate_moisture, flag_ambient_temperature_run, landscape, sky_view, substrate,
    substrate_other, substrate_notes, gridsect, gridsect_index, grid_sect_direction,
    gridsect_radius, export_row
  FROM flagged
  WHERE created_by IN ({COLLECTORS})
)"""

CLEAN_COLLECTIONS_SQL = f"WITH {CLEAN_COLLECTIONS_CTE} SELECT * FROM clean_collections"

FLAG_REPEATED_READINGS_SQL = f"""WITH {READINGS_CTE}
SELECT export_row, collection_datetime_UTC, ambient_humidity, ambient_temperature, gridsect,
  flag_ambient_temperature_run
FROM flagged"""

COLLECTOR_DAILY_RUNS_SQL = f"""WITH {READINGS_CTE}
SELECT lower(regexp_replace(created_by, '^\\s+|\\s+$', '', 'g')) AS collector,
  CAST(collection_datetime_UTC AS DATE) AS collection_date_UTC,
  CAST(count(*) AS BIGINT) AS records,
  CAST(count(*) FILTER (WHERE flag_ambient_temperature_run) AS BIGINT) AS repeated_readings,
  count(*) FILTER (WHERE flag_ambient_temperature_run) / count(*) AS share_repeated
FROM flagged
GROUP BY ALL"""

REPAIR_TEMPERATURES_SQL = f"""SELECT export_row,
  {_repair(_nan_null('substrate_temperature'), DEFAULT_CONFIG.substrate_fahrenheit_above)} AS substrate_temperature,
  {_repair(_nan_null('ambient_temperature_c'), DEFAULT_CONFIG.ambient_fahrenheit_above)} AS ambient_temperature,
  {_nan_null('substrate_temperature')} > {DEFAULT_CONFIG.substrate_fahrenheit_above!r} AS substrate_repaired,
  {_nan_null('ambient_temperature_c')} > {DEFAULT_CONFIG.ambient_fahrenheit_above!r} AS ambient_repaired
FROM field_sampling"""

UNPARSED_COLLECTION_TIMES_SQL = f"""SELECT export_row, fulcrum_id, created_by, created_at
FROM field_sampling
WHERE created_at IS NOT NULL AND ({PARSE_CREATED_AT}) IS NULL"""

DROPPED_EXTRA_PHOTOS_SQL = """SELECT
  CAST(count(*) FILTER (WHERE len(string_split(sample_photo, ',')) > 1) AS BIGINT) AS records_with_extra_photos,
  CAST(coalesce(sum(len(string_split(sample_photo, ',')) - 1), 0) AS BIGINT) AS extra_photo_ids
FROM field_sampling"""

CLEAN_ISOLATIONS_CTE = f"""clean_isolations AS (
  SELECT c_label AS c_label_id, fulcrum_id AS isolation_id, system_created_at AS isolation_datetime_UTC,
    created_by AS isolation_by, worms_on_sample, approximate_number_of_worms,
    date AS isolation_date_UTC, time AS isolation_local_time, latitude AS isolation_latitude,
    longitude AS isolation_longitude, export_row
  FROM isolations
  WHERE created_by IN ({ISOLATORS})
)"""

CLEAN_ISOLATIONS_SQL = f"WITH {CLEAN_ISOLATIONS_CTE} SELECT * FROM clean_isolations"

_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

CLEAN_EXIF_CTE = f"""exif_rows AS (
  SELECT regexp_replace(regexp_replace(SourceFile, '^.*/', ''), '\\.jpg$', '') AS sample_photo,
    CASE WHEN regexp_full_match(GPSAltitude, '{_NUMBER} m')
         THEN TRY_CAST(regexp_extract(GPSAltitude, '^(.*) m$', 1) AS DOUBLE) END AS altitude,
    GPSLatitude AS latitude, GPSLongitude AS longitude, ExposureTime, Aperture, BrightnessValue,
    CASE WHEN regexp_full_match(FOV, '{_NUMBER} deg')
         THEN TRY_CAST(regexp_extract(FOV, '^(.*) deg$', 1) AS DOUBLE) END AS FOV,
    scan_row
  FROM photo_exif
),
clean_exif AS (
  SELECT * FROM exif_rows
  QUALIFY row_number() OVER (PARTITION BY sample_photo ORDER BY scan_row) = 1
)"""

CLEAN_EXIF_SQL = f"WITH {CLEAN_EXIF_CTE} SELECT * FROM clean_exif"


def _cell(col: str) -> str:
    trimmed = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    return f"CASE WHEN {trimmed} IN ('', 'NA', '#N/A') THEN NULL ELSE {trimmed} END"


SHEET_CELLS_CTE = f"""sheet_cells AS (
  SELECT {_cell('s_label')} AS s_label, {_cell('c_label')} AS c_label, {_cell('pcr_date')} AS pcr_date,
    {_cell('lysis_date')} AS lysis_date, TRY_CAST({_cell('ITS2_pcr_product')} AS DOUBLE) AS ITS2_pcr_product,
    {_cell('notes')} AS notes, {_cell('species_id')} AS species_id
  FROM genotype_sheet
)"""

READ_GENOTYPE_SHEET_SQL = f"WITH {SHEET_CELLS_CTE} SELECT * FROM sheet_cells"

CLEAN_GENOTYPING_CTE = f"""{SHEET_CELLS_CTE},
clean_genotyping AS (
  SELECT s_label, pcr_date, lysis_date, coalesce(ITS2_pcr_product, 0.0) AS ITS2_pcr_product, notes, species_id
  FROM sheet_cells
  WHERE s_label IS NOT NULL AND contains(s_label, 'S-')
)"""

CLEAN_GENOTYPING_SQL = f"WITH {CLEAN_GENOTYPING_CTE} SELECT * FROM clean_genotyping"

ASSIGN_ISLAND_SQL = f"""SELECT export_row, longitude, latitude,
  {sql_box_case('longitude', 'latitude', DEFAULT_CONFIG.island_boxes, DEFAULT_CONFIG.island_default)} AS collection_island
FROM field_sampling"""

ASSIGN_LOCATION_SQL = f"""SELECT export_row, longitude, latitude,
  {sql_box_case('longitude', 'latitude', DEFAULT_CONFIG.location_boxes, None)} AS collection_location
FROM field_sampling"""
