"""Reference SQL (DuckDB) for the linking jobs and the survey table."""

from __future__ import annotations

from transect.config import DEFAULT_CONFIG
from transect.plans.cleaning_sql import (
    CLEAN_COLLECTIONS_CTE,
    CLEAN_EXIF_CTE,
    CLEAN_GENOTYPING_CTE,
    CLEAN_ISOLATIONS_CTE,
    ISOLATORS,
    SHEET_CELLS_CTE,
    sql_box_case,
)

POSITIONS_CTE = f"""{CLEAN_COLLECTIONS_CTE},
{CLEAN_ISOLATIONS_CTE},
{CLEAN_EXIF_CTE},
linked AS (
  SELECT c.* EXCLUDE (export_row), c.export_row AS c_row, i.* EXCLUDE (c_label_id, export_row), i.export_row AS i_row
  FROM (SELECT * FROM clean_collections WHERE c_label IS NOT NULL) c
  LEFT JOIN clean_isolations i ON i.c_label_id = c.fulcrum_id
),
located AS (
  SELECT l.*, e.latitude AS photo_lat, e.longitude AS photo_lon
  FROM linked l LEFT JOIN clean_exif e ON l.sample_photo = e.sample_photo
),
resolved AS (
  SELECT *,
    coalesce(photo_lat, latitude) AS res_lat,
    coalesce(photo_lon, longitude) AS res_lon
  FROM located
),
with_gap AS (
  SELECT *,
    pow(sin(radians(latitude - res_lat) / 2), 2)
      + cos(radians(res_lat)) * cos(radians(latitude)) * pow(sin(radians(longitude - res_lon) / 2), 2) AS hav_a
  FROM resolved
),
positioned AS (
  SELECT * EXCLUDE (latitude, longitude, gps_altitude, worms_on_sample, photo_lat, photo_lon, res_lat, res_lon, hav_a),
    coalesce(worms_on_sample, '?') AS worms_on_sample,
    latitude AS collection_fulcrum_latitude, longitude AS collection_fulcrum_longitude,
    gps_altitude AS fulcrum_altitude,
    CASE WHEN photo_lat IS NOT NULL THEN 'photo' ELSE 'fulcrum' END AS collection_lat_long_method,
    res_lat AS collection_latitude,
    res_lon AS collection_longitude,
    CASE WHEN photo_lat IS NOT NULL THEN 12756274.0::DOUBLE
      * atan2(sqrt(CASE WHEN hav_a > 1.0 THEN 1.0 ELSE hav_a END), sqrt(1.0 - CASE WHEN hav_a > 1.0 THEN 1.0 ELSE hav_a END))
    END AS collection_lat_long_method_diff
  FROM with_gap
)"""

POSITION_COLUMNS = (
    "fulcrum_id, c_label, isolation_id, collection_by, isolation_by, worms_on_sample, "
    "collection_latitude, collection_longitude, collection_fulcrum_latitude, "
    "collection_fulcrum_longitude, collection_lat_long_method, collection_lat_long_method_diff, "
    "fulcrum_altitude"
)

RESOLVE_COLLECTION_POSITIONS_SQL = f"WITH {POSITIONS_CTE} SELECT {POSITION_COLUMNS} FROM positioned"

PLATES_CTE = f"""{POSITIONS_CTE},
plates AS (
  SELECT fulcrum_parent_id, s_label, export_row AS p_row FROM s_plates WHERE created_by IN ({ISOLATORS})
),
plate_rows AS (
  SELECT p.* EXCLUDE (s_label, fulcrum_parent_id),
    CASE WHEN p.s_label = '{DEFAULT_CONFIG.no_plate_label}' THEN NULL ELSE p.s_label END AS s_label, pos.*
  FROM plates p FULL OUTER JOIN positioned pos ON p.fulcrum_parent_id = pos.isolation_id
),
linked_plates AS (
  SELECT * FROM plate_rows
  QUALIFY s_label IS NULL
     OR row_number() OVER (PARTITION BY s_label ORDER BY p_row NULLS LAST, i_row NULLS LAST, c_row NULLS LAST) = 1
)"""

LINK_PLATES_SQL = f"WITH {PLATES_CTE} SELECT {POSITION_COLUMNS}, s_label FROM linked_plates"


def altitudes_cte(lookup: str = "collection_altitudes") -> str:
    """Plate rows joined to an altitude lookup table (a view or CTE named ``lookup``)."""
    return f"""{PLATES_CTE},
altitude_rows AS (
  SELECT lp.*, a.geonames_altitude,
    a.geonames_altitude - lp.fulcrum_altitude AS altitude_method_diff,
    CASE WHEN lp.collection_lat_long_method = 'photo' OR lp.fulcrum_altitude IS NULL THEN 'geonames' ELSE 'fulcrum' END
      AS altitude_method,
    CASE WHEN lp.collection_lat_long_method = 'photo' OR lp.fulcrum_altitude IS NULL THEN a.geonames_altitude
         ELSE lp.fulcrum_altitude END AS altitude
  FROM linked_plates lp JOIN {lookup} a
    ON lp.c_label = a.c_label
   AND lp.collection_latitude IS NOT DISTINCT FROM a.collection_latitude
   AND lp.collection_longitude IS NOT DISTINCT FROM a.collection_longitude
)"""


ALTITUDES_CTE = altitudes_cte()

RESOLVE_ALTITUDES_SQL = f"""WITH {ALTITUDES_CTE}
SELECT c_label, isolation_id, s_label, collection_lat_long_method, collection_latitude,
  collection_longitude, fulcrum_altitude, geonames_altitude, altitude, altitude_method, altitude_method_diff
FROM altitude_rows"""

SURVEY_COLUMNS_SQL = """project_id, collection_id, isolation_id, species_id, collection_by,
  collection_datetime_UTC, collection_date_UTC, collection_local_time, collection_island,
  collection_location, collection_latitude, collection_longitude, collection_fulcrum_latitude,
  collection_fulcrum_longitude, collection_lat_long_method, collection_lat_long_method_diff,
  ambient_temperature, flag_ambient_temperature_run, ambient_humidity, substrate_temperature,
  substrate_moisture, fulcrum_altitude, geonames_altitude, altitude, altitude_method,
  altitude_method_diff, landscape, sky_view, substrate, substrate_other, substrate_notes,
  sample_photo, sample_photo_caption, gridsect, gridsect_index, grid_sect_direction,
  gridsect_radius, isolation_by, isolation_datetime_UTC, isolation_date_UTC,
  isolation_local_time, isolation_latitude, isolation_longitude, worms_on_sample,
  approximate_number_of_worms, lysis_date, pcr_date, ITS2_pcr_product, notes"""


def survey_cte(lookup: str = "collection_altitudes") -> str:
    """The ``survey`` CTE chain, with altitudes from the lookup named ``lookup``."""
    return f"""{altitudes_cte(lookup)},
{CLEAN_GENOTYPING_CTE},
tagged AS (
  SELECT * EXCLUDE (isolation_id),
    {sql_box_case('collection_longitude', 'collection_latitude', DEFAULT_CONFIG.island_boxes, DEFAULT_CONFIG.island_default)}
      AS collection_island,
    {sql_box_case('collection_longitude', 'collection_latitude', DEFAULT_CONFIG.location_boxes, None)}
      AS collection_location
  FROM altitude_rows
),
survey_joined AS (
  SELECT * FROM tagged t FULL OUTER JOIN clean_genotyping g USING (s_label)
),
survey AS (
  SELECT '{DEFAULT_CONFIG.project_id}' AS project_id, c_label AS collection_id, s_label AS isolation_id,
    * EXCLUDE (c_label, s_label)
  FROM survey_joined
)"""


SURVEY_CTE = survey_cte()

BUILD_SURVEY_TABLE_SQL = f"WITH {SURVEY_CTE} SELECT {SURVEY_COLUMNS_SQL} FROM survey"

ORPHAN_ISOLATIONS_SQL = f"""WITH {CLEAN_COLLECTIONS_CTE}, {CLEAN_ISOLATIONS_CTE}
SELECT export_row, isolation_id, c_label_id, isolation_by, worms_on_sample
FROM clean_isolations i
WHERE c_label_id IS NULL
   OR c_label_id NOT IN (SELECT fulcrum_id FROM clean_collections WHERE c_label IS NOT NULL AND fulcrum_id IS NOT NULL)"""

PLATES_WITHOUT_ISOLATION_SQL = f"""WITH {CLEAN_ISOLATIONS_CTE}
SELECT export_row, fulcrum_id, fulcrum_parent_id, s_label, created_by
FROM s_plates
WHERE created_by IN ({ISOLATORS})
  AND (fulcrum_parent_id IS NULL
       OR fulcrum_parent_id NOT IN (SELECT isolation_id FROM clean_isolations WHERE isolation_id IS NOT NULL))"""

STALE_ALTITUDE_LOOKUP_SQL = f"""WITH {PLATES_CTE}
SELECT c_label, isolation_id, s_label, collection_latitude, collection_longitude
FROM linked_plates lp
WHERE c_label IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM collection_altitudes a
  WHERE a.c_label = lp.c_label
    AND a.collection_latitude IS NOT DISTINCT FROM lp.collection_latitude
    AND a.collection_longitude IS NOT DISTINCT FROM lp.collection_longitude)"""

UNMATCHED_GENOTYPES_SQL = f"""WITH {ALTITUDES_CTE}, {CLEAN_GENOTYPING_CTE}
SELECT * FROM clean_genotyping g
WHERE NOT EXISTS (SELECT 1 FROM altitude_rows a WHERE a.s_label = g.s_label)"""

BUILD_ALTITUDE_LOOKUP_SQL = f"""WITH {POSITIONS_CTE},
points AS (SELECT DISTINCT c_label, collection_latitude, collection_longitude FROM positioned)
SELECT p.c_label, p.collection_latitude, p.collection_longitude,
  CASE WHEN p.collection_latitude IS NULL OR p.collection_longitude IS NULL THEN NULL
       ELSE coalesce(t.elevation, {DEFAULT_CONFIG.terrain_sea_value!r}) END AS geonames_altitude
FROM points p LEFT JOIN terrain_cells t
  ON t.lat_cell = CAST(floor(p.collection_latitude * {DEFAULT_CONFIG.terrain_cells_per_degree}.0) AS BIGINT)
 AND t.lon_cell = CAST(floor(p.collection_longitude * {DEFAULT_CONFIG.terrain_cells_per_degree}.0) AS BIGINT)"""

ALTITUDE_REFRESH_CHANGES_SQL = f"""WITH fresh_lookup AS ({BUILD_ALTITUDE_LOOKUP_SQL}),
old_survey AS (WITH {SURVEY_CTE} SELECT {SURVEY_COLUMNS_SQL} FROM survey),
new_survey AS (WITH {survey_cte('fresh_lookup')} SELECT {SURVEY_COLUMNS_SQL} FROM survey),
weighted AS (SELECT 1 AS w, * FROM new_survey UNION ALL SELECT -1 AS w, * FROM old_survey)
SELECT CASE WHEN sum(w) > 0 THEN 'added' ELSE 'removed' END AS change, CAST(abs(sum(w)) AS BIGINT) AS copies,
  {SURVEY_COLUMNS_SQL}
FROM weighted
GROUP BY {SURVEY_COLUMNS_SQL}
HAVING sum(w) <> 0"""

SURVEY_ON_NEW_ALTITUDES_SQL = f"""WITH fresh_lookup AS ({BUILD_ALTITUDE_LOOKUP_SQL})
SELECT * FROM (WITH {survey_cte('fresh_lookup')} SELECT {SURVEY_COLUMNS_SQL} FROM survey)"""

SURVEY_CHANGES_SQL = f"""WITH new_survey AS ({BUILD_SURVEY_TABLE_SQL}),
old_survey AS (
  WITH field_sampling AS (SELECT * FROM previous_field_sampling), isolations AS (SELECT * FROM previous_isolations),
    s_plates AS (SELECT * FROM previous_s_plates), genotype_sheet AS (SELECT * FROM previous_genotype_sheet),
    {SURVEY_CTE}
  SELECT {SURVEY_COLUMNS_SQL} FROM survey),
weighted AS (SELECT 1 AS w, * FROM new_survey UNION ALL SELECT -1 AS w, * FROM old_survey)
SELECT CASE WHEN sum(w) > 0 THEN 'added' ELSE 'removed' END AS change, CAST(abs(sum(w)) AS BIGINT) AS copies,
  {SURVEY_COLUMNS_SQL}
FROM weighted
GROUP BY {SURVEY_COLUMNS_SQL}
HAVING sum(w) <> 0"""

AUDIT_SHEET_COLLECTIONS_SQL = f"""WITH {PLATES_CTE}, {SHEET_CELLS_CTE}
SELECT s.s_label, s.c_label AS sheet_c_label, p.c_label, p.isolation_by
FROM sheet_cells s JOIN linked_plates p ON s.s_label = p.s_label
WHERE upper(s.c_label) <> upper(p.c_label)"""
