"""Reference SQL (DuckDB dialect) for jobs on places, gaps in the records and labels."""

from __future__ import annotations

from transect.config import DEFAULT_CONFIG
from transect.plans.cleaning_sql import CLEAN_GENOTYPING_CTE, PARSE_CREATED_AT, READINGS_CTE, sql_list
from transect.plans.reports_sql import CLASSIFIED_CTE, PROJECT_OVERVIEW_SQL
from transect.plans.survey_sql import POSITIONS_CTE


def _metres(a: str, b: str) -> str:
    """Great-circle distance between the points of two tables."""
    return f"""2 * 6378137.0 * asin(least(1.0, sqrt(pow(sin(radians({b}.lat - {a}.lat) / 2), 2)
      + cos(radians({a}.lat)) * cos(radians({b}.lat)) * pow(sin(radians({b}.lon - {a}.lon) / 2), 2))))"""


SAMPLING_SITES_SQL = f"""WITH RECURSIVE {POSITIONS_CTE},
points AS (
  SELECT DISTINCT c_label, collection_latitude AS lat, collection_longitude AS lon FROM positioned
  WHERE NOT isnan(collection_latitude) AND NOT isnan(collection_longitude)
),
places AS (SELECT lat, lon, row_number() OVER (ORDER BY lat, lon) AS id FROM (SELECT DISTINCT lat, lon FROM points)),
links AS (SELECT a.id AS a, b.id AS b FROM places a JOIN places b ON {_metres('a', 'b')} <= {DEFAULT_CONFIG.site_distance_m}),
reached AS (SELECT id AS a, id AS b FROM places UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a),
sites AS (SELECT a AS id, min(b) AS site FROM reached GROUP BY a),
members AS (SELECT p.*, s.site FROM points p JOIN places USING (lat, lon) JOIN sites s USING (id))
SELECT m.c_label, m.lat AS collection_latitude, m.lon AS collection_longitude,
  s.lat AS site_latitude, s.lon AS site_longitude,
  (SELECT count(DISTINCT o.c_label) FROM members o WHERE o.site = m.site) AS site_collections
FROM members m JOIN places s ON s.id = m.site"""

SAMPLING_GAPS_SQL = f"""WITH {POSITIONS_CTE},
points AS (
  SELECT DISTINCT c_label, collection_latitude AS lat, collection_longitude AS lon FROM positioned
  WHERE NOT isnan(collection_latitude) AND NOT isnan(collection_longitude)
),
places AS (SELECT DISTINCT lat, lon FROM points),
cells AS (SELECT *, (lat_cell + 0.5) / 120.0::DOUBLE AS lat, (lon_cell + 0.5) / 120.0::DOUBLE AS lon FROM terrain_cells),
sampled AS (
  SELECT floor(lat * 120) AS lat_cell, floor(lon * 120) AS lon_cell, count(DISTINCT c_label) AS n FROM points GROUP BY ALL
),
nearest AS (SELECT c.lat, c.lon, min({_metres('c', 'p')}) AS metres FROM (SELECT DISTINCT lat, lon FROM cells) c, places p GROUP BY ALL)
SELECT c.cell_id, c.lat AS latitude, c.lon AS longitude, c.elevation, coalesce(s.n, 0) AS collections, n.metres AS nearest_metres
FROM cells c LEFT JOIN sampled s USING (lat_cell, lon_cell) LEFT JOIN nearest n ON n.lat = c.lat AND n.lon = c.lon"""

TRACK_SAMPLES_SQL = f"""WITH newest AS (
  SELECT *, {PARSE_CREATED_AT} AS at FROM field_sampling WHERE fulcrum_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY fulcrum_id ORDER BY export_row DESC) = 1
),
inspected AS (
  SELECT c_label AS id, count(DISTINCT fulcrum_id) AS n, min(system_created_at) AS first_at,
    max_by(struct_pack(worms := worms_on_sample), export_row).worms AS worms
  FROM isolations GROUP BY c_label
)
SELECT c.fulcrum_id, c.export_row, upper(c.c_label) AS c_label, c.created_by AS collection_by, c.at AS "collection_datetime_UTC",
  coalesce(i.n, 0) AS inspections, i.first_at AS first_inspected_at, i.worms AS worms_on_sample
FROM newest c LEFT JOIN inspected i ON i.id = c.fulcrum_id"""

SUGGEST_MISSING_POSITIONS_SQL = f"""WITH {POSITIONS_CTE},
placed AS (
  SELECT c.*, coalesce(e.latitude, c.latitude) AS lat, coalesce(e.longitude, c.longitude) AS lon
  FROM clean_collections c LEFT JOIN clean_exif e ON c.sample_photo = e.sample_photo
),
donors AS (SELECT * FROM placed WHERE NOT isnan(lat) AND NOT isnan(lon) AND collection_datetime_UTC IS NOT NULL),
missing AS (
  SELECT *, row_number() OVER () AS id FROM placed
  WHERE c_label IS NOT NULL AND (lat IS NULL OR lon IS NULL OR isnan(lat) OR isnan(lon))
),
pairs AS (
  SELECT m.id, d.lat, d.lon, d.export_row,
    abs(epoch(d.collection_datetime_UTC) - epoch(m.collection_datetime_UTC)) AS gap, d.collection_datetime_UTC AS taken
  FROM missing m JOIN donors d ON d.collection_by = m.collection_by
  WHERE m.collection_datetime_UTC IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY m.id ORDER BY gap, taken, d.export_row) = 1
)
SELECT m.export_row, m.fulcrum_id, m.c_label, m.collection_by, m.collection_datetime_UTC,
  p.lat AS suggested_latitude, p.lon AS suggested_longitude, p.export_row AS from_export_row, CAST(p.gap AS BIGINT) AS gap_seconds
FROM missing m LEFT JOIN pairs p USING (id)"""

OVERVIEW_MAP_TILES_SQL = f"""WITH overview AS ({PROJECT_OVERVIEW_SQL}),
tiles AS (
  SELECT zoom, collection_type, collection_latitude AS lat, collection_longitude AS lon,
    CAST(floor((collection_longitude + 180) / 360 * pow(2, zoom)) AS BIGINT) AS tile_x,
    CAST(floor((1 - ln(tan(radians(collection_latitude)) + 1 / cos(radians(collection_latitude))) / pi()) / 2
      * pow(2, zoom)) AS BIGINT) AS tile_y
  FROM overview, range(19) z(zoom)
  WHERE collection_latitude > -85 AND collection_latitude < 85
    AND collection_longitude >= -180 AND collection_longitude < 180
)
SELECT CAST(zoom AS INTEGER) AS zoom, tile_x, tile_y, collection_type, count(*) AS collections,
  CAST(sum(CAST(lat AS DECIMAL(18, 15))) AS DOUBLE) / count(*) AS latitude,
  CAST(sum(CAST(lon AS DECIMAL(18, 15))) AS DOUBLE) / count(*) AS longitude
FROM tiles GROUP BY ALL"""

STUCK_SENSOR_EPISODES_SQL = f"""WITH {READINGS_CTE},
numbered AS (
  SELECT *, count(*) FILTER (WHERE flag_ambient_temperature_run IS NOT TRUE)
      OVER (ORDER BY collection_datetime_UTC ASC NULLS LAST, export_row ROWS UNBOUNDED PRECEDING) AS stretch,
    row_number() OVER (ORDER BY collection_datetime_UTC ASC NULLS LAST, export_row) AS place
  FROM flagged
)
SELECT arg_min(export_row, place) AS first_export_row, arg_max(export_row, place) AS last_export_row,
  first(collection_datetime_UTC ORDER BY place) AS started_at, last(collection_datetime_UTC ORDER BY place) AS ended_at,
  count(*) AS readings, count(DISTINCT lower(regexp_replace(created_by, '^\\s+|\\s+$', '', 'g'))) AS collectors,
  max(ambient_humidity) AS ambient_humidity, max(ambient_temperature) AS ambient_temperature
FROM numbered GROUP BY stretch HAVING count(*) > 1"""

FILL_PROJECT_IDS_SQL = f"""WITH timed AS (SELECT *, {PARSE_CREATED_AT} AS taken FROM field_sampling)
SELECT export_row, fulcrum_id, project,
  last_value(project IGNORE NULLS) OVER earlier AS project_id,
  CASE WHEN project IS NULL THEN last_value(CASE WHEN project IS NOT NULL THEN export_row END IGNORE NULLS) OVER earlier
  END AS from_export_row
FROM timed WINDOW earlier AS (ORDER BY taken ASC NULLS LAST, export_row ROWS UNBOUNDED PRECEDING)"""

AUDIT_SPECIES_CALLS_SQL = rf"""WITH {CLEAN_GENOTYPING_CTE},
top AS (SELECT * FROM blast_hits QUALIFY row_number() OVER (PARTITION BY s_plate ORDER BY hit_row) = 1),
words AS (
  SELECT *, string_split_regex(regexp_replace(lower(species_id), '^\s+|\s+$', '', 'g'), '\s+') AS typed,
    string_split_regex(regexp_replace(lower(stitle), '^\s+|\s+$', '', 'g'), '\s+') AS found
  FROM clean_genotyping JOIN top ON s_label = s_plate
)
SELECT s_label, species_id, notes, sseqid, pident, bitscore, stitle FROM words
WHERE len(typed) > 1 AND len(found) > 1 AND NOT (typed[1] = 'no' AND starts_with(typed[2], 'match'))
  AND NOT ((typed[1] = found[1] OR (regexp_full_match(typed[1], '\p{{L}}\.') AND starts_with(found[1], typed[1][1])))
           AND (typed[2] = found[2] OR typed[2] = 'sp.' OR found[2] = 'sp.'))"""

MATCH_MISTYPED_PLATES_SQL = f"""WITH {CLEAN_GENOTYPING_CTE},
typed AS (SELECT s_label, count(*) AS sheet_rows FROM sheet_cells WHERE s_label IS NOT NULL GROUP BY s_label),
known AS (SELECT DISTINCT s_label FROM s_plates WHERE s_label != '{DEFAULT_CONFIG.no_plate_label}'),
pairs AS (
  SELECT t.s_label AS sheet_label, k.s_label AS plate_label, levenshtein(t.s_label, k.s_label) AS distance, sheet_rows
  FROM (SELECT * FROM typed ANTI JOIN known USING (s_label)) t, (SELECT * FROM known ANTI JOIN typed USING (s_label)) k
)
SELECT sheet_label, plate_label, CAST(distance AS INTEGER) AS distance, sheet_rows FROM pairs
WHERE distance <= 2 QUALIFY distance = min(distance) OVER (PARTITION BY sheet_label)"""

SPECIES_ACCUMULATION_SQL = f"""WITH {CLASSIFIED_CTE}, overview AS ({PROJECT_OVERVIEW_SQL}),
islands AS (SELECT collection_island, count(*) AS total FROM overview GROUP BY 1),
held AS (
  SELECT o.collection_island, c.collection_type, count(DISTINCT c.collection_id) AS m
  FROM classified c JOIN overview o USING (collection_id)
  WHERE c.collection_type NOT IN ({sql_list(DEFAULT_CONFIG.non_species_classes)}) GROUP BY ALL
),
drawn AS (SELECT collection_island, total, unnest(range(1, total + 1)) AS n FROM islands)
SELECT d.collection_island, d.n AS collections,
  coalesce(sum(1 - CASE WHEN n > total - m THEN 0
    ELSE exp(lgamma(total - m + 1) - lgamma(total - m - n + 1) - lgamma(total + 1) + lgamma(total - n + 1)) END), 0) AS expected_species
FROM drawn d LEFT JOIN held h ON d.collection_island IS NOT DISTINCT FROM h.collection_island AND m IS NOT NULL
GROUP BY ALL"""
