"""Reference SQL (DuckDB) for the reports, overview, breakdowns, audits and photo jobs.

Report queries start from the ``survey`` CTE of the survey SQL. "Representative row" follows
the same order as the Spark jobs (earliest isolation, smallest plate id, earliest collection,
nulls last), with ties broken by the selected columns in order, nulls first.
"""

from __future__ import annotations

from transect.config import DEFAULT_CONFIG
from transect.plans.cleaning_sql import (
    CLEAN_COLLECTIONS_CTE,
    COLLECTORS,
    ISOLATORS,
    SHEET_CELLS_CTE,
    sql_list,
)
from transect.plans.survey_sql import SURVEY_CTE


def _rep_cte(columns: list[str], name: str = "rep") -> str:
    tiebreak = "".join(f", {c} ASC NULLS FIRST" for c in columns)
    cols = ", ".join(dict.fromkeys(["collection_id", "isolation_datetime_UTC", "isolation_id", "collection_datetime_UTC", *columns]))
    return f"""{name} AS (
  SELECT {cols} FROM survey WHERE collection_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY collection_id ORDER BY isolation_datetime_UTC ASC NULLS LAST,
    isolation_id ASC NULLS LAST, collection_datetime_UTC ASC NULLS LAST{tiebreak}) = 1
)"""


_RANKS = ", ".join(f"('{c}', {i + 1})" for i, c in enumerate(DEFAULT_CONFIG.class_priority))
_OTHER = sql_list(DEFAULT_CONFIG.other_pcr_species)
_CLASS = f"""CASE WHEN worms_on_sample IS NULL THEN NULL
    WHEN worms_on_sample IN ('No', '?') THEN 'No Nematode'
    WHEN worms_on_sample = 'Tracks' THEN 'Tracks only'
    WHEN worms_on_sample = 'Yes' AND ITS2_pcr_product IS NULL THEN 'Not genotyped'
    WHEN worms_on_sample = 'Yes' AND ITS2_pcr_product = 0 THEN 'PCR -'
    WHEN species_id IS NULL OR species_id IN ({_OTHER}) THEN 'Other PCR +'
    ELSE species_id END"""
_RANK = f"coalesce((SELECT r FROM (VALUES {_RANKS}) v(c, r) WHERE v.c = collection_type), {len(DEFAULT_CONFIG.class_priority) + 1})"

CLASSIFIED_CTE = f"""{SURVEY_CTE},
classified0 AS (SELECT *, {_CLASS} AS collection_type FROM survey),
classified AS (SELECT *, CAST({_RANK} AS INTEGER) AS type_rank FROM classified0)"""

_NON_NEMATODE = sql_list(DEFAULT_CONFIG.non_nematode_classes)

PERSONNEL_SQL = f"""WITH {SURVEY_CTE}
SELECT 'collector' AS role, collection_by AS person FROM survey
UNION SELECT 'isolator' AS role, isolation_by AS person FROM survey"""

DISTINCT_ID_COUNTS_SQL = f"""WITH {SURVEY_CTE}
SELECT 'collection_id' AS id_column,
  CAST(count(DISTINCT collection_id) + coalesce(max(CASE WHEN collection_id IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS distinct_with_null,
  CAST(count(DISTINCT collection_id) AS BIGINT) AS distinct_non_null FROM survey
UNION ALL
SELECT 'isolation_id',
  CAST(count(DISTINCT isolation_id) + coalesce(max(CASE WHEN isolation_id IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT),
  CAST(count(DISTINCT isolation_id) AS BIGINT) FROM survey"""

OUTCOME_COUNTS_SQL = f"""WITH {SURVEY_CTE}, {_rep_cte(['worms_on_sample'])},
total AS (SELECT count(*) AS t FROM rep)
SELECT v.w AS worms_on_sample,
  CAST((SELECT count(*) FROM rep WHERE rep.worms_on_sample = v.w) AS BIGINT) AS collections,
  CASE WHEN v.w <> '?' AND (SELECT t FROM total) > 0
       THEN (SELECT count(*) FROM rep WHERE rep.worms_on_sample = v.w)::DOUBLE / (SELECT t FROM total) END AS share
FROM (VALUES ('Yes'), ('Tracks'), ('No'), ('?')) v(w)"""

_METHODS = "('location', 'photo', 'collection_lat_long_method'), ('location', 'fulcrum', 'collection_lat_long_method'), ('altitude', 'geonames', 'altitude_method'), ('altitude', 'fulcrum', 'altitude_method')"

METHOD_COUNTS_SQL = f"""WITH {SURVEY_CTE}, {_rep_cte(['collection_lat_long_method', 'altitude_method'])},
long_rep AS (
  SELECT 'location' AS kind, collection_lat_long_method AS method FROM rep
  UNION ALL SELECT 'altitude', altitude_method FROM rep
),
total AS (SELECT count(*) AS t FROM rep)
SELECT v.kind, v.method,
  CAST((SELECT count(*) FROM long_rep l WHERE l.kind = v.kind AND l.method = v.method) AS BIGINT) AS collections,
  CASE WHEN (SELECT t FROM total) > 0 THEN
    (SELECT count(*) FROM long_rep l WHERE l.kind = v.kind AND l.method = v.method)::DOUBLE / (SELECT t FROM total) END AS share
FROM (VALUES {_METHODS}) v(kind, method, col)"""

METHOD_SHARE_BY_ISLAND_SQL = f"""WITH {SURVEY_CTE}, {_rep_cte(['collection_island', 'collection_lat_long_method', 'altitude_method'])},
islands AS (SELECT collection_island, count(*) AS t FROM rep GROUP BY collection_island),
long_rep AS (
  SELECT collection_island, 'location' AS kind, collection_lat_long_method AS method FROM rep
  UNION ALL SELECT collection_island, 'altitude', altitude_method FROM rep
)
SELECT i.collection_island, v.kind, v.method,
  CAST(count(l.kind) AS BIGINT) AS collections,
  count(l.kind)::DOUBLE / i.t AS share
FROM islands i CROSS JOIN (VALUES {_METHODS}) v(kind, method, col)
LEFT JOIN long_rep l ON l.collection_island IS NOT DISTINCT FROM i.collection_island AND l.kind = v.kind AND l.method = v.method
GROUP BY i.collection_island, v.kind, v.method, i.t"""

DUPLICATED_COLLECTION_COUNT_SQL = f"""WITH {SURVEY_CTE},
pairs AS (SELECT DISTINCT collection_id, isolation_datetime_UTC FROM survey WHERE collection_id IS NOT NULL),
per AS (SELECT collection_id, count(*) AS n FROM pairs GROUP BY collection_id)
SELECT CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS n FROM per"""

NULL_COLLECTION_ID_COUNT_SQL = f"""WITH {SURVEY_CTE}
SELECT CAST(count(*) FILTER (WHERE collection_id IS NULL) AS BIGINT) AS n FROM survey"""

MEAN_PLATES_PER_COLLECTION_SQL = f"""WITH {SURVEY_CTE},
per AS (SELECT collection_id, count(*) AS n FROM survey
        WHERE collection_id IS NOT NULL AND isolation_id IS NOT NULL GROUP BY collection_id)
SELECT avg(n)::DOUBLE AS mean FROM per"""

DUPLICATED_PLATE_LIST_SQL = f"""WITH {SURVEY_CTE},
dup AS (SELECT isolation_id FROM survey WHERE isolation_id IS NOT NULL GROUP BY isolation_id HAVING count(*) > 1)
SELECT CAST(count(*) AS BIGINT) AS n, coalesce(string_agg(isolation_id, ',' ORDER BY isolation_id), '') AS ids FROM dup"""

DUPLICATED_PLATE_IDS_SQL = f"""WITH {SURVEY_CTE}
SELECT isolation_id, CAST(count(*) AS BIGINT) AS rows FROM survey
WHERE isolation_id IS NOT NULL GROUP BY isolation_id HAVING count(*) > 1"""

UNPAIRED_PLATE_IDS_SQL = f"""WITH {SURVEY_CTE}
SELECT isolation_id, CAST(count(*) AS BIGINT) AS rows FROM survey
WHERE collection_id IS NULL GROUP BY isolation_id"""

UNPAIRED_PLATES_SQL = f"""WITH {SURVEY_CTE},
rows_ AS (SELECT isolation_id FROM survey WHERE collection_id IS NULL),
ids AS (SELECT DISTINCT isolation_id FROM rows_),
txt AS (SELECT coalesce(string_agg(coalesce(isolation_id, 'NA'), ',' ORDER BY isolation_id ASC NULLS LAST), '') AS ids FROM ids)
SELECT CAST((SELECT count(*) FROM rows_) AS BIGINT) AS n, (SELECT ids FROM txt) AS ids,
  '(' || CAST((SELECT count(*) FROM rows_) AS VARCHAR) || ' plates) ' || (SELECT ids FROM txt) AS text"""

_PCT = "CASE WHEN {s} IS NOT NULL THEN CAST(round_even({s} * 100.0, 1) AS VARCHAR) || '%' END"

COLLECTION_REPORT_SQL = f"""WITH {SURVEY_CTE},
{_rep_cte(['worms_on_sample', 'collection_lat_long_method', 'altitude_method'])},
t AS (SELECT count(*) AS total FROM rep),
w AS (SELECT
  count(*) FILTER (WHERE worms_on_sample = 'Yes') AS yes, count(*) FILTER (WHERE worms_on_sample = 'Tracks') AS tracks,
  count(*) FILTER (WHERE worms_on_sample = 'No') AS no_, count(*) FILTER (WHERE worms_on_sample = '?') AS unk,
  count(*) FILTER (WHERE collection_lat_long_method = 'photo') AS lp, count(*) FILTER (WHERE collection_lat_long_method = 'fulcrum') AS lf,
  count(*) FILTER (WHERE altitude_method = 'geonames') AS ag, count(*) FILTER (WHERE altitude_method = 'fulcrum') AS af
  FROM rep),
ids AS (SELECT count(DISTINCT collection_id) + coalesce(max(CASE WHEN collection_id IS NULL THEN 1 ELSE 0 END), 0) AS dn,
  count(DISTINCT collection_id) AS dnn FROM survey),
pairs AS (SELECT DISTINCT collection_id, isolation_datetime_UTC FROM survey WHERE collection_id IS NOT NULL),
per AS (SELECT collection_id, count(*) AS n FROM pairs GROUP BY collection_id),
dup AS (SELECT coalesce(sum(n) FILTER (WHERE n > 1), 0) AS d FROM per),
nul AS (SELECT count(*) FILTER (WHERE collection_id IS NULL) AS nn FROM survey),
s AS (SELECT w.*, CASE WHEN total > 0 THEN total END AS tt FROM w, t)
SELECT metric, value FROM (
  SELECT 'total_distinct' AS metric, CAST(dn AS VARCHAR) AS value FROM ids
  UNION ALL SELECT 'total_distinct_non_null', CAST(dnn AS VARCHAR) FROM ids
  UNION ALL SELECT 'with_nematodes', CAST(yes AS VARCHAR) FROM w
  UNION ALL SELECT 'tracks_only', CAST(tracks AS VARCHAR) FROM w
  UNION ALL SELECT 'without_nematodes', CAST(no_ AS VARCHAR) FROM w
  UNION ALL SELECT 'without_isolation', CAST(unk AS VARCHAR) FROM w
  UNION ALL SELECT 'duplicated_ids', CAST(d AS VARCHAR) FROM dup
  UNION ALL SELECT 'null_collection_id', CAST(nn AS VARCHAR) FROM nul
  UNION ALL SELECT 'loc_photo', CAST(lp AS VARCHAR) FROM w
  UNION ALL SELECT 'loc_fulcrum', CAST(lf AS VARCHAR) FROM w
  UNION ALL SELECT 'alt_geonames', CAST(ag AS VARCHAR) FROM w
  UNION ALL SELECT 'alt_fulcrum', CAST(af AS VARCHAR) FROM w
  UNION ALL SELECT 'pct_nematodes', {_PCT.format(s='yes::DOUBLE / tt')} FROM s
  UNION ALL SELECT 'pct_tracks_only', {_PCT.format(s='tracks::DOUBLE / tt')} FROM s
  UNION ALL SELECT 'pct_no_worms', {_PCT.format(s='no_::DOUBLE / tt')} FROM s
  UNION ALL SELECT 'pct_loc_photo', {_PCT.format(s='lp::DOUBLE / tt')} FROM s
  UNION ALL SELECT 'pct_loc_fulcrum', {_PCT.format(s='lf::DOUBLE / tt')} FROM s
  UNION ALL SELECT 'pct_alt_geonames', {_PCT.format(s='ag::DOUBLE / tt')} FROM s
  UNION ALL SELECT 'pct_alt_fulcrum', {_PCT.format(s='af::DOUBLE / tt')} FROM s
)"""

_GENOTYPE_PAIRS = """gpairs AS (
  SELECT collection_id, isolation_id, arg_min(collection_type, (type_rank, collection_type)) AS collection_type
  FROM classified
  WHERE collection_type IS NOT NULL AND collection_type NOT IN ({non})
  GROUP BY collection_id, isolation_id
)""".format(non=_NON_NEMATODE)

GENOTYPE_COUNTS_SQL = f"""WITH {CLASSIFIED_CTE}, {_GENOTYPE_PAIRS}
SELECT collection_type, CAST(count(*) AS BIGINT) AS n FROM gpairs GROUP BY collection_type"""

ISOLATION_REPORT_SQL = f"""WITH {CLASSIFIED_CTE}, {_GENOTYPE_PAIRS},
ids AS (SELECT count(DISTINCT isolation_id) + coalesce(max(CASE WHEN isolation_id IS NULL THEN 1 ELSE 0 END), 0) AS dn,
  count(DISTINCT isolation_id) AS dnn FROM survey),
per AS (SELECT collection_id, count(*) AS n FROM survey WHERE collection_id IS NOT NULL AND isolation_id IS NOT NULL GROUP BY collection_id),
mean AS (SELECT avg(n)::DOUBLE AS m FROM per),
dup AS (SELECT isolation_id FROM survey WHERE isolation_id IS NOT NULL GROUP BY isolation_id HAVING count(*) > 1),
duptxt AS (SELECT coalesce(string_agg(isolation_id, ',' ORDER BY isolation_id), '') AS t FROM dup),
rows_ AS (SELECT isolation_id FROM survey WHERE collection_id IS NULL),
uids AS (SELECT DISTINCT isolation_id FROM rows_),
utxt AS (SELECT '(' || CAST((SELECT count(*) FROM rows_) AS VARCHAR) || ' plates) '
  || coalesce(string_agg(coalesce(isolation_id, 'NA'), ',' ORDER BY isolation_id ASC NULLS LAST), '') AS t FROM uids)
SELECT 'total_distinct' AS metric, CAST(dn AS VARCHAR) AS value FROM ids
UNION ALL SELECT 'total_distinct_non_null', CAST(dnn AS VARCHAR) FROM ids
UNION ALL SELECT 'mean_per_collection', coalesce(printf('%.4f', m), '') FROM mean
UNION ALL SELECT 'duplicated_ids', t FROM duptxt
UNION ALL SELECT 'without_collection', t FROM utxt
UNION ALL SELECT collection_type, CAST(count(*) AS VARCHAR) FROM gpairs GROUP BY collection_type"""

LOCATION_REVIEW_SQL = f"""WITH {SURVEY_CTE},
pts AS (
  SELECT collection_id, collection_longitude, collection_latitude, collection_lat_long_method, substrate,
    collection_by, collection_datetime_UTC, collection_local_time, altitude, landscape
  FROM survey
  WHERE collection_id IS NOT NULL AND collection_lat_long_method IN ('fulcrum', 'photo')
  QUALIFY row_number() OVER (PARTITION BY collection_id ORDER BY collection_datetime_UTC ASC NULLS LAST,
    collection_by ASC NULLS LAST, collection_longitude ASC NULLS FIRST, collection_latitude ASC NULLS FIRST,
    collection_lat_long_method ASC NULLS FIRST, substrate ASC NULLS FIRST, collection_by ASC NULLS FIRST,
    collection_datetime_UTC ASC NULLS FIRST, collection_local_time ASC NULLS FIRST, altitude ASC NULLS FIRST,
    landscape ASC NULLS FIRST) = 1
)
SELECT collection_id, collection_longitude, collection_latitude, collection_lat_long_method,
  CASE collection_lat_long_method WHEN 'fulcrum' THEN 'red' WHEN 'photo' THEN 'green' END AS color,
  coalesce(substrate, '') AS substrate,
  coalesce(collection_id, 'NA') || ' | collected by ' || coalesce(collection_by, 'NA')
    || ' | latitude, longitude: ' || coalesce(printf('%.6f', collection_latitude), 'NA')
    || ', ' || coalesce(printf('%.6f', collection_longitude), 'NA')
    || ' | position method: ' || coalesce(collection_lat_long_method, 'NA')
    || ' | local time: ' || coalesce(collection_local_time, 'NA')
    || ' | altitude: ' || coalesce(CAST(altitude AS VARCHAR), 'NA') || ' meters'
    || ' | landscape: ' || coalesce(landscape, 'NA') AS label
FROM pts"""

CLASSIFY_OUTCOMES_SQL = f"""WITH {CLASSIFIED_CTE}
SELECT collection_id, isolation_id, worms_on_sample, ITS2_pcr_product, species_id, collection_type FROM classified"""

_READINGS = " UNION ".join(
    f"SELECT collection_id, collection_type, '{m}' AS measure, "
    f"CASE WHEN NOT isnan({m}){' AND altitude <> -32768' if m == 'altitude' else ''} THEN round({m}, 6) END AS v "
    "FROM classified WHERE collection_id IS NOT NULL AND collection_type IS NOT NULL"
    for m in ("altitude", "ambient_temperature", "ambient_humidity", "substrate_temperature", "substrate_moisture"))

SPECIES_ENVIRONMENT_SQL = f"""WITH {CLASSIFIED_CTE}, readings_by_class AS ({_READINGS})
SELECT collection_type, measure, count(DISTINCT collection_id) FILTER (v IS NOT NULL) AS collections,
  CASE WHEN max(abs(v)) < 1e20 THEN sum(TRY_CAST(CASE WHEN abs(v) < 1e20 THEN v END AS DECIMAL(38, 6)))::DOUBLE / count(v)
    ELSE avg(v) END AS mean,
  min(v) AS minimum, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
  quantile_cont(v, 0.75) AS q3, max(v) AS maximum
FROM readings_by_class GROUP BY collection_type, measure"""

FLAG_MULTIPLE_TYPES_SQL = f"""WITH {CLASSIFIED_CTE},
pairs AS (SELECT DISTINCT collection_id, collection_type FROM classified)
SELECT collection_id, collection_type,
  CASE WHEN count(*) OVER (PARTITION BY collection_id) > 1 THEN 'yes' ELSE 'no' END AS multiple_type
FROM pairs"""


def _best_cte(columns: list[str]) -> str:
    cols = ", ".join(columns)
    tiebreak = "".join(f", {c} ASC NULLS FIRST" for c in columns)
    return f"""best AS (
  SELECT collection_id, collection_type, type_rank,
    CASE WHEN count(DISTINCT collection_type) OVER (PARTITION BY collection_id) > 1 THEN 'yes' ELSE 'no' END AS multiple_type,
    {cols}
  FROM classified
  WHERE collection_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY collection_id ORDER BY type_rank, collection_type,
    isolation_datetime_UTC ASC NULLS LAST, isolation_id ASC NULLS LAST{tiebreak}) = 1
)"""


PROJECT_OVERVIEW_SQL = f"""WITH {CLASSIFIED_CTE}, {_best_cte(['collection_island', 'collection_longitude', 'collection_latitude'])}
SELECT collection_id, collection_type, type_rank, multiple_type, collection_island, collection_longitude, collection_latitude
FROM best"""

CLASS_SHARE_BY_ISLAND_SQL = f"""WITH {CLASSIFIED_CTE}, {_best_cte(['collection_island', 'collection_longitude', 'collection_latitude'])},
counts AS (SELECT collection_island, collection_type, type_rank, count(*) AS collections FROM best GROUP BY ALL)
SELECT CASE WHEN collection_island IN ({sql_list(DEFAULT_CONFIG.island_levels)}) THEN collection_island END AS collection_island,
  CASE WHEN type_rank <= {len(DEFAULT_CONFIG.class_priority)} THEN collection_type END AS collection_type,
  CAST(collections AS BIGINT) AS collections,
  CAST(sum(collections) OVER (PARTITION BY collection_island) AS BIGINT) AS total_collections,
  100.0 * collections / sum(collections) OVER (PARTITION BY collection_island) AS perc_class_island
FROM counts"""

CLASS_SHARE_BY_LOCATION_SQL = f"""WITH {CLASSIFIED_CTE}, {_best_cte(['collection_location'])},
counts AS (SELECT collection_location, collection_type, count(*) AS collections FROM best GROUP BY ALL)
SELECT collection_location, collection_type, CAST(collections AS BIGINT) AS collections,
  CAST(sum(collections) OVER (PARTITION BY collection_location) AS BIGINT) AS total_collections,
  100.0 * collections / sum(collections) OVER (PARTITION BY collection_location) AS perc_class_location
FROM counts"""

SPECIES_BY_ISLAND_SQL = f"""WITH {CLASSIFIED_CTE},
ipairs AS (
  SELECT collection_island, collection_id, isolation_id, arg_min(collection_type, (type_rank, collection_type)) AS collection_type
  FROM classified
  WHERE collection_type IS NOT NULL AND collection_type NOT IN ({_NON_NEMATODE})
  GROUP BY collection_island, collection_id, isolation_id
)
SELECT collection_island, collection_type, CAST(count(*) AS BIGINT) AS n FROM ipairs GROUP BY ALL"""

ALTITUDE_GAP_BY_ISLAND_SQL = f"""WITH {SURVEY_CTE}, {_rep_cte(['collection_island', 'altitude_method_diff'])}
SELECT collection_island, CAST(count(altitude_method_diff) AS BIGINT) AS collections,
  avg(altitude_method_diff) AS mean_diff, avg(abs(altitude_method_diff)) AS mean_abs_diff,
  max(abs(altitude_method_diff)) AS max_abs_diff
FROM rep GROUP BY collection_island"""

_OUTLIER_COLUMNS = ["collection_island", "collection_latitude", "collection_longitude", "altitude_method",
                    "fulcrum_altitude", "geonames_altitude", "altitude_method_diff"]

ISLAND_ALTITUDE_OUTLIERS_SQL = f"""WITH {SURVEY_CTE}, {_rep_cte(_OUTLIER_COLUMNS)}
SELECT collection_island, collection_id, collection_latitude, collection_longitude, altitude_method,
  fulcrum_altitude, geonames_altitude, altitude_method_diff,
  geonames_altitude = {DEFAULT_CONFIG.terrain_sea_value!r} AS over_sea
FROM rep WHERE abs(altitude_method_diff) > {DEFAULT_CONFIG.altitude_gap_threshold_m!r}"""

SUBSTRATE_OUTCOMES_SQL = f"""WITH {SURVEY_CTE}, {_rep_cte(['substrate', 'worms_on_sample'])}
SELECT substrate, CAST(count(*) AS BIGINT) AS collections,
  CAST(count(*) FILTER (WHERE worms_on_sample = 'Yes') AS BIGINT) AS with_nematodes,
  100.0 * count(*) FILTER (WHERE worms_on_sample = 'Yes') / count(*) AS perc_with_nematodes
FROM rep GROUP BY substrate"""

COLLECTOR_OUTCOMES_SQL = f"""WITH {SURVEY_CTE}, {_rep_cte(['collection_by', 'worms_on_sample'])},
per AS (SELECT collection_by, count(*) AS collections, count(*) FILTER (WHERE worms_on_sample = 'Yes') AS with_nematodes
        FROM rep GROUP BY collection_by),
geno AS (
  SELECT r.collection_by, count(DISTINCT s.isolation_id) AS genotyped_plates
  FROM survey s JOIN rep r ON s.collection_id = r.collection_id
  WHERE s.isolation_id IS NOT NULL AND s.ITS2_pcr_product IS NOT NULL
  GROUP BY r.collection_by
)
SELECT per.collection_by, CAST(collections AS BIGINT) AS collections, CAST(with_nematodes AS BIGINT) AS with_nematodes,
  CAST(coalesce(genotyped_plates, 0) AS BIGINT) AS genotyped_plates
FROM per LEFT JOIN geno ON per.collection_by IS NOT DISTINCT FROM geno.collection_by"""

DAILY_COLLECTIONS_SQL = f"""WITH {SURVEY_CTE}, {_rep_cte(['collection_date_UTC', 'collection_island', 'worms_on_sample'])}
SELECT collection_date_UTC, collection_island, CAST(count(*) AS BIGINT) AS collections,
  CAST(count(*) FILTER (WHERE worms_on_sample = 'Yes') AS BIGINT) AS with_nematodes
FROM rep GROUP BY collection_date_UTC, collection_island"""

PLATES_PER_COLLECTION_SQL = f"""WITH {SURVEY_CTE}
SELECT collection_id, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT isolation_id) AS BIGINT) AS plates,
  CAST(count(DISTINCT isolation_datetime_UTC) + max(CASE WHEN isolation_datetime_UTC IS NULL THEN 1 ELSE 0 END) AS BIGINT)
    AS isolation_times
FROM survey WHERE collection_id IS NOT NULL GROUP BY collection_id"""

ISOLATION_TURNAROUND_SQL = f"""WITH {SURVEY_CTE},
d AS (SELECT DISTINCT collection_id, isolation_by, collection_datetime_UTC, isolation_datetime_UTC
      FROM survey WHERE collection_id IS NOT NULL AND isolation_by IS NOT NULL)
SELECT isolation_by, CAST(count(*) AS BIGINT) AS isolations,
  avg((epoch_us(isolation_datetime_UTC) - epoch_us(collection_datetime_UTC)) / 3600000000.0) AS mean_hours,
  max((epoch_us(isolation_datetime_UTC) - epoch_us(collection_datetime_UTC)) / 3600000000.0) AS max_hours
FROM d GROUP BY isolation_by"""

AUDIT_COLLECTION_LABELS_SQL = f"""SELECT * FROM (
  SELECT export_row, fulcrum_id, c_label, created_by, created_at, count(*) OVER (PARTITION BY c_label) AS n
  FROM field_sampling WHERE created_by IN ({COLLECTORS})
) WHERE n > 1"""

_ISO_COUNTS = f"""SELECT export_row, fulcrum_id, c_label, created_by, worms_on_sample,
    count(*) OVER (PARTITION BY fulcrum_id) AS distinct_fulcrum_id_count,
    count(*) OVER (PARTITION BY c_label) AS distinct_c_label_count
  FROM isolations WHERE created_by IN ({ISOLATORS})"""

AUDIT_ISOLATION_IDS_SQL = f"SELECT * FROM ({_ISO_COUNTS}) WHERE distinct_fulcrum_id_count > 1"
AUDIT_REPEAT_ISOLATIONS_SQL = f"SELECT * FROM ({_ISO_COUNTS}) WHERE distinct_c_label_count > 1"

AUDIT_PLATE_LABELS_SQL = f"""SELECT * FROM (
  SELECT export_row, fulcrum_id, fulcrum_parent_id, s_label, created_by, count(*) OVER (PARTITION BY s_label) AS n
  FROM s_plates WHERE created_by IN ({ISOLATORS})
) WHERE n > 1"""

AUDIT_GENOTYPING_LABELS_SQL = f"""WITH {SHEET_CELLS_CTE}
SELECT * FROM (
  SELECT s_label, species_id, lysis_date, pcr_date, ITS2_pcr_product, notes, count(*) OVER (PARTITION BY s_label) AS n
  FROM sheet_cells WHERE s_label IS NOT NULL
) WHERE n > 1 AND contains(s_label, 'S-')"""

AUDIT_SUMMARY_SQL = f"""WITH {SHEET_CELLS_CTE}
SELECT 'collection_labels' AS audit, CAST(count(*) AS BIGINT) AS repeated_keys FROM (
  SELECT c_label FROM field_sampling WHERE created_by IN ({COLLECTORS}) GROUP BY c_label HAVING count(*) > 1)
UNION ALL SELECT 'isolation_ids', count(*) FROM (
  SELECT fulcrum_id FROM isolations WHERE created_by IN ({ISOLATORS}) GROUP BY fulcrum_id HAVING count(*) > 1)
UNION ALL SELECT 'repeat_isolations', count(*) FROM (
  SELECT c_label FROM isolations WHERE created_by IN ({ISOLATORS}) GROUP BY c_label HAVING count(*) > 1)
UNION ALL SELECT 'plate_labels', count(*) FROM (
  SELECT s_label FROM s_plates WHERE created_by IN ({ISOLATORS}) GROUP BY s_label HAVING count(*) > 1)
UNION ALL SELECT 'genotyping_labels', count(*) FROM (
  SELECT s_label FROM sheet_cells WHERE s_label IS NOT NULL GROUP BY s_label
  HAVING count(*) > 1 AND contains(s_label, 'S-'))"""

DEDUPE_PLATE_LABELS_SQL = f"""WITH p AS (
  SELECT export_row, fulcrum_id, fulcrum_parent_id,
    CASE WHEN s_label = '{DEFAULT_CONFIG.no_plate_label}' THEN NULL ELSE s_label END AS s_label, created_by
  FROM s_plates WHERE created_by IN ({ISOLATORS})
)
SELECT * FROM p
QUALIFY s_label IS NULL OR row_number() OVER (PARTITION BY s_label ORDER BY export_row) = 1"""

_SLUG = "coalesce(regexp_replace(lower(substrate), '[^\\p{L}\\p{Nd}]', '_', 'g'), 'NA')"

PHOTO_MANIFEST_SQL = f"""WITH rows_ AS (
  SELECT upper(c_label) AS c_label, export_row, substrate, string_split(sample_photo, ',') AS pieces
  FROM field_sampling WHERE created_by IN ({COLLECTORS}) AND c_label IS NOT NULL
),
pieces AS (
  SELECT c_label, export_row, substrate, pos,
    regexp_replace(pieces[pos], '^\\s+|\\s+$', '', 'g') AS photo_id
  FROM rows_, unnest(range(1, coalesce(len(pieces), 0) + 1)) t(pos)
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY c_label ORDER BY export_row, pos) AS n
  FROM pieces WHERE photo_id <> ''
)
SELECT c_label, photo_id, CAST(n AS BIGINT) AS n,
  'cp {DEFAULT_CONFIG.photo_source_dir}' || photo_id || '.jpg {DEFAULT_CONFIG.photo_target_dir}' || c_label || '.'
    || {_SLUG} || '.' || CAST(n AS VARCHAR) || '.jpg' AS command
FROM numbered"""

TOP_BLAST_HIT_SQL = """SELECT * FROM blast_hits
QUALIFY row_number() OVER (PARTITION BY s_plate ORDER BY hit_row) = 1"""

PHOTO_URLS_SQL = f"""WITH {CLEAN_COLLECTIONS_CTE}
SELECT c_label, c_label || '.' || {_SLUG} || '.1.jpg' AS photo,
  '{DEFAULT_CONFIG.photo_base_url}' || c_label || '.jpg' AS photo_url,
  '{DEFAULT_CONFIG.photo_base_url}' || c_label || '.thumb.jpg' AS photo_url_thumb
FROM clean_collections WHERE c_label IS NOT NULL"""

RECONCILE_PHOTOS_SQL = r"""WITH named AS (
  SELECT photo_id, count(DISTINCT export_row) AS records
  FROM (SELECT export_row, regexp_replace(unnest(string_split(sample_photo, ',')), '^\s+|\s+$', '', 'g') AS photo_id
        FROM field_sampling)
  WHERE photo_id <> '' GROUP BY photo_id),
files AS (
  SELECT regexp_replace(name, '\.jpg$', '', 'i') AS photo_id, count(*) AS files, bool_or(ends_with(name, '.jpg')) AS found
  FROM (SELECT string_split(SourceFile, '/')[-1] AS name FROM photo_exif WHERE SourceFile IS NOT NULL) GROUP BY 1)
SELECT photo_id,
  CASE WHEN files IS NULL THEN 'no file' WHEN records IS NULL THEN 'no record' ELSE 'extension' END AS problem,
  coalesce(records, 0) AS records, coalesce(files, 0) AS files
FROM named FULL JOIN files USING (photo_id)
WHERE files IS NULL OR records IS NULL OR NOT found"""
