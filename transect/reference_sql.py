"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state exactly.

Each query's SQL lives beside its plan module as a top-level constant (``plans/*_sql.py``);
this module gathers them by query name for tests that compare a Spark job with the same
result computed by DuckDB over the same Parquet tables (registered as views under their
names). Queries whose result SQL cannot state (an iterative ellipsoid distance) have no entry
and are tested against brute-force or round-trip checks instead.
"""

from __future__ import annotations

from transect.plans import cleaning_sql as c
from transect.plans import places_sql as p
from transect.plans import reports_sql as r
from transect.plans import survey_sql as s


def reference_sql() -> dict[str, str]:
    return {
        "clean_collections": c.CLEAN_COLLECTIONS_SQL,
        "clean_isolations": c.CLEAN_ISOLATIONS_SQL,
        "clean_exif": c.CLEAN_EXIF_SQL,
        "clean_genotyping": c.CLEAN_GENOTYPING_SQL,
        "read_genotype_sheet": c.READ_GENOTYPE_SHEET_SQL,
        "repair_temperatures": c.REPAIR_TEMPERATURES_SQL,
        "flag_repeated_readings": c.FLAG_REPEATED_READINGS_SQL,
        "collector_daily_runs": c.COLLECTOR_DAILY_RUNS_SQL,
        "unparsed_collection_times": c.UNPARSED_COLLECTION_TIMES_SQL,
        "dropped_extra_photos": c.DROPPED_EXTRA_PHOTOS_SQL,
        "assign_island": c.ASSIGN_ISLAND_SQL,
        "assign_location": c.ASSIGN_LOCATION_SQL,
        "resolve_collection_positions": s.RESOLVE_COLLECTION_POSITIONS_SQL,
        "link_plates": s.LINK_PLATES_SQL,
        "resolve_altitudes": s.RESOLVE_ALTITUDES_SQL,
        "build_survey_table": s.BUILD_SURVEY_TABLE_SQL,
        "survey_snapshot_round_trip": s.BUILD_SURVEY_TABLE_SQL,
        "build_altitude_lookup": s.BUILD_ALTITUDE_LOOKUP_SQL,
        "altitude_refresh_changes": s.ALTITUDE_REFRESH_CHANGES_SQL,
        "orphan_isolations": s.ORPHAN_ISOLATIONS_SQL,
        "plates_without_isolation": s.PLATES_WITHOUT_ISOLATION_SQL,
        "stale_altitude_lookup": s.STALE_ALTITUDE_LOOKUP_SQL,
        "unmatched_genotypes": s.UNMATCHED_GENOTYPES_SQL,
        "personnel": r.PERSONNEL_SQL,
        "distinct_id_counts": r.DISTINCT_ID_COUNTS_SQL,
        "outcome_counts": r.OUTCOME_COUNTS_SQL,
        "method_counts": r.METHOD_COUNTS_SQL,
        "duplicated_collection_count": r.DUPLICATED_COLLECTION_COUNT_SQL,
        "null_collection_id_count": r.NULL_COLLECTION_ID_COUNT_SQL,
        "mean_plates_per_collection": r.MEAN_PLATES_PER_COLLECTION_SQL,
        "duplicated_plate_list": r.DUPLICATED_PLATE_LIST_SQL,
        "duplicated_plate_ids": r.DUPLICATED_PLATE_IDS_SQL,
        "unpaired_plates": r.UNPAIRED_PLATES_SQL,
        "unpaired_plate_ids": r.UNPAIRED_PLATE_IDS_SQL,
        "collection_report": r.COLLECTION_REPORT_SQL,
        "isolation_report": r.ISOLATION_REPORT_SQL,
        "location_review": r.LOCATION_REVIEW_SQL,
        "classify_outcomes": r.CLASSIFY_OUTCOMES_SQL,
        "species_environment": r.SPECIES_ENVIRONMENT_SQL,
        "flag_multiple_types": r.FLAG_MULTIPLE_TYPES_SQL,
        "genotype_counts": r.GENOTYPE_COUNTS_SQL,
        "project_overview": r.PROJECT_OVERVIEW_SQL,
        "class_share_by_island": r.CLASS_SHARE_BY_ISLAND_SQL,
        "species_by_island": r.SPECIES_BY_ISLAND_SQL,
        "class_share_by_location": r.CLASS_SHARE_BY_LOCATION_SQL,
        "method_share_by_island": r.METHOD_SHARE_BY_ISLAND_SQL,
        "altitude_gap_by_island": r.ALTITUDE_GAP_BY_ISLAND_SQL,
        "island_altitude_outliers": r.ISLAND_ALTITUDE_OUTLIERS_SQL,
        "substrate_outcomes": r.SUBSTRATE_OUTCOMES_SQL,
        "collector_outcomes": r.COLLECTOR_OUTCOMES_SQL,
        "daily_collections": r.DAILY_COLLECTIONS_SQL,
        "plates_per_collection": r.PLATES_PER_COLLECTION_SQL,
        "isolation_turnaround": r.ISOLATION_TURNAROUND_SQL,
        "audit_collection_labels": r.AUDIT_COLLECTION_LABELS_SQL,
        "audit_isolation_ids": r.AUDIT_ISOLATION_IDS_SQL,
        "audit_repeat_isolations": r.AUDIT_REPEAT_ISOLATIONS_SQL,
        "audit_plate_labels": r.AUDIT_PLATE_LABELS_SQL,
        "audit_genotyping_labels": r.AUDIT_GENOTYPING_LABELS_SQL,
        "audit_summary": r.AUDIT_SUMMARY_SQL,
        "dedupe_plate_labels": r.DEDUPE_PLATE_LABELS_SQL,
        "photo_manifest": r.PHOTO_MANIFEST_SQL,
        "photo_urls": r.PHOTO_URLS_SQL,
        "top_blast_hit": r.TOP_BLAST_HIT_SQL,
        "reconcile_photos": r.RECONCILE_PHOTOS_SQL,
        "audit_sheet_collections": s.AUDIT_SHEET_COLLECTIONS_SQL,
        "survey_on_new_altitudes": s.SURVEY_ON_NEW_ALTITUDES_SQL,
        "survey_changes": s.SURVEY_CHANGES_SQL,
        "sampling_sites": p.SAMPLING_SITES_SQL,
        "update_survey": s.BUILD_SURVEY_TABLE_SQL,
        "track_samples": p.TRACK_SAMPLES_SQL,
        "sampling_gaps": p.SAMPLING_GAPS_SQL,
        "suggest_missing_positions": p.SUGGEST_MISSING_POSITIONS_SQL,
        "species_accumulation": p.SPECIES_ACCUMULATION_SQL,
        "overview_map_tiles": p.OVERVIEW_MAP_TILES_SQL,
        "stuck_sensor_episodes": p.STUCK_SENSOR_EPISODES_SQL,
        "fill_project_ids": p.FILL_PROJECT_IDS_SQL,
        "audit_species_calls": p.AUDIT_SPECIES_CALLS_SQL,
        "match_mistyped_plates": p.MATCH_MISTYPED_PLATES_SQL,
    }
