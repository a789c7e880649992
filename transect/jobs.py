"""Runnable jobs: each takes a Spark session and the folder holding the survey's Parquet inputs
(and optionally the survey's ``SurveyConfig``) and returns a DataFrame.

Jobs over the survey table share one staged build (see ``SurveyWorkspace``): the first job
builds and writes the stages into the session's work folder, later jobs read them. Survey
times are UTC, so every job pins the session time zone to UTC for the values it returns.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transect.config import DEFAULT_CONFIG, SurveyConfig
from transect.operators import last_region, row_changes
from transect.plans import audits, breakdowns, cleaning, environment, overview, photos, places, reports, samples, sequencing, updates
from transect.plans import survey as survey_steps
from transect.plans.workspace import SurveyWorkspace
from transect.schemas import INPUT_SCHEMAS, SURVEY_TABLE
from transect.sources import exif as photo_scan
from transect.sources import exports
from transect.sources.snapshots import committed_attempt, save_snapshot, snapshot, work_root, write_manifest
from transect.sources.tables import SurveyInputs, previous_inputs


log = logging.getLogger("transect")


def use_utc(spark: SparkSession) -> None:
    """Show timestamps in UTC; the jobs' values do not depend on it, only their display."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _inputs(spark: SparkSession, folder: str) -> SurveyInputs:
    use_utc(spark)
    return SurveyInputs(spark, folder)


def workspace(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> SurveyWorkspace:
    return SurveyWorkspace(_inputs(spark, folder), cfg)


def _survey(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return workspace(spark, folder, cfg).survey()


# Cleaning and per-record checks -------------------------------------------------------------

def clean_collections(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return cleaning.clean_collections(_inputs(spark, folder).field_sampling, cfg)


def clean_isolations(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return cleaning.clean_isolations(_inputs(spark, folder).isolations, cfg)


def clean_exif(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return cleaning.clean_exif(_inputs(spark, folder).photo_exif)


def clean_genotyping(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return cleaning.clean_genotyping(_inputs(spark, folder).genotype_sheet, cfg)


def read_genotype_sheet(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return cleaning.read_genotype_cells(_inputs(spark, folder).genotype_sheet, cfg)


def repair_temperatures(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return cleaning.repair_temperatures(_inputs(spark, folder).field_sampling, cfg)


def flag_repeated_readings(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return cleaning.flag_repeated_readings(_inputs(spark, folder).field_sampling, cfg)


def collector_daily_runs(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return cleaning.collector_daily_runs(_inputs(spark, folder).field_sampling, cfg)


def unparsed_collection_times(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return cleaning.unparsed_collection_times(_inputs(spark, folder).field_sampling)


def dropped_extra_photos(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return cleaning.dropped_extra_photos(_inputs(spark, folder).field_sampling)


def assign_island(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    raw = _inputs(spark, folder).field_sampling.select("export_row", "longitude", "latitude")
    return survey_steps.tag_regions(raw, cfg, "longitude", "latitude").select(
        "export_row", "longitude", "latitude", "collection_island"
    )


def assign_location(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    raw = _inputs(spark, folder).field_sampling.select("export_row", "longitude", "latitude")
    return survey_steps.tag_regions(raw, cfg, "longitude", "latitude").select(
        "export_row", "longitude", "latitude", "collection_location"
    )


def assign_regions(
    spark: SparkSession, folder: str, regions: str | None = None, cfg: SurveyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Each record's region from a table of any number of boxes; the largest ``region_id`` wins.

    ``regions`` is that Parquet table, with ``region_id``, ``min_lon``, ``min_lat``, ``max_lon`` and
    ``max_lat``; by default it lies in the folder."""
    boxes = spark.read.parquet(regions or f"{folder.rstrip('/')}/regions.parquet")
    return last_region(_inputs(spark, folder).field_sampling.select("export_row", "longitude", "latitude"), boxes)


def stuck_sensor_episodes(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return cleaning.stuck_sensor_episodes(_inputs(spark, folder).field_sampling, cfg)


def fill_project_ids(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return cleaning.fill_project_ids(_inputs(spark, folder).field_sampling, cfg)


# Linking steps and the survey table ---------------------------------------------------------

def resolve_collection_positions(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return survey_steps.resolve_collection_positions(workspace(spark, folder, cfg))


def link_plates(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return survey_steps.link_plates(workspace(spark, folder, cfg))


def resolve_altitudes(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return survey_steps.resolve_altitudes(workspace(spark, folder, cfg))


def build_survey_table(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Build (or reuse) the staged survey table; it is written as Parquet in the work folder."""
    return _survey(spark, folder, cfg)


def survey_changes(
    spark: SparkSession, folder: str, previous: str | None = None, cfg: SurveyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Survey rows that differ between the build from an earlier export and the build from
    ``folder``: 'added' and 'removed' rows with their number of copies, so a re-export can be
    reviewed before it replaces the published table.

    The earlier export lies in the folder ``previous``, or else in the ``previous_...`` tables of
    ``folder``."""
    new = _survey(spark, folder, cfg)
    earlier = SurveyInputs(spark, previous) if previous else previous_inputs(spark, folder)
    return row_changes(SurveyWorkspace(earlier, cfg).survey(), new)


def update_survey(
    spark: SparkSession, folder: str, previous: str | None = None, cfg: SurveyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """The survey table of ``folder``, updated from the one saved for an earlier export (which is built
    first if it is not there); it is written in the work folder.

    The earlier export lies in the folder ``previous``, with the same photo scan and altitude lookup,
    or else in the ``previous_...`` tables of ``folder``."""
    new = workspace(spark, folder, cfg)
    earlier = SurveyInputs(spark, previous) if previous else previous_inputs(spark, folder)
    return updates.update_survey(SurveyWorkspace(earlier, cfg), new)


def track_samples(
    spark: SparkSession, folder: str, state: str | None = None, cfg: SurveyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Every sample with its lab inspections so far, from records that arrive as streams.

    ``state`` is the folder where the job resumes; give the same one on every call to follow tables
    that grow. By default it belongs to the files as they are now."""
    ws = workspace(spark, folder, cfg)
    return samples.follow_samples(spark, *ws.inputs.paths(["field_sampling", "isolations"]), state or f"{ws.folder}/tracking")


def survey_from_exports(
    spark: SparkSession, folder: str, lookups: str | None = None, cfg: SurveyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build the survey table straight from CSV exports.

    ``folder`` holds the sub-folders ``field_sampling``, ``isolations``, ``s_plates`` and
    ``genotype_sheet`` with headed CSV files. They are imported as Parquet tables first, numbered in
    file order. ``lookups`` (default: ``folder``) holds the tables ``photo_exif`` and
    ``collection_altitudes``."""
    use_utc(spark)
    target = f"{work_root(spark)}/imported-{uuid.uuid4().hex}"
    tables = {
        name: exports.import_export(
            spark, f"{folder.rstrip('/')}/{name}", INPUT_SCHEMAS[name], f"{target}/{name}",
            null_tokens=cfg.sheet_null_tokens if name == "genotype_sheet" else ("", "NA"))
        for name in ("field_sampling", "isolations", "s_plates", "genotype_sheet")
    }
    log.warning("imported tables are in %s", target)
    return SurveyWorkspace(SurveyInputs(spark, lookups or folder, tables), cfg).survey()


def survey_on_new_altitudes(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """The survey table built on terrain heights looked up anew for every collection position; the
    new lookup and the table are written in the work folder."""
    fresh = build_altitude_lookup(spark, folder, cfg)
    return survey_steps.survey_on_lookup(workspace(spark, folder, cfg), fresh)


def merge_sequence_hits(
    spark: SparkSession, folder: str, hits: str | None = None, cfg: SurveyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """The survey table with each plate's first sequence hit, written in the work folder.

    ``hits`` is a tab-separated file of search results, or a folder of them; without it the table
    ``blast_hits`` is used."""
    ws = workspace(spark, folder, cfg)
    found = exports.read_blast_tsv(spark, hits) if hits else ws.inputs.blast_hits
    merged = sequencing.merge_top_hits(ws.survey(), found)
    return spark.read.parquet(save_snapshot(merged, f"{ws.folder}/survey_with_hits"))


def survey_snapshot_round_trip(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Write the survey table to a new Parquet folder and reload it with its declared schema."""
    ws = workspace(spark, folder, cfg)
    target = f"{ws.folder}/snapshots"
    attempt = save_snapshot(ws.survey(), target)
    return spark.read.schema(SURVEY_TABLE).parquet(attempt)


def build_altitude_lookup(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Terrain heights of resolved positions, saved once and loaded by later runs."""
    ws = workspace(spark, folder, cfg)
    return snapshot(
        spark, f"{ws.folder}/altitude_lookup-{ws.terrain_key}", lambda: survey_steps.build_altitude_lookup(ws)
    )


def altitude_refresh_changes(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Survey rows that would change if the saved altitude lookup were rebuilt from the grid."""
    fresh = build_altitude_lookup(spark, folder, cfg)
    return survey_steps.altitude_refresh_changes(workspace(spark, folder, cfg), fresh)


def sampling_sites(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return places.sampling_sites(workspace(spark, folder, cfg).positions(), cfg)


def sampling_gaps(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    ws = workspace(spark, folder, cfg)
    return places.sampling_gaps(ws.positions(), ws.inputs.terrain_cells, cfg)


def suggest_missing_positions(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    ws = workspace(spark, folder, cfg)
    return places.suggest_missing_positions(ws.collections(), ws.exif(), cfg)


def orphan_isolations(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return survey_steps.orphan_isolations(workspace(spark, folder, cfg))


def plates_without_isolation(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return survey_steps.plates_without_isolation(_inputs(spark, folder), cfg)


def stale_altitude_lookup(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return survey_steps.stale_altitude_lookup(workspace(spark, folder, cfg))


def unmatched_genotypes(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return survey_steps.unmatched_genotypes(workspace(spark, folder, cfg))


# Reports over the survey table ---------------------------------------------------------------

def personnel(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return reports.personnel(_survey(spark, folder, cfg))


def distinct_id_counts(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return reports.distinct_id_counts(_survey(spark, folder, cfg))


def outcome_counts(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return reports.outcome_counts(_survey(spark, folder, cfg))


def method_counts(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return reports.method_counts(_survey(spark, folder, cfg))


def duplicated_collection_count(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return reports.duplicated_collection_count(_survey(spark, folder, cfg))


def null_collection_id_count(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return reports.null_collection_id_count(_survey(spark, folder, cfg))


def mean_plates_per_collection(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return reports.mean_plates_per_collection(_survey(spark, folder, cfg))


def duplicated_plate_list(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return reports.duplicated_plate_list(_survey(spark, folder, cfg))


def duplicated_plate_ids(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return reports.duplicated_plate_ids(_survey(spark, folder, cfg))


def unpaired_plate_ids(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return reports.unpaired_plate_ids(_survey(spark, folder, cfg))


def unpaired_plates(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return reports.unpaired_plates(_survey(spark, folder, cfg))


def collection_report(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return reports.collection_report(_survey(spark, folder, cfg))


def isolation_report(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    survey = _survey(spark, folder, cfg)
    return reports.isolation_report(survey, overview.genotype_counts(survey, cfg))


def location_review(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return reports.location_review(_survey(spark, folder, cfg))


def classify_outcomes(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return overview.classify_outcomes(_survey(spark, folder, cfg), cfg)


def species_environment(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return environment.species_environment(_survey(spark, folder, cfg), cfg)


def compare_species_environment(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return environment.compare_species_environment(_survey(spark, folder, cfg), cfg)


def flag_multiple_types(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return overview.flag_multiple_types(_survey(spark, folder, cfg), cfg)


def genotype_counts(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return overview.genotype_counts(_survey(spark, folder, cfg), cfg)


def project_overview(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return overview.project_overview(_survey(spark, folder, cfg), cfg)


def species_accumulation(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return overview.species_accumulation(_survey(spark, folder, cfg), cfg)


def overview_map_tiles(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return places.overview_map_tiles(project_overview(spark, folder, cfg))


def class_share_by_island(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return overview.class_share_by_island(_survey(spark, folder, cfg), cfg)


def species_by_island(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return overview.species_by_island(_survey(spark, folder, cfg), cfg)


def class_share_by_location(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return overview.class_share_by_location(_survey(spark, folder, cfg), cfg)


def method_share_by_island(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return reports.method_share_by_island(_survey(spark, folder, cfg))


def altitude_gap_by_island(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return breakdowns.altitude_gap_by_island(_survey(spark, folder, cfg))


def island_altitude_outliers(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return breakdowns.island_altitude_outliers(
        _survey(spark, folder, cfg), cfg.altitude_gap_threshold_m, cfg.terrain_sea_value, cfg.island_levels
    )


def substrate_outcomes(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return breakdowns.substrate_outcomes(_survey(spark, folder, cfg))


def collector_outcomes(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return breakdowns.collector_outcomes(_survey(spark, folder, cfg))


def daily_collections(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return breakdowns.daily_collections(_survey(spark, folder, cfg))


def plates_per_collection(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return breakdowns.plates_per_collection(_survey(spark, folder, cfg))


def isolation_turnaround(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return breakdowns.isolation_turnaround(_survey(spark, folder, cfg))


# Audits of the raw exports -------------------------------------------------------------------

def audit_collection_labels(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return audits.audit_collection_labels(_inputs(spark, folder).field_sampling, cfg)


def audit_isolation_ids(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return audits.audit_isolation_ids(_inputs(spark, folder).isolations, cfg)


def audit_repeat_isolations(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return audits.audit_repeat_isolations(_inputs(spark, folder).isolations, cfg)


def audit_plate_labels(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return audits.audit_plate_labels(_inputs(spark, folder).s_plates, cfg)


def audit_genotyping_labels(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return audits.audit_genotyping_labels(_inputs(spark, folder).genotype_sheet, cfg)


def audit_summary(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    inp = _inputs(spark, folder)
    return audits.audit_summary(inp.field_sampling, inp.isolations, inp.s_plates, inp.genotype_sheet, cfg)


def audit_sheet_collections(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return survey_steps.audit_sheet_collections(workspace(spark, folder, cfg))


def audit_species_calls(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return sequencing.audit_species_calls(clean_genotyping(spark, folder, cfg), _inputs(spark, folder).blast_hits)


def match_mistyped_plates(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return sequencing.match_mistyped_plates(
        read_genotype_sheet(spark, folder, cfg), _inputs(spark, folder).s_plates, cfg.no_plate_label)


def dedupe_plate_labels(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return audits.dedupe_plate_labels(_inputs(spark, folder).s_plates, cfg)


# Photos and sequences ------------------------------------------------------------------------

def photo_manifest(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Copy commands for every collection photo; also written as a text file (one line each)."""
    ws = workspace(spark, folder, cfg)
    rows = snapshot(spark, f"{ws.folder}/photo_manifest", lambda: photos.photo_manifest(ws.inputs.field_sampling, cfg))
    if committed_attempt(spark, f"{ws.folder}/photo_manifest_text") is None:
        write_manifest(rows, "command", f"{ws.folder}/photo_manifest_text")
    return rows


def photo_urls(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return photos.photo_urls(workspace(spark, folder, cfg).collections(), cfg)


def reconcile_photos(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    inp = _inputs(spark, folder)
    return photos.reconcile_photos(inp.field_sampling, inp.photo_exif)


def read_field_export_csv(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Collection records from a headed CSV export: ``folder`` is the export file or a folder
    of its part files (not a folder of Parquet tables)."""
    use_utc(spark)
    return exports.read_field_export_csv(spark, folder)


def scan_photo_exif(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """GPS position, altitude and camera tags of every JPEG under ``folder`` (a photo folder,
    not a folder of Parquet tables)."""
    use_utc(spark)
    return photo_scan.scan_photo_exif(spark, folder)


def ellipsoid_distance(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return photos.ellipsoid_distance(workspace(spark, folder, cfg).positions())


def top_blast_hit(spark: SparkSession, folder: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return sequencing.top_blast_hit(_inputs(spark, folder).blast_hits)
