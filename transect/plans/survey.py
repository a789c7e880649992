"""Linking jobs that build the survey table: collections ⟷ isolations ⟷ plates ⟷ genotypes.

Each step is a DataFrame -> DataFrame function; ``SurveyWorkspace`` runs them in order and
writes each result before the next step reads it. The steps carry every column the survey
needs plus the export row of each source (``_c_row``, ``_i_row``, ``_p_row``), which defines
"first" when a plate label repeats. What only describes a collection stays behind: linked rows name
their collection by ``_c_id``, and the last step adds the description.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transect.config import DEFAULT_CONFIG, SurveyConfig
from transect.functions import box_name, grid_cell, haversine_m, normalize_label
from transect.operators import balanced_outer_join, dedupe_keep_nulls, row_changes, spread_join
from transect.plans.cleaning import clean_isolations, read_genotype_cells
from transect.schemas import SURVEY_COLUMNS, SURVEY_TABLE
from transect.sources.tables import SurveyInputs

POSITION_COLUMNS = [
    "fulcrum_id", "c_label", "isolation_id", "collection_by", "isolation_by", "worms_on_sample",
    "collection_latitude", "collection_longitude", "collection_fulcrum_latitude",
    "collection_fulcrum_longitude", "collection_lat_long_method",
    "collection_lat_long_method_diff", "fulcrum_altitude",
]

# What linking needs of a collection. Copies of a record may differ in the stuck-sensor flag, which
# then decides which of them is first.
LINKING_COLUMNS = [
    "fulcrum_id", "c_label", "collection_by", "latitude", "longitude", "gps_altitude", "sample_photo",
    "flag_ambient_temperature_run", "export_row", "_c_id",
]

ALTITUDE_COLUMNS = [
    "c_label", "isolation_id", "s_label", "collection_lat_long_method", "collection_latitude",
    "collection_longitude", "fulcrum_altitude", "geonames_altitude", "altitude",
    "altitude_method", "altitude_method_diff",
]


def with_positions(collections: DataFrame, exif: DataFrame) -> DataFrame:
    """Add each collection's resolved position, its method and its distance from the app's position.

    The photo position wins over the app position when the photo has a latitude; latitude and
    longitude fall back independently.
    """
    photos = exif.select(
        "sample_photo", F.col("latitude").alias("_photo_lat"), F.col("longitude").alias("_photo_lon")
    )
    located = spread_join(collections, photos, "sample_photo", "sample_photo")
    photo = F.col("_photo_lat").isNotNull()
    method = F.when(photo, F.lit("photo")).otherwise(F.lit("fulcrum"))
    lat = F.coalesce(F.col("_photo_lat"), F.col("latitude"))
    lon = F.coalesce(F.col("_photo_lon"), F.col("longitude"))
    return (
        located.withColumn("collection_lat_long_method", method)
        .withColumn("collection_latitude", lat)
        .withColumn("collection_longitude", lon)
        .withColumn(
            "collection_lat_long_method_diff",
            F.when(photo, haversine_m(lon, lat, F.col("longitude"), F.col("latitude"))),
        )
        .drop("_photo_lat", "_photo_lon")
    )


def link_positions(collections: DataFrame, isolations: DataFrame, exif: DataFrame) -> DataFrame:
    """Kept collections with their kept isolations and resolved positions, without descriptions.

    ``collections`` has a unique ``_c_id`` per row. Isolations whose collection is not kept, and
    collections without a label, are dropped.
    """
    labelled = collections.where(F.col("c_label").isNotNull()).select(*LINKING_COLUMNS)
    located = with_positions(labelled, exif).drop("sample_photo").withColumnRenamed("export_row", "_c_row")
    i = isolations.withColumnRenamed("export_row", "_i_row")
    linked = balanced_outer_join(located, i, "fulcrum_id", "c_label_id", how="left").drop("c_label_id")
    return linked.withColumn("worms_on_sample", F.coalesce(F.col("worms_on_sample"), F.lit("?"))).withColumnsRenamed({
        "latitude": "collection_fulcrum_latitude",
        "longitude": "collection_fulcrum_longitude",
        "gps_altitude": "fulcrum_altitude",
    })


def link_plate_rows(positions: DataFrame, plates_raw: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Plates of the survey's isolators attached to linked rows, one row per plate label.

    The "no plates" sentinel becomes null. The first row of a repeated label wins, by plate,
    isolation, then collection export row (nulls last); rows without a label all stay.
    """
    label = F.when(F.col("s_label") != F.lit(cfg.no_plate_label), F.col("s_label"))
    plates = plates_raw.where(F.col("created_by").isin(list(cfg.isolators))).select(
        "fulcrum_parent_id", label.alias("s_label"), F.col("export_row").alias("_p_row"),
        F.when(label.isNull(), F.col("fulcrum_id")).alias("_p_id"),
    )
    joined = balanced_outer_join(
        plates, positions.drop("fulcrum_id"), "fulcrum_parent_id", "isolation_id", how="full").drop("fulcrum_parent_id")
    # A row without a label is identified by its plate's record id and the export rows of isolation and collection.
    order = ["_p_row", "_i_row", "_c_row"]
    return dedupe_keep_nulls(joined, "s_label", order, row_id=["_p_id", "_i_row", "_c_row"]).drop("_p_id")


def attach_altitudes(linked: DataFrame, altitudes: DataFrame) -> DataFrame:
    """Inner join with the saved altitude lookup on label and exact position (null equals null),
    then choose the terrain height or the app altitude per row.

    Repeated lookup rows multiply rows; rows without a lookup row are dropped.
    """
    lookup = altitudes.select(
        F.col("c_label").alias("_a_label"),
        F.col("collection_latitude").alias("_a_lat"),
        F.col("collection_longitude").alias("_a_lon"),
        "geonames_altitude",
    )
    rows = linked.where(F.col("c_label").isNotNull())
    cond = (
        (rows["c_label"] == lookup["_a_label"])
        & rows["collection_latitude"].eqNullSafe(lookup["_a_lat"])
        & rows["collection_longitude"].eqNullSafe(lookup["_a_lon"])
    )
    joined = rows.join(lookup, cond, "inner").drop(
        "_a_label", "_a_lat", "_a_lon", "_p_row", "_i_row", "_c_row")
    terrain = (F.col("collection_lat_long_method") == "photo") | F.col("fulcrum_altitude").isNull()
    return (
        joined.withColumn("altitude_method_diff", F.col("geonames_altitude") - F.col("fulcrum_altitude"))
        .withColumn("altitude_method", F.when(terrain, F.lit("geonames")).otherwise(F.lit("fulcrum")))
        .withColumn(
            "altitude",
            F.when(terrain, F.col("geonames_altitude")).otherwise(F.col("fulcrum_altitude")),
        )
    )


def tag_regions(df: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG, lon: str = "collection_longitude",
                lat: str = "collection_latitude") -> DataFrame:
    """Add ``collection_island`` ('?' when none) and ``collection_location`` (null when none)."""
    return df.withColumn(
        "collection_island", box_name(F.col(lon), F.col(lat), cfg.island_boxes, cfg.island_default)
    ).withColumn("collection_location", box_name(F.col(lon), F.col(lat), cfg.location_boxes, None))


def assemble_survey(
    altitude_rows: DataFrame, genotyping: DataFrame, collections: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Full-join region-tagged altitude rows with the genotyping sheet on plate label, add what
    describes the collections (found by ``_c_id``), and publish the 49 columns.

    Repeated sheet labels multiply rows; sheet rows that match no plate survive with only their
    sheet columns set.
    """
    tagged = altitude_rows.drop("isolation_id")
    joined = balanced_outer_join(genotyping, tagged, "s_label", "s_label", how="full")
    rows = joined.withColumnsRenamed({"c_label": "collection_id", "s_label": "isolation_id"})
    described = collections.select("_c_id", *[c for c in collections.columns if c in SURVEY_COLUMNS and c not in rows.columns])
    return (
        spread_join(rows, described, "_c_id", "_c_id")
        .withColumn("project_id", F.lit(cfg.project_id))
        .select(*SURVEY_COLUMNS)
    )


def resolve_collection_positions(steps) -> DataFrame:
    """Linked isolations and collections with their chosen position and its gap to the app's.

    ``steps`` is a ``SurveyWorkspace``, which serves the staged linking steps.
    """
    return steps.positions().select(*POSITION_COLUMNS)


def link_plates(steps) -> DataFrame:
    """Linked rows at plate grain: positions plus the plate label."""
    records = steps.numbered_collections().select("_c_id", "fulcrum_id")
    return spread_join(steps.plates(), records, "_c_id", "_c_id").select(*POSITION_COLUMNS, "s_label")


def resolve_altitudes(steps) -> DataFrame:
    """Linked plate rows with terrain height from the saved lookup and the chosen altitude."""
    return steps.altitudes().select(*ALTITUDE_COLUMNS)


def orphan_isolations(steps) -> DataFrame:
    """Kept isolations that point at no kept, labelled collection (dropped from the survey)."""
    iso = steps.isolations()
    keys = steps.collections().where(F.col("c_label").isNotNull()).select(F.col("fulcrum_id").alias("_k")).distinct()
    matched_none = iso.where(F.col("c_label_id").isNotNull()).join(
        keys, F.col("c_label_id") == F.col("_k"), "left_anti"
    )
    out = matched_none.unionByName(iso.where(F.col("c_label_id").isNull()))
    return out.select("export_row", "isolation_id", "c_label_id", "isolation_by", "worms_on_sample")


def plates_without_isolation(inputs: SurveyInputs, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Plate records of the survey's isolators whose parent isolation is missing or not kept."""
    plates = inputs.s_plates.where(F.col("created_by").isin(list(cfg.isolators)))
    keys = clean_isolations(inputs.isolations, cfg).select(F.col("isolation_id").alias("_k")).distinct()
    matched_none = plates.where(F.col("fulcrum_parent_id").isNotNull()).join(
        keys, F.col("fulcrum_parent_id") == F.col("_k"), "left_anti"
    )
    out = matched_none.unionByName(plates.where(F.col("fulcrum_parent_id").isNull()))
    return out.select("export_row", "fulcrum_id", "fulcrum_parent_id", "s_label", "created_by")


def stale_altitude_lookup(steps) -> DataFrame:
    """Linked rows dropped because the saved altitude lookup has no row for label and position."""
    rows = steps.plates().where(F.col("c_label").isNotNull())
    lookup = steps.inputs.collection_altitudes.select(
        F.col("c_label").alias("_a_label"),
        F.col("collection_latitude").alias("_a_lat"),
        F.col("collection_longitude").alias("_a_lon"),
    ).distinct()
    cond = (
        (rows["c_label"] == lookup["_a_label"])
        & rows["collection_latitude"].eqNullSafe(lookup["_a_lat"])
        & rows["collection_longitude"].eqNullSafe(lookup["_a_lon"])
    )
    return rows.join(lookup, cond, "left_anti").select(
        "c_label", "isolation_id", "s_label", "collection_latitude", "collection_longitude"
    )


def unmatched_genotypes(steps) -> DataFrame:
    """Cleaned genotyping rows whose plate label matches no plate kept in the linked rows."""
    keys = steps.altitudes().where(F.col("s_label").isNotNull()).select(F.col("s_label").alias("_k")).distinct()
    return steps.genotyping().join(keys, F.col("s_label") == F.col("_k"), "left_anti")


def lookup_terrain_heights(points: DataFrame, terrain: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Terrain height for each distinct (c_label, latitude, longitude); nulls count as values.

    The cell of a point is floor(degrees * cells_per_degree) on both axes, joined to the grid
    by equality. A point with both coordinates but no cell is over the sea; a point missing a
    coordinate has no height. Coordinates pass through unchanged, so later exact joins match.
    """
    distinct_points = points.select("c_label", "collection_latitude", "collection_longitude").distinct()
    n = cfg.terrain_cells_per_degree
    cells = distinct_points.withColumn("_lat_cell", grid_cell(F.col("collection_latitude"), n)).withColumn(
        "_lon_cell", grid_cell(F.col("collection_longitude"), n)
    )
    grid = terrain.select(
        F.col("lat_cell").alias("_g_lat"), F.col("lon_cell").alias("_g_lon"), "elevation"
    )
    joined = cells.join(
        grid, (F.col("_lat_cell") == F.col("_g_lat")) & (F.col("_lon_cell") == F.col("_g_lon")), "left"
    )
    present = F.col("collection_latitude").isNotNull() & F.col("collection_longitude").isNotNull()
    height = F.when(present, F.coalesce(F.col("elevation"), F.lit(cfg.terrain_sea_value)))
    return joined.select(
        "c_label", "collection_latitude", "collection_longitude", height.alias("geonames_altitude")
    )


def build_altitude_lookup(steps) -> DataFrame:
    """Terrain heights for every resolved collection position (as a lazy plan)."""
    return lookup_terrain_heights(steps.positions(), steps.inputs.terrain_cells, steps.cfg)


def survey_on_lookup(steps, fresh_lookup: DataFrame) -> DataFrame:
    """The survey table with ``fresh_lookup`` (see ``build_altitude_lookup``) in place of the saved
    altitude lookup. Both stages are written under the key of the terrain grid."""
    altitudes = steps.stage(
        f"refreshed_altitudes-{steps.terrain_key}",
        lambda: tag_regions(attach_altitudes(steps.plates(), fresh_lookup), steps.cfg),
    )
    return steps.stage(
        f"refreshed_survey-{steps.terrain_key}",
        lambda: assemble_survey(altitudes, steps.genotyping(), steps.numbered_collections(), steps.cfg),
        SURVEY_TABLE,
    )


def audit_sheet_collections(steps) -> DataFrame:
    """Genotyping sheet rows whose typed collection label is not that of the plate's collection.

    Letter case makes no difference; rows without a known plate or collection are left out.
    """
    sheet = read_genotype_cells(steps.inputs.genotype_sheet, steps.cfg).select(
        "s_label", F.col("c_label").alias("sheet_c_label")).where("s_label IS NOT NULL AND sheet_c_label IS NOT NULL")
    plates = steps.plates().select("s_label", "c_label", "isolation_by").where("s_label IS NOT NULL")
    return sheet.join(plates, "s_label").where(
        normalize_label(F.col("sheet_c_label")) != normalize_label(F.col("c_label"))
    ).select("s_label", "sheet_c_label", "c_label", "isolation_by")


def altitude_refresh_changes(steps, fresh_lookup: DataFrame) -> DataFrame:
    """Survey rows that change when the saved altitude lookup is replaced by ``fresh_lookup``
    (such as ``build_altitude_lookup``): rows dropped for a stale lookup come back, and
    heights that moved show as a removed and an added row. Review this before publishing a
    survey built on the new lookup.
    """
    return row_changes(steps.survey(), survey_on_lookup(steps, fresh_lookup))
