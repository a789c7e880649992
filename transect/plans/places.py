"""Where collections lie: sampling sites, gaps between them, missing positions and map tiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transect.config import DEFAULT_CONFIG, SurveyConfig
from transect.functions import grid_cell
from transect.operators import group_places, nearest_in_time, nearest_place, spread_join
from transect.plans.survey import with_positions
from transect.sources.snapshots import written

LAT, LON = "collection_latitude", "collection_longitude"
#: Web map zoom levels; the deepest has tiles of some 150 metres.
DEEPEST_ZOOM = 18


def _placed() -> Column:
    """True for rows with both coordinates."""
    return F.col(LAT).isNotNull() & F.col(LON).isNotNull() & ~F.isnan(LAT) & ~F.isnan(LON)


def sampling_sites(positions: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every collection point with the site it belongs to: points within ``site_distance_m`` of each
    other, directly or through others.

    A site is named by the position of its southernmost, then westernmost point.
    """
    points = positions.where(_placed()).select("c_label", LAT, LON).distinct()
    at = F.struct(F.col(LON).cast("double").alias("lon"), F.col(LAT).cast("double").alias("lat"))
    placed = written(points.withColumn("at", at).join(group_places(points, LON, LAT, cfg.site_distance_m), "at").drop("at"),
                     "placed_points")
    sites = placed.groupBy("place").agg(
        F.min(F.struct(LAT, LON)).alias("site"), F.count_distinct("c_label").alias("site_collections"))
    return placed.join(sites, "place").select(
        "c_label", LAT, LON, F.col("site")[LAT].alias("site_latitude"), F.col("site")[LON].alias("site_longitude"), "site_collections")


def sampling_gaps(positions: DataFrame, terrain: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every cell of the terrain grid with its number of collections and the distance from its centre
    to the nearest collection, in this cell or any other (null if nothing was collected anywhere)."""
    n = cfg.terrain_cells_per_degree
    points = written(positions.where(_placed()).select("c_label", LAT, LON).distinct(), "collection_points")
    sampled = points.groupBy(grid_cell(F.col(LAT), n).alias("lat_cell"), grid_cell(F.col(LON), n).alias("lon_cell")).agg(
        F.count_distinct("c_label").alias("collections"))
    cells = terrain.withColumns({f"{name}itude": (F.col(f"{short}_cell") + 0.5) / float(n)
                                 for name, short in (("lat", "lat"), ("long", "lon"))})
    nearest = nearest_place(cells, points.withColumnsRenamed({LAT: "latitude", LON: "longitude"}), "longitude", "latitude")
    distances = nearest.select(F.col("at.lat").alias("latitude"), F.col("at.lon").alias("longitude"), F.col("metres").alias("nearest_metres"))
    return cells.join(sampled, ["lat_cell", "lon_cell"], "left").join(distances, ["latitude", "longitude"], "left").select(
        "cell_id", "latitude", "longitude", "elevation", F.coalesce("collections", F.lit(0)).alias("collections"), "nearest_metres")


def suggest_missing_positions(collections: DataFrame, exif: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """A position for each labelled record without one: that of the same collector's record nearest in
    time, the earlier one if two are equally near.

    Records of one collector at one time are reduced to one row first (the smallest export row
    gives the position), so that neither a busy collector nor a shared time fills a task.
    """
    rows = with_positions(collections, exif).select(
        "export_row", "fulcrum_id", "c_label", "collection_by", "collection_datetime_UTC", LAT, LON)
    missing = F.col("c_label").isNotNull() & ~_placed()
    donor = F.when(_placed(), F.struct("export_row", LAT, LON))
    moments = written(
        rows.where("collection_by IS NOT NULL AND collection_datetime_UTC IS NOT NULL")
        .groupBy("collection_by", "collection_datetime_UTC").agg(F.min(donor).alias("donor"), F.max(missing).alias("wanted")), "moments")
    nearest = nearest_in_time(moments, "collection_by", "collection_datetime_UTC", "donor", cfg.order_block_rows).where("wanted")
    moment = F.struct("collection_by", "collection_datetime_UTC")
    known = F.col("collection_by").isNotNull() & F.col("collection_datetime_UTC").isNotNull()
    open_ = rows.where(missing).withColumn("moment", F.when(known, moment))
    found = spread_join(open_, nearest.select(moment.alias("moment"), "nearest"), "moment", "moment")
    gap = F.abs(F.unix_seconds("collection_datetime_UTC") - F.unix_seconds("nearest.at"))
    return found.select(
        "export_row", "fulcrum_id", "c_label", "collection_by", "collection_datetime_UTC",
        F.col(f"nearest.value.{LAT}").alias("suggested_latitude"), F.col(f"nearest.value.{LON}").alias("suggested_longitude"),
        F.col("nearest.value.export_row").alias("from_export_row"), gap.alias("gap_seconds"))


def overview_map_tiles(overview: DataFrame) -> DataFrame:
    """Collections per outcome class and web map tile at every zoom level, with their mean position.

    Collections are summed in the smallest tiles first; a tile of any other level adds up those
    within it, so the rows are counted once and not per level.
    """
    lat, lon, across = F.col(LAT), F.col(LON), float(2**DEEPEST_ZOOM)
    # Decimals add up alike in any order of rows.
    lat_sum, lon_sum = F.sum(lat.cast("decimal(18,15)")), F.sum(lon.cast("decimal(18,15)"))
    phi = F.radians(lat)
    on_map = _placed() & (lat > -85) & (lat < 85) & (lon >= -180) & (lon < 180)
    smallest = overview.where(on_map).groupBy(
        F.floor((lon + 180) / 360 * across).alias("x"),
        F.floor((1 - F.log(F.tan(phi) + 1 / F.cos(phi)) / F.pi()) / 2 * across).alias("y"), "collection_type",
    ).agg(F.count("*").alias("n"), lat_sum.alias("lat_sum"), lon_sum.alias("lon_sum"))
    levels = smallest.withColumn("zoom", F.explode(F.expr(f"sequence(0, {DEEPEST_ZOOM})")))
    tile = {f"tile_{k}": F.expr(f"shiftright({k}, {DEEPEST_ZOOM} - zoom)") for k in "xy"}
    n = F.sum("n")
    return levels.withColumns(tile).groupBy("zoom", *tile, "collection_type").agg(
        n.alias("collections"), *[(F.sum(total).cast("double") / n).alias(name)
                                  for total, name in (("lat_sum", "latitude"), ("lon_sum", "longitude"))])
