"""Which box of a large region table holds a point."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transect.operators.joins import spread_join

EDGES = ("min_lon", "min_lat", "max_lon", "max_lat")
#: A box is indexed in cells of at least this share of its longer side.
CELLS_PER_SIDE = 8
#: Cells are never smaller than two to this power, in degrees.
SMALLEST_CELL = -24
#: Boxes are indexed up to this many degrees from zero.
FURTHEST = 1024.0
CELL = ["level", "x", "y"]


def _present(value: Column) -> Column:
    return value.isNotNull() & ~F.isnan(value)


def _indexed(regions: DataFrame) -> DataFrame:
    """Every cell that a box touches: cells it fills (``filled``) and cells it fills in part."""
    valid = reduce(Column.__and__, [_present(F.col(e)) for e in EDGES])
    boxes = regions.where(valid & (F.col("min_lon") <= F.col("max_lon")) & (F.col("min_lat") <= F.col("max_lat")))
    west, south = (F.greatest(F.col(e), F.lit(-FURTHEST)) for e in EDGES[:2])
    east, north = (F.least(F.col(e), F.lit(FURTHEST)) for e in EDGES[2:])
    longest = F.greatest(east - west, north - south) / CELLS_PER_SIDE
    boxes = boxes.withColumn("level", F.greatest(F.ceil(F.log2(longest)).cast("int"), F.lit(SMALLEST_CELL)))
    cell = F.pow(F.lit(2.0), F.col("level"))
    boxes = boxes.where((west <= east) & (south <= north)).withColumn(
        "x", F.explode(F.sequence(F.floor(west / cell), F.floor(east / cell))))
    boxes = boxes.withColumn("y", F.explode(F.sequence(F.floor(south / cell), F.floor(north / cell))))
    x, y = F.col("x"), F.col("y")
    return boxes.withColumn(
        "filled", (x * cell >= F.col("min_lon")) & ((x + 1) * cell <= F.col("max_lon"))
        & (y * cell >= F.col("min_lat")) & ((y + 1) * cell <= F.col("max_lat")))


def last_region(points: DataFrame, regions: DataFrame, lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    """Add ``region_id``: the largest id among the boxes that hold a point, edges included.

    ``regions`` has ``region_id`` (a whole number) and the edges ``min_lon``, ``min_lat``,
    ``max_lon`` and ``max_lat`` in degrees, for any number of boxes of any sizes. A box with a
    missing edge holds nothing; a point outside all boxes or without a coordinate gets null.

    Boxes are indexed in a grid whose cells suit their size, so points and boxes meet by equality of
    cells. Of the boxes that fill a cell only the largest id is kept, and boxes that fill it in part
    only if their id is larger still, so where thousands overlap a point still meets a few. Each
    different position is looked up once.
    """
    cells = _indexed(regions)
    levels = sorted(r.level for r in cells.select("level").distinct().collect())
    if not levels:
        return points.withColumn("region_id", F.lit(None).cast(regions.schema["region_id"].dataType))
    filled = cells.where("filled").groupBy(*CELL).agg(F.max("region_id").alias("filled_by"))
    partly = cells.where("NOT filled").join(filled, CELL, "left").where("filled_by IS NULL OR region_id > filled_by")
    boxes = partly.select(*CELL, "region_id", *EDGES).unionByName(
        filled.withColumnRenamed("filled_by", "region_id"), allowMissingColumns=True)

    x, y = F.col(lon).cast("double"), F.col(lat).cast("double")
    at = F.when(_present(x) & _present(y), F.struct(x.alias("lon"), y.alias("lat")))
    points = points.withColumn("_at", at)
    cell = F.pow(F.lit(2.0), F.col("level"))
    wanted = (points.select("_at").where("_at IS NOT NULL").distinct()
              .withColumn("level", F.explode(F.array(*[F.lit(level) for level in levels])))
              .withColumn("x", F.floor(F.col("_at.lon") / cell)).withColumn("y", F.floor(F.col("_at.lat") / cell)))
    inside = F.col("_at.lon").between(F.col("min_lon"), F.col("max_lon")) & F.col("_at.lat").between(
        F.col("min_lat"), F.col("max_lat"))
    found = wanted.join(boxes, CELL).where(F.col("min_lon").isNull() | inside).groupBy("_at").agg(
        F.max("region_id").alias("region_id"))
    return spread_join(points, found, "_at", "_at").select(*[c for c in points.columns if c != "_at"], "region_id")
