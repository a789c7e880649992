"""Per-group breakdowns of the survey table: by substrate, collector, day, collection and isolator."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transect.functions import class_rank, hours_between
from transect.operators import stable_sort
from transect.plans.reports import representative_rows


def _yes():
    return F.col("worms_on_sample") == "Yes"


def altitude_gap_by_island(survey: DataFrame) -> DataFrame:
    """Terrain minus app altitude of representative rows per island, to spot bad heights."""
    rep = representative_rows(survey, ["collection_island", "altitude_method_diff"])
    diff = F.col("altitude_method_diff")
    return rep.groupBy("collection_island").agg(
        F.count(diff).cast("long").alias("collections"),
        F.avg(diff).alias("mean_diff"),
        F.avg(F.abs(diff)).alias("mean_abs_diff"),
        F.max(F.abs(diff)).alias("max_abs_diff"),
    )


OUTLIER_COLUMNS = [
    "collection_island", "collection_latitude", "collection_longitude", "altitude_method",
    "fulcrum_altitude", "geonames_altitude", "altitude_method_diff",
]


def island_altitude_outliers(
    survey: DataFrame, threshold_m: float, sea_value: float, island_levels: Sequence[str] = ()
) -> DataFrame:
    """Collections whose terrain and app altitudes differ by more than ``threshold_m`` metres,
    with their island and position, so staff can fix positions or heights by hand.

    One representative row per collection (the altitudes are collection-level); ``over_sea``
    marks positions the terrain grid places over the sea, a sign of a wrong position. Rows come
    by island (listed islands first, in order), largest gap first.
    """
    rep = representative_rows(survey, OUTLIER_COLUMNS)
    gap = F.abs(F.col("altitude_method_diff"))
    out = rep.where(gap > F.lit(threshold_m)).select(
        "collection_island", "collection_id", "collection_latitude", "collection_longitude",
        "altitude_method", "fulcrum_altitude", "geonames_altitude", "altitude_method_diff",
        (F.col("geonames_altitude") == F.lit(sea_value)).alias("over_sea"),
    )
    island = class_rank(F.col("collection_island"), island_levels)
    return stable_sort(out, [island, F.abs(F.col("altitude_method_diff"))], descending=[False, True],
                       tie=["collection_island", "collection_id"])


def substrate_outcomes(survey: DataFrame) -> DataFrame:
    """Collections per substrate and the percentage of them with nematodes."""
    rep = representative_rows(survey, ["substrate", "worms_on_sample"])
    per = rep.groupBy("substrate").agg(
        F.count(F.lit(1)).cast("long").alias("collections"),
        F.count_if(_yes()).cast("long").alias("with_nematodes"),
    ).withColumn("perc_with_nematodes", F.lit(100.0) * F.col("with_nematodes") / F.col("collections"))
    # Most sampled substrates first.
    return stable_sort(per, ["collections"], descending=[True], tie=["substrate"])


def collector_outcomes(survey: DataFrame) -> DataFrame:
    """Per collector: collections, collections with nematodes and genotyped plates."""
    rep = representative_rows(survey, ["collection_by", "worms_on_sample"])
    per = rep.groupBy("collection_by").agg(
        F.count(F.lit(1)).cast("long").alias("collections"),
        F.count_if(_yes()).cast("long").alias("with_nematodes"),
    )
    owner = rep.select(F.col("collection_id").alias("_cid"), F.col("collection_by").alias("_by"))
    plates = survey.where(
        F.col("collection_id").isNotNull() & F.col("isolation_id").isNotNull() & F.col("ITS2_pcr_product").isNotNull()
    ).select("collection_id", "isolation_id")
    genotyped = (
        plates.join(owner, F.col("collection_id") == F.col("_cid"), "inner")
        .select("_by", "isolation_id")
        .distinct()
        .groupBy("_by")
        .agg(F.count(F.lit(1)).cast("long").alias("genotyped_plates"))
    )
    out = per.join(genotyped, per["collection_by"].eqNullSafe(genotyped["_by"]), "left")
    return out.select(
        "collection_by", "collections", "with_nematodes",
        F.coalesce(F.col("genotyped_plates"), F.lit(0)).cast("long").alias("genotyped_plates"),
    )


def daily_collections(survey: DataFrame) -> DataFrame:
    """Collections and collections with nematodes per UTC day and island."""
    rep = representative_rows(survey, ["collection_date_UTC", "collection_island", "worms_on_sample"])
    per = rep.groupBy("collection_date_UTC", "collection_island").agg(
        F.count(F.lit(1)).cast("long").alias("collections"),
        F.count_if(_yes()).cast("long").alias("with_nematodes"),
    )
    return stable_sort(per, ["collection_date_UTC", "collection_island"])


def plates_per_collection(survey: DataFrame) -> DataFrame:
    """Per collection: survey rows, distinct plates and distinct isolation times (null counts)."""
    times = F.col("isolation_datetime_UTC")
    return (
        survey.where(F.col("collection_id").isNotNull())
        .groupBy("collection_id")
        .agg(
            F.count(F.lit(1)).cast("long").alias("rows"),
            F.count_distinct(F.col("isolation_id")).cast("long").alias("plates"),
            (F.count_distinct(times) + F.max(times.isNull().cast("int"))).cast("long").alias("isolation_times"),
        )
    )


def isolation_turnaround(survey: DataFrame) -> DataFrame:
    """Per isolator: isolations and hours from collection to isolation (mean and largest)."""
    rows = (
        survey.where(F.col("collection_id").isNotNull() & F.col("isolation_by").isNotNull())
        .select("collection_id", "isolation_by", "collection_datetime_UTC", "isolation_datetime_UTC")
        .distinct()
        .withColumn("_h", hours_between(F.col("isolation_datetime_UTC"), F.col("collection_datetime_UTC")))
    )
    return rows.groupBy("isolation_by").agg(
        F.count(F.lit(1)).cast("long").alias("isolations"),
        F.avg("_h").alias("mean_hours"),
        F.max("_h").alias("max_hours"),
    )
