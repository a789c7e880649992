"""Follow samples from the field to the lab while their records arrive as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transect.functions import normalize_label, parse_utc_timestamp
from transect.schemas import INPUT_SCHEMAS
from transect.sources.snapshots import last_version, save_snapshot


def _arrivals(collections: DataFrame, isolations: DataFrame) -> DataFrame:
    """Records of both kinds in one form, by the sample they speak of: ``collected`` or ``inspected``
    holds the record, with its export row first, and the other one is null."""
    collected = collections.select(
        F.col("fulcrum_id").alias("sample"),
        F.struct("export_row", normalize_label(F.col("c_label")).alias("c_label"), F.col("created_by").alias("collection_by"),
                 parse_utc_timestamp(F.col("created_at")).alias("collection_datetime_UTC")).alias("collected"))
    inspected = isolations.select(
        F.col("c_label").alias("sample"), F.col("fulcrum_id").alias("inspection"), F.col("system_created_at").alias("first_at"),
        F.struct("export_row", "worms_on_sample").alias("inspected"))
    return collected.unionByName(inspected, allowMissingColumns=True).where("sample IS NOT NULL")


def _merged(arrivals: DataFrame) -> DataFrame:
    """One row per sample and inspection. Only smallest and largest values are kept, so neither the
    order of arrival nor a record that arrives twice makes a difference."""
    return arrivals.groupBy("sample", "inspection").agg(
        F.max("collected").alias("collected"), F.min("first_at").alias("first_at"), F.max("inspected").alias("inspected"))


def follow_samples(spark: SparkSession, collections: str, isolations: str, state: str) -> DataFrame:
    """Take in all records that arrived since the last call and return where every sample stands.

    ``collections`` and ``isolations`` are the Parquet tables, to which files may be added at any time;
    ``state`` is a folder that keeps how far they were read and the state reached. New records are
    first stored as they stream in, then merged with the last state into the next one. A call that
    was stopped anywhere is completed by the next one.
    """
    last = last_version(spark, f"{state}/samples")
    call = 0 if last is None else last + 1

    def stream(name: str, path: str) -> DataFrame:
        # A pattern matches a single file as well as a folder of files.
        folder, table = path.rstrip("/").rsplit("/", 1)
        return spark.readStream.schema(INPUT_SCHEMAS[name]).parquet(f"{folder}/{{{table}}}")

    arrivals = _arrivals(stream("field_sampling", collections), stream("isolations", isolations)).withColumn("call", F.lit(call))
    arrivals.writeStream.format("parquet").partitionBy("call").option("checkpointLocation", f"{state}/progress").trigger(
        availableNow=True).start(f"{state}/arrived").awaitTermination()
    known = spark.read.schema(arrivals.schema).parquet(f"{state}/arrived").where(F.col("call") == call).drop("call")
    if last is not None:
        known = known.unionByName(spark.read.parquet(f"{state}/samples/{last}/*"))
    return sample_status(spark.read.parquet(save_snapshot(_merged(known), f"{state}/samples/{call}")))


def sample_status(samples: DataFrame) -> DataFrame:
    """One row per collected sample: its newest record and what the lab has done with it so far."""
    found = samples.groupBy("sample").agg(
        F.max("collected").alias("collected"), F.count_distinct("inspection").alias("inspections"),
        F.min("first_at").alias("first_inspected_at"), F.max("inspected").alias("inspected"))
    return found.where("collected IS NOT NULL").select(
        F.col("sample").alias("fulcrum_id"), "collected.*", "inspections", "first_inspected_at", "inspected.worms_on_sample")
