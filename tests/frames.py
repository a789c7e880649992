"""Helpers to build small input tables with the declared schemas."""

from __future__ import annotations

from pyspark.sql import SparkSession

from transect.schemas import INPUT_SCHEMAS


def table(spark: SparkSession, name: str, rows: list[dict]):
    """A DataFrame of table ``name`` from dicts; unnamed columns are null."""
    schema = INPUT_SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


class FrameInputs:
    """Input tables given as DataFrames (the same attributes as ``SurveyInputs``)."""

    def __init__(self, spark: SparkSession, **frames):
        self.spark = spark
        for name, schema in INPUT_SCHEMAS.items():
            setattr(self, name, frames.get(name, spark.createDataFrame([], schema)))
