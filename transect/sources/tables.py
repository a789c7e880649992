"""Parquet inputs of a survey, read with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from transect.schemas import INPUT_SCHEMAS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the declared schema of table ``name``.

    The schema is matched by column name, so extra columns in the files are ignored and Catalyst
    still prunes columns and pushes filters into the Parquet scan.
    """
    schema = INPUT_SCHEMAS[name]
    return spark.read.schema(schema).parquet(os.path.join(folder, f"{name}.parquet"))


class SurveyInputs:
    """Lazy access to the raw input tables of one survey folder.

    Each property returns a fresh DataFrame over the Parquet file, so a job reads only the
    columns it uses. ``elsewhere`` gives the Parquet path of tables that do not lie in the folder
    under their own name.
    """

    def __init__(self, spark: SparkSession, folder: str, elsewhere: dict[str, str] | None = None):
        self.spark = spark
        self.folder = folder
        self.elsewhere = elsewhere or {}

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(*self.paths([name]))

    @property
    def field_sampling(self) -> DataFrame:
        return self.table("field_sampling")

    @property
    def isolations(self) -> DataFrame:
        return self.table("isolations")

    @property
    def s_plates(self) -> DataFrame:
        return self.table("s_plates")

    @property
    def genotype_sheet(self) -> DataFrame:
        return self.table("genotype_sheet")

    @property
    def photo_exif(self) -> DataFrame:
        return self.table("photo_exif")

    @property
    def collection_altitudes(self) -> DataFrame:
        return self.table("collection_altitudes")

    @property
    def blast_hits(self) -> DataFrame:
        return self.table("blast_hits")

    @property
    def terrain_cells(self) -> DataFrame:
        return self.table("terrain_cells")

    def paths(self, names) -> list[str]:
        return [self.elsewhere.get(n) or os.path.join(self.folder, f"{n}.parquet") for n in names]


def previous_inputs(spark: SparkSession, folder: str) -> SurveyInputs:
    """The inputs of a folder's earlier export, whose tables are named ``previous_...``; both
    exports share the photo scan and the altitude lookup."""
    tables = ("field_sampling", "isolations", "s_plates", "genotype_sheet")
    return SurveyInputs(spark, folder, {t: os.path.join(folder, f"previous_{t}.parquet") for t in tables})
