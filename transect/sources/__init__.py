"""Readers and writers: Parquet inputs, CSV and TSV exports, the genotyping sheet, photo EXIF
scans, saved snapshots and text manifests."""

from transect.sources.tables import SurveyInputs, read_table

__all__ = ["SurveyInputs", "read_table"]
