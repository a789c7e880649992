"""Photo jobs: renaming manifest, public links, and app-to-photo position distances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transect.config import DEFAULT_CONFIG, SurveyConfig
from transect.functions import geodesic_distance_m, normalize_label, slugify, trim_space
from transect.operators import number_within_group


def photo_manifest(field_sampling: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """One copy command per collection photo, renaming it to label, substrate slug and number.

    Photos are numbered from 1 within a label, by export row then position in the photo list;
    the numbering is split into export-row blocks so a label with very many photos still
    spreads over many tasks.
    """
    rows = field_sampling.where(
        F.col("created_by").isin(list(cfg.collectors)) & F.col("c_label").isNotNull()
    ).select(
        normalize_label(F.col("c_label")).alias("c_label"), "export_row", "substrate",
        F.posexplode(F.split(F.col("sample_photo"), ",", -1)).alias("_pos", "_piece"),
    )
    photos = rows.withColumn("photo_id", trim_space(F.col("_piece"))).where(F.col("photo_id") != "")
    numbered = number_within_group(
        photos, ["c_label"], ["export_row", "_pos"], block_of="export_row", block_rows=cfg.order_block_rows
    )
    command = F.concat(
        F.lit(f"cp {cfg.photo_source_dir}"), F.col("photo_id"), F.lit(".jpg "),
        F.lit(cfg.photo_target_dir), F.col("c_label"), F.lit("."), slugify(F.col("substrate")),
        F.lit("."), F.col("n").cast("string"), F.lit(".jpg"),
    )
    return numbered.select("c_label", "photo_id", "n", command.alias("command"))


def photo_urls(collections: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Photo file name and public photo and thumbnail links of each cleaned collection."""
    rows = collections.where(F.col("c_label").isNotNull())
    base = F.lit(cfg.photo_base_url)
    return rows.select(
        "c_label",
        F.concat(F.col("c_label"), F.lit("."), slugify(F.col("substrate")), F.lit(".1.jpg")).alias("photo"),
        F.concat(base, F.col("c_label"), F.lit(".jpg")).alias("photo_url"),
        F.concat(base, F.col("c_label"), F.lit(".thumb.jpg")).alias("photo_url_thumb"),
    )


def reconcile_photos(field_sampling: DataFrame, photo_exif: DataFrame) -> DataFrame:
    """Photo ids on which records and photo files disagree, with the numbers of both.

    ``problem`` is 'no file' (named by a record only), 'no record' (a file only) or 'extension'
    (named and present, but no file ends in lower-case ``.jpg``, so the survey finds no position).
    """
    ids = F.filter(F.transform(F.split("sample_photo", ",", -1), trim_space), lambda photo: photo != "")
    named = field_sampling.select(
        F.explode(F.array_distinct(ids)).alias("photo_id"), F.lit(1).alias("record"), F.lit(0).alias("file"), F.lit(False).alias("found"))
    file_name = F.substring_index("SourceFile", "/", -1)
    photo_id = F.regexp_replace(file_name, r"(?i)\.jpg\z", "")
    files = photo_exif.where("SourceFile IS NOT NULL").select(
        photo_id.alias("photo_id"), F.lit(0).alias("record"), F.lit(1).alias("file"),
        (file_name == F.concat(photo_id, F.lit(".jpg"))).alias("found"))
    counts = named.unionByName(files).groupBy("photo_id").agg(
        F.sum("record").alias("records"), F.sum("file").alias("files"), F.bool_or("found").alias("found"))
    problem = F.when(F.col("files") == 0, "no file").when(F.col("records") == 0, "no record").when(~F.col("found"), "extension")
    return counts.select("photo_id", problem.alias("problem"), "records", "files").where("problem IS NOT NULL")


def ellipsoid_distance(positions: DataFrame) -> DataFrame:
    """WGS84 ellipsoid distance between app and photo positions of photo-located rows."""
    rows = positions.where(F.col("collection_lat_long_method") == "photo")
    dist = geodesic_distance_m(
        F.col("collection_fulcrum_longitude"), F.col("collection_fulcrum_latitude"),
        F.col("collection_longitude"), F.col("collection_latitude"),
    )
    return rows.select("fulcrum_id", "isolation_id", dist.alias("distance_m"))
