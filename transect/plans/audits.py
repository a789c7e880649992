"""Duplicate audits of the raw exports, for staff to fix at the source.

Audits read raw values (no upper-casing, no trimming, no sentinel rule), so ``c-1`` and ``C-1``
differ and repeated ``no plates`` labels count. A null key is one key value. Group sizes are
counted with grouped aggregates and joined back, so a hot key never sits in one task.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transect.config import DEFAULT_CONFIG, SurveyConfig
from transect.operators import dedupe_keep_nulls, repeated_key_count
from transect.plans.cleaning import read_genotype_cells
from transect.sources.snapshots import written

log = logging.getLogger("transect")


def _collectors(raw: DataFrame, cfg: SurveyConfig) -> DataFrame:
    return raw.where(F.col("created_by").isin(list(cfg.collectors)))


def _isolators(raw: DataFrame, cfg: SurveyConfig) -> DataFrame:
    return raw.where(F.col("created_by").isin(list(cfg.isolators)))


def _sharing_rows(rows: DataFrame, key: str, n: str, audit: str, valid: Column | None = None) -> DataFrame:
    """Rows whose ``key`` another row shares, with the number of rows ``n``; null is one key.

    The repeated keys are counted once and written: their number is logged, 0 included, and the rows
    are found by joining them.
    """
    keys = rows.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias(n)).where(F.col(n) > 1)
    keys = written(keys if valid is None else keys.where(valid), "repeated_keys")
    log.warning("%s: %d repeated keys", audit, keys.count())
    return rows.join(keys, F.col(key).eqNullSafe(F.col("_key"))).drop("_key")


def audit_collection_labels(field_sampling: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Collection records of the survey's collectors whose raw label another record shares."""
    rows = _collectors(field_sampling, cfg).select("export_row", "fulcrum_id", "c_label", "created_by", "created_at")
    return _sharing_rows(rows, "c_label", "n", "collection_labels")


def _isolation_rows(isolations: DataFrame, cfg: SurveyConfig) -> DataFrame:
    return _isolators(isolations, cfg).select("export_row", "fulcrum_id", "c_label", "created_by", "worms_on_sample")


ISOLATION_COUNTS = ["export_row", "fulcrum_id", "c_label", "created_by", "worms_on_sample",
                    "distinct_fulcrum_id_count", "distinct_c_label_count"]


def audit_isolation_ids(isolations: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Isolation records of the survey's isolators whose record id appears more than once."""
    rows = _isolation_rows(isolations, cfg)
    found = _sharing_rows(rows, "fulcrum_id", "distinct_fulcrum_id_count", "isolation_ids")
    return _with_count_in(found, rows, "c_label", "distinct_c_label_count").select(*ISOLATION_COUNTS)


def audit_repeat_isolations(isolations: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Isolation records pointing at a collection that another isolation also points at."""
    rows = _isolation_rows(isolations, cfg)
    found = _sharing_rows(rows, "c_label", "distinct_c_label_count", "repeat_isolations")
    return _with_count_in(found, rows, "fulcrum_id", "distinct_fulcrum_id_count").select(*ISOLATION_COUNTS)


def _with_count_in(found: DataFrame, rows: DataFrame, key: str, n: str) -> DataFrame:
    """Add to each row found how many of all ``rows`` share its ``key``."""
    counts = rows.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias(n))
    return found.join(counts, F.col(key).eqNullSafe(F.col("_key"))).drop("_key")


def audit_plate_labels(s_plates: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Plate records of the survey's isolators whose raw plate label is shared."""
    rows = _isolators(s_plates, cfg).select("export_row", "fulcrum_id", "fulcrum_parent_id", "s_label", "created_by")
    return _sharing_rows(rows, "s_label", "n", "plate_labels")


def _sheet_rows(genotype_sheet: DataFrame, cfg: SurveyConfig) -> DataFrame:
    return read_genotype_cells(genotype_sheet, cfg).where(F.col("s_label").isNotNull())


def audit_genotyping_labels(genotype_sheet: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Genotyping rows whose valid plate label appears on more than one row."""
    rows = _sheet_rows(genotype_sheet, cfg).select(
        "s_label", "species_id", "lysis_date", "pcr_date", "ITS2_pcr_product", "notes"
    )
    return _sharing_rows(rows, "s_label", "n", "genotyping_labels", F.col("_key").contains(cfg.plate_label_marker))


def dedupe_plate_labels(s_plates: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """First plate record (by export row) per label, and every record without a label."""
    rows = _isolators(s_plates, cfg).select("export_row", "fulcrum_id", "fulcrum_parent_id", "s_label", "created_by")
    rows = rows.withColumn("s_label", F.when(F.col("s_label") != F.lit(cfg.no_plate_label), F.col("s_label")))
    return dedupe_keep_nulls(rows, "s_label", ["export_row"])


def audit_summary(
    field_sampling: DataFrame,
    isolations: DataFrame,
    s_plates: DataFrame,
    genotype_sheet: DataFrame,
    cfg: SurveyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """One row per audit: how many distinct key values repeat (0 when the export is clean)."""
    sheet = _sheet_rows(genotype_sheet, cfg)
    parts = {
        "collection_labels": repeated_key_count(_collectors(field_sampling, cfg), "c_label"),
        "isolation_ids": repeated_key_count(_isolators(isolations, cfg), "fulcrum_id"),
        "repeat_isolations": repeated_key_count(_isolators(isolations, cfg), "c_label"),
        "plate_labels": repeated_key_count(_isolators(s_plates, cfg), "s_label"),
        # A repeated sheet label counts only when it is a valid plate label.
        "genotyping_labels": sheet.groupBy("s_label").agg(F.count(F.lit(1)).alias("_n")).agg(
            F.count_if((F.col("_n") > 1) & F.col("s_label").contains(cfg.plate_label_marker))
            .cast("long").alias("repeated_keys")
        ),
    }
    frames = [df.select(F.lit(name).alias("audit"), "repeated_keys") for name, df in parts.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
