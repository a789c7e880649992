"""Outcome classes of survey rows and the per-collection overview built on them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transect.config import DEFAULT_CONFIG, SurveyConfig
from transect.functions import class_rank, outcome_class
from transect.functions.chance import missed_share
from transect.operators import order_key, stable_sort


def with_outcome_class(survey: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add ``collection_type`` (the outcome class) and ``type_rank`` (its priority rank)."""
    cls = outcome_class(F.col("worms_on_sample"), F.col("ITS2_pcr_product"), F.col("species_id"), cfg.other_pcr_species)
    return survey.withColumn("collection_type", cls).withColumn(
        "type_rank", class_rank(F.col("collection_type"), cfg.class_priority)
    )


def classify_outcomes(survey: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every survey row with its outcome class from worm presence, PCR result and species."""
    cols = ["collection_id", "isolation_id", "worms_on_sample", "ITS2_pcr_product", "species_id"]
    return with_outcome_class(survey.select(*cols), cfg).drop("type_rank")


def flag_multiple_types(survey: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct (collection, class) pairs, flagged 'yes' when the collection has several classes.

    The window counts pairs per collection after ``distinct``, so a group holds at most one
    row per class, however many survey rows the collection has.
    """
    pairs = classify_outcomes(survey, cfg).select("collection_id", "collection_type").distinct()
    n = F.count(F.lit(1)).over(Window.partitionBy("collection_id"))
    return pairs.withColumn("multiple_type", F.when(n > 1, F.lit("yes")).otherwise(F.lit("no")))


def _best_class_per_pair(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Highest-priority class of each key (rank, then class text), leaving out non-nematode and
    null classes."""
    best = F.min_by(F.col("collection_type"), F.struct("type_rank", "collection_type"))
    return rows.groupBy(*keys).agg(best.alias("collection_type"))


def genotype_counts(survey: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct (collection, plate) pairs per genotype class, each under its best class."""
    rows = with_outcome_class(survey.select(
        "collection_id", "isolation_id", "worms_on_sample", "ITS2_pcr_product", "species_id"), cfg)
    rows = rows.where(
        F.col("collection_type").isNotNull() & ~F.col("collection_type").isin(list(cfg.non_nematode_classes))
    )
    best = _best_class_per_pair(rows, ["collection_id", "isolation_id"])
    return best.groupBy("collection_type").agg(F.count(F.lit(1)).cast("long").alias("n"))


def species_by_island(survey: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """``genotype_counts`` within each island value of the rows ('?' and null are values)."""
    rows = with_outcome_class(survey.select(
        "collection_island", "collection_id", "isolation_id", "worms_on_sample", "ITS2_pcr_product",
        "species_id"), cfg)
    rows = rows.where(
        F.col("collection_type").isNotNull() & ~F.col("collection_type").isin(list(cfg.non_nematode_classes))
    )
    best = _best_class_per_pair(rows, ["collection_island", "collection_id", "isolation_id"])
    return best.groupBy("collection_island", "collection_type").agg(F.count(F.lit(1)).cast("long").alias("n"))


def best_class_rows(survey: DataFrame, columns: Sequence[str], cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per non-null collection: its best class, rank, whether it has several classes, and
    ``columns`` from the best-class row with the earliest isolation, then smallest plate id.

    One grouped aggregate (combined map-side): the row is picked with ``min_by`` on
    (rank, class, isolation time, plate id), ties broken by the row's own values.
    """
    rows = with_outcome_class(
        survey.where(F.col("collection_id").isNotNull()).select(
            "collection_id", "isolation_id", "isolation_datetime_UTC", "worms_on_sample",
            "ITS2_pcr_product", "species_id", *columns),
        cfg,
    )
    value = F.struct(F.col("collection_type"), F.col("type_rank"), *[F.col(c) for c in columns])
    order = F.struct(
        F.col("type_rank"), F.col("collection_type"),
        order_key(["isolation_datetime_UTC", "isolation_id"]).alias("o"), value.alias("v"),
    )
    picked = rows.groupBy("collection_id").agg(
        F.min_by(value, order).alias("_best"),
        F.count_distinct(F.col("collection_type")).alias("_classes"),
    )
    return picked.select(
        "collection_id",
        F.col("_best.collection_type").alias("collection_type"),
        F.col("_best.type_rank").alias("type_rank"),
        F.when(F.col("_classes") > 1, F.lit("yes")).otherwise(F.lit("no")).alias("multiple_type"),
        *[F.col(f"_best.{c}").alias(c) for c in columns],
    )


def project_overview(survey: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per collection: best outcome class, several-classes flag, island and position."""
    return best_class_rows(survey, ["collection_island", "collection_longitude", "collection_latitude"], cfg)


def _class_shares(best: DataFrame, group: str, perc: str) -> DataFrame:
    counts = best.groupBy(group, "collection_type").agg(F.count(F.lit(1)).cast("long").alias("collections"))
    # One row per (group, class): the window runs over this small table only.
    total = F.sum("collections").over(Window.partitionBy(group)).cast("long")
    return counts.withColumn("total_collections", total).withColumn(
        perc, F.lit(100.0) * F.col("collections") / F.col("total_collections")
    )


def class_share_by_island(survey: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Share of each island's collections in each best class; off-list islands and classes
    become null only after the shares are computed."""
    shares = _class_shares(project_overview(survey, cfg), "collection_island", "perc_class_island")
    rank = class_rank(F.col("collection_type"), cfg.class_priority)
    out = shares.select(
        F.when(F.col("collection_island").isin(list(cfg.island_levels)), F.col("collection_island")).alias("collection_island"),
        F.when(rank <= len(cfg.class_priority), F.col("collection_type")).alias("collection_type"),
        "collections", "total_collections", "perc_class_island", rank.alias("_rank"),
    )
    # Islands in listed order (others last), each with its classes in priority order.
    island_rank = class_rank(F.col("collection_island"), cfg.island_levels)
    return stable_sort(out, [island_rank, "_rank"], tie=["collection_island", "collection_type"]).drop("_rank")


def class_share_by_location(survey: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Share of each trail or garden's collections in each best class (null location is a group)."""
    best = best_class_rows(survey, ["collection_location"], cfg)
    shares = _class_shares(best, "collection_location", "perc_class_location")
    rank = class_rank(F.col("collection_type"), cfg.class_priority)
    return stable_sort(shares, ["collection_location", rank], tie=["collection_type"]).select(
        "collection_location", "collection_type", "collections", "total_collections", "perc_class_location"
    )


def species_accumulation(survey: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """How many species a given number of an island's collections holds on average, over all choices.

    Species found in equally many collections count alike, so an island needs one term per such
    number and not per species.
    """
    best = project_overview(survey, cfg).select("collection_id", "collection_island")
    found = classify_outcomes(survey, cfg).where(
        F.col("collection_type").isNotNull() & ~F.col("collection_type").isin(list(cfg.non_species_classes)))
    held = (found.select("collection_id", "collection_type").distinct().join(best, "collection_id")
            .groupBy("collection_island", "collection_type").agg(F.count("*").alias("held"))
            .groupBy(F.col("collection_island").alias("_island"), "held").agg(F.count("*").alias("species")))
    sizes = best.groupBy("collection_island").agg(F.count("*").alias("total"))
    terms = sizes.join(held, F.col("collection_island").eqNullSafe(F.col("_island")), "left").na.fill(0, ["held", "species"])
    drawn = terms.withColumn("collections", F.explode(F.sequence(F.lit(1).cast("long"), "total")))
    seen = F.col("species") * (1 - missed_share("total", "held", "collections"))
    return drawn.groupBy("collection_island", "collections").agg(F.sum(seen).alias("expected_species"))
