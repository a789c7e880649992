"""Sequence similarity hits of plates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transect.functions import trim_space
from transect.operators import closest_texts, first_row_per_key


def top_blast_hit(hits: DataFrame, order: str = "hit_row") -> DataFrame:
    """The first hit of each plate in file order (not the best score), whole row unchanged."""
    return first_row_per_key(hits, ["s_plate"], [order])


def merge_top_hits(survey: DataFrame, hits: DataFrame, order: str = "hit_row") -> DataFrame:
    """Every survey row with the columns of its plate's first hit, null where there is none.

    Plate ids are compared exactly. Rows without a plate skip the join, so they never meet in one
    task.
    """
    top = top_blast_hit(hits.where("s_plate IS NOT NULL"), order).drop(order)
    found = survey.where("isolation_id IS NOT NULL").join(top, F.col("isolation_id") == F.col("s_plate"), "left")
    return found.drop("s_plate").unionByName(survey.where("isolation_id IS NULL"), allowMissingColumns=True)


def audit_species_calls(sheet: DataFrame, hits: DataFrame) -> DataFrame:
    """Cleaned sheet rows whose hand-entered species is not that of the plate's first sequence hit.

    Genus and species are compared without regard to case. A genus may be shortened to its first
    letter and a full stop; ``sp.`` agrees with every species. Rows without a hit or without two
    words on both sides cannot be compared and are left out, as are those entered as no match.
    """
    top = top_blast_hit(hits).select("s_plate", "sseqid", "pident", "bitscore", "stitle")
    both = sheet.select("s_label", "species_id", "notes").join(top, F.col("s_label") == F.col("s_plate")).withColumns({
        name: F.split(trim_space(F.lower(F.col(column))), r"\s+") for name, column in (("typed", "species_id"), ("found", "stitle"))})
    genus, found_genus = F.get("typed", F.lit(0)), F.get("found", F.lit(0))
    species, found_species = F.get("typed", F.lit(1)), F.get("found", F.lit(1))
    same_genus = (genus == found_genus) | (genus.rlike(r"^\p{L}\.\z") & found_genus.startswith(F.substring(genus, 1, 1)))
    same_species = (species == found_species) | (species == "sp.") | (found_species == "sp.")
    comparable = (F.size("typed") > 1) & (F.size("found") > 1) & ~((genus == "no") & species.startswith("match"))
    return both.where(comparable & ~(same_genus & same_species)).select(
        "s_label", "species_id", "notes", "sseqid", "pident", "bitscore", "stitle")


def match_mistyped_plates(sheet: DataFrame, plates: DataFrame, no_plate_label: str) -> DataFrame:
    """Sheet labels that match no plate, each with the plate labels it was probably meant to be.

    ``sheet`` holds cleaned cells. Only plates without a sheet row of their own are considered: a
    mistyped label leaves its plate without one.
    """
    typed = sheet.where("s_label IS NOT NULL").groupBy(F.col("s_label").alias("text")).agg(F.count("*").alias("sheet_rows"))
    known = plates.where(F.col("s_label") != no_plate_label).select(F.col("s_label").alias("text")).distinct()
    near = closest_texts(typed.join(known, "text", "left_anti"), known.join(typed, "text", "left_anti"))
    return near.join(typed, "text").select(
        F.col("text").alias("sheet_label"), F.col("candidate").alias("plate_label"), "distance", "sheet_rows")
