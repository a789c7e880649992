"""Outcome classes of survey rows and their priority."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def outcome_class(worms: Column, pcr: Column, species: Column, other_species: Sequence[str]) -> Column:
    """Outcome class from worm presence, PCR result and species; the first matching rule wins.

    Missing worm presence (a genotyping row without a collection) gives null.
    """
    return (
        F.when(worms.isNull(), F.lit(None).cast("string"))
        .when(worms.isin("No", "?"), F.lit("No Nematode"))
        .when(worms == "Tracks", F.lit("Tracks only"))
        .when((worms == "Yes") & pcr.isNull(), F.lit("Not genotyped"))
        .when((worms == "Yes") & (pcr == 0), F.lit("PCR -"))
        .when(species.isNull() | species.isin(list(other_species)), F.lit("Other PCR +"))
        .otherwise(species)
    )


def class_rank(cls: Column, priority: Sequence[str]) -> Column:
    """Rank 1..n of a class in the priority list; any other class (or null) ranks n + 1."""
    position = F.array_position(F.array(*[F.lit(p) for p in priority]), cls)
    return F.when(position > 0, position.cast("int")).otherwise(F.lit(len(priority) + 1))
