"""The texts that a mistyped text was probably meant to be."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transect.sources.snapshots import written

#: Characters that may be inserted, deleted or replaced.
MOST_EDITS = 2
#: Texts up to this length meet by patterns, longer ones by unchanged pieces.
SHORT = 18
#: Stands for a replaced character; no label contains it.
GAP = "\uffff"


def _patterns(texts: DataFrame, edits: int) -> DataFrame:
    """What is left of each text after up to ``edits`` of its characters became a gap or were removed,
    with the number of each."""
    before, after = "substring(p, 1, at - 1)", "substring(p, at + 1)"
    changed = f"array(concat({before}, '{GAP}', {after}), concat({before}, {after}))"
    places = "filter(sequence(0, char_length(p)), at -> at > 0)"
    # A text's patterns are made within its row, so that only different ones leave it.
    found = texts.withColumn("latest", F.array("text")).withColumn("all", F.col("latest"))
    for _ in range(edits):
        found = found.withColumn("latest", F.expr(
            f"array_distinct(flatten(flatten(transform(latest, p -> transform({places}, at -> {changed})))))"))
        found = found.withColumn("all", F.concat("all", "latest"))
    return found.select("text", F.explode(F.array_distinct("all")).alias("pattern")).select(
        "text", "pattern", F.expr(f"char_length(pattern) - char_length(replace(pattern, '{GAP}', ''))").alias("gaps"),
        F.expr("char_length(text) - char_length(pattern)").alias("removed"))


def _short_pairs(texts: DataFrame, candidates: DataFrame, edits: int) -> DataFrame:
    """Texts and candidates that share a pattern within the edits allowed: each gap replaces a
    character in both, each removal is a character that one has and the other has not."""
    mine = _patterns(texts, edits).withColumn("other_removed", F.explode(F.expr(f"sequence(0, {edits} - gaps - removed)")))
    theirs = _patterns(candidates, edits).select(
        F.col("text").alias("candidate"), "pattern", "gaps", F.col("removed").alias("other_removed"))
    return mine.join(theirs, ["pattern", "gaps", "other_removed"]).select("text", "candidate")


def _long_pairs(texts: DataFrame, candidates: DataFrame, edits: int) -> DataFrame:
    """Texts and candidates that share a piece: of one piece more than edits, one is unchanged and has
    moved by the number of edits at most."""
    pieces = edits + 1

    def start(length: str, piece: str) -> Column:
        return F.expr(f"CAST({length} * {piece} DIV {pieces} AS INT)")

    piece = F.explode(F.expr(f"sequence(0, {edits})"))
    theirs = candidates.select(F.col("text").alias("candidate"), F.char_length("text").alias("length"), piece.alias("piece"))
    theirs = theirs.select("candidate", "length", "piece", F.substring(
        "candidate", start("length", "piece") + 1, start("length", "(piece + 1)") - start("length", "piece")).alias("part"))
    moves = f"sequence(-{edits}, {edits})"
    mine = texts.withColumn("length", F.explode(F.expr(f"transform({moves}, d -> char_length(text) + d)")))
    mine = mine.withColumn("piece", piece).withColumn("moved", F.explode(F.expr(moves)))
    begin = start("length", "piece") + F.col("moved")
    mine = mine.where(begin >= 0).select("text", "length", "piece", F.substring(
        "text", begin + 1, start("length", "(piece + 1)") - start("length", "piece")).alias("part"))
    return mine.distinct().join(theirs, ["length", "piece", "part"]).select("text", "candidate")


def _within(texts: DataFrame, candidates: DataFrame, edits: int) -> DataFrame:
    """The pairs at most ``edits`` apart that are closest for their text."""
    length = F.char_length("text")
    # Lengths overlap by the edits allowed, so that every pair falls into one of the two ways.
    pairs = _short_pairs(texts.where(length <= SHORT), candidates.where(length <= SHORT), edits).union(
        _long_pairs(texts.where(length > SHORT - edits), candidates.where(length > SHORT - edits), edits))
    near = pairs.withColumn("distance", F.levenshtein("text", "candidate", edits)).where("distance >= 0").distinct()
    return near.withColumn("least", F.min("distance").over(Window.partitionBy("text"))).where("distance = least").drop("least")


def closest_texts(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """``text``, ``candidate`` and ``distance`` for the candidates closest to each text.

    Both inputs have a column ``text``; repeats and nulls make no difference. The distance is the
    number of characters to insert, delete or replace. Texts without a candidate within
    ``MOST_EDITS`` give no row; all candidates at the smallest distance give one each.

    No text is compared with all candidates: only texts that share a pattern or a piece meet, and
    each pair within the distance does. A further edit is tried only for texts that found nothing with
    fewer, as numbered labels have hundreds of others two edits away.
    """
    open_, theirs = (written(df.select("text").where("text IS NOT NULL").distinct(), "texts") for df in (texts, candidates))
    found = []
    for edits in range(1, MOST_EDITS + 1):
        found.append(written(_within(open_, theirs, edits), "closest_texts"))
        open_ = open_.join(found[-1].select("text").distinct(), "text", "left_anti")
    return reduce(DataFrame.union, found)
