"""Bring a saved survey table up to date with a newer export, rebuilding only what it touches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transect.operators import number_within_group, row_changes
from transect.plans import survey as steps
from transect.plans.workspace import SurveyWorkspace
from transect.schemas import SURVEY_TABLE
from transect.sources.snapshots import written


def _number(text: str) -> Column:
    """A number for an id or label; null stays null. Following changes by numbers moves a fraction of
    the bytes. Should two texts share one, both count as touched, which rebuilds more but not otherwise."""
    return F.when(F.col(text).isNotNull(), F.xxhash64(text))


def _marks(rows: DataFrame, key: str, links: list[str]) -> DataFrame:
    """One narrow row per record: a digest of its values and its place among the records of its key,
    which copies share. The export's row numbers count only through that place."""
    values = [F.col(c) for c in rows.columns if c != "export_row"]
    # The digest passes over nulls, so it also takes which values are null.
    digest = F.xxhash64(*[v.isNull() for v in values], *values)
    marks = rows.select(key, *links, "export_row", digest.alias("digest"))
    placed = number_within_group(
        marks.where(F.col(key).isNotNull()), [key], ["export_row", "digest"], "export_row", name="place", ties=True)
    # Records without a key have no first one, so only their copies are counted.
    alone = marks.where(F.col(key).isNull()).groupBy(key, *links, "export_row", "digest").agg((-F.count("*")).alias("place"))
    return placed.unionByName(alone).drop("export_row")


def changed_keys(old: DataFrame, new: DataFrame, key: str, links: list[str]) -> DataFrame:
    """Values of ``key`` and ``links`` of records that were added, edited, removed or put in another
    order within their key."""
    return row_changes(_marks(old, key, links), _marks(new, key, links)).select(key, *links).distinct()


def _keys(*columns: DataFrame) -> DataFrame:
    """The different values, other than null, of tables of one column."""
    all_keys = columns[0].toDF("key")
    for c in columns[1:]:
        all_keys = all_keys.union(c.toDF("key"))
    return all_keys.where("key IS NOT NULL").distinct()


def _with(rows: DataFrame, column: str, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows whose ``column`` is among ``keys``, or (``left_anti``) is not. A text is looked up by its number."""
    value = _number(column) if rows.schema[column].dataType.simpleString() == "string" else F.col(column)
    return rows.join(keys, value == F.col("key"), how)


def _needed(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Rows whose ``column`` is among ``keys``, and those without a value, which may belong to anything."""
    return _with(rows, column, keys).unionByName(rows.where(F.col(column).isNull()))


def update_survey(old: SurveyWorkspace, new: SurveyWorkspace) -> DataFrame:
    """The survey table of ``new``, made from the saved one of ``old``; both use the same photo scan,
    altitude lookup and parameters.

    A survey row belongs to its plate label or, without one, to its collection label. Changes are
    followed from the records to these labels: through an inspection to all its plates and its
    collection, through a collection to all its inspections. Rows of labels never reached are
    carried over, the others are linked anew from the newer export's records. Collections are
    compared after cleaning, so a stuck-sensor flag that changes with the record before counts too.
    """
    cfg = new.cfg

    def collections(ws: SurveyWorkspace) -> DataFrame:
        return ws.collections().withColumns({c: _number(c) for c in ("fulcrum_id", "c_label")})

    def isolations(ws: SurveyWorkspace) -> DataFrame:
        return ws.isolations().withColumns({c: _number(c) for c in ("isolation_id", "c_label_id")})

    def plates(ws: SurveyWorkspace) -> DataFrame:
        label = F.when(F.col("s_label") != cfg.no_plate_label, F.col("s_label"))
        return ws.inputs.s_plates.where(F.col("created_by").isin(list(cfg.isolators))).select(
            "fulcrum_id", "fulcrum_parent_id", label.alias("s_label"), "export_row").withColumns(
                {c: _number(c) for c in ("fulcrum_parent_id", "s_label")})

    changed_collections = written(changed_keys(collections(old), collections(new), "fulcrum_id", ["c_label"]), "changed_collections")
    changed_isolations = written(changed_keys(isolations(old), isolations(new), "isolation_id", ["c_label_id"]), "changed_isolations")
    changed_plates = written(changed_keys(plates(old), plates(new), "s_label", ["fulcrum_parent_id"]), "changed_plates")
    sheet = row_changes(old.genotyping(), new.genotyping()).select(_number("s_label"))

    # Records of the earlier export that are no longer the same are among the changed ones.
    touched = _keys(changed_collections.select("fulcrum_id"), changed_isolations.select("c_label_id"))
    inspections = written(_keys(
        changed_isolations.select("isolation_id"), changed_plates.select("fulcrum_parent_id"),
        _with(isolations(new), "c_label_id", touched).select("isolation_id")), "touched_isolations")
    inspected = _with(isolations(new), "isolation_id", inspections).select("c_label_id")
    labels = written(_keys(
        changed_plates.select("s_label"), sheet, _with(plates(new), "fulcrum_parent_id", inspections).select("s_label")), "touched_plates")
    places = written(_keys(changed_collections.select("c_label"), _with(
        collections(new), "fulcrum_id", _keys(touched, inspected)).select("c_label")), "touched_collections")

    # Every record that shares a touched label is needed, changed or not.
    whole = written(_keys(_with(collections(new), "c_label", places).select("fulcrum_id")), "whole_collections")
    parents = written(_keys(
        _with(isolations(new), "c_label_id", whole).select("isolation_id"),
        _with(plates(new), "s_label", labels).select("fulcrum_parent_id")), "needed_isolations")
    some_isolations = written(_needed(new.isolations(), "isolation_id", parents), "updated_isolations")
    some_collections = written(_needed(new.numbered_collections(), "fulcrum_id", _keys(
        whole, some_isolations.select(_number("c_label_id")))), "updated_collections")
    positions = written(steps.link_positions(some_collections, some_isolations, new.exif().select(
        "sample_photo", "latitude", "longitude")), "updated_positions")
    some_plates = _needed(new.inputs.s_plates, "fulcrum_parent_id", parents)
    linked = written(steps.link_plate_rows(positions, some_plates, cfg), "updated_plates")

    def part(rows: DataFrame, plate: str, collection: str, how: str) -> DataFrame:
        """The rows of touched labels (``left_semi``) or all others (``left_anti``)."""
        return _with(rows.where(F.col(plate).isNotNull()), plate, labels, how).unionByName(
            _with(rows.where(F.col(plate).isNull()), collection, places, how))

    altitudes = written(steps.tag_regions(steps.attach_altitudes(
        part(linked, "s_label", "c_label", "left_semi"), new.inputs.collection_altitudes), cfg), "updated_altitudes")
    rebuilt = steps.assemble_survey(altitudes, _with(new.genotyping(), "s_label", labels), some_collections, cfg)
    carried = part(old.survey(), "isolation_id", "collection_id", "left_anti")
    return new.stage(f"updated-{old.fingerprint}", lambda: carried.unionByName(rebuilt), SURVEY_TABLE)
