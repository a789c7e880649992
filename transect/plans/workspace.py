"""Staged build of the survey table, shared by every job that reads it.

The survey table is built in stages (clean collections, linked positions, plate rows,
altitude rows, survey), and each stage is written as Parquet in a work folder keyed by a
fingerprint of the inputs, the parameters and the library code. Later stages and all reports
read the staged tables instead of recomputing the chain: this cuts lineage (a lost executor
recomputes one stage, not the whole build) and lets the balanced outer joins scan their inputs
more than once cheaply.
"""

from __future__ import annotations

import hashlib
import logging
import uuid
from functools import cached_property
from importlib import resources

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from transect.config import DEFAULT_CONFIG, SurveyConfig
from transect.plans import survey as steps
from transect.plans.cleaning import (
    clean_collections,
    clean_exif,
    clean_genotyping,
    clean_isolations,
)
from transect.schemas import SURVEY_TABLE
from transect.sources.snapshots import file_stamp, snapshot, work_root
from transect.sources.tables import SurveyInputs

log = logging.getLogger("transect")

SURVEY_INPUTS = (
    "field_sampling", "isolations", "s_plates", "genotype_sheet", "photo_exif", "collection_altitudes",
)


def _code_version() -> str:
    """Digest of the library's source, read through its loader so that it also works from a zip."""
    digest = hashlib.sha1()
    folders = [resources.files("transect")]
    while folders:
        for item in sorted(folders.pop().iterdir(), key=lambda i: i.name):
            if item.is_dir() and item.name != "llm":  # the corpus jobs build no survey
                folders.append(item)
            elif item.name.endswith(".py"):
                digest.update(item.name.encode())
                digest.update(item.read_bytes())
    return digest.hexdigest()


def _report(checks: dict[str, int]) -> None:
    """Log what cleaning lost, if anything."""
    if checks["unparsed_created_at"]:
        log.warning("%d collection records have a creation time that is not a UTC time", checks["unparsed_created_at"])
    if checks["records_with_extra_photos"]:
        log.warning("%d collection records list more than one photo; %d extra photo ids were dropped",
                    checks["records_with_extra_photos"], checks["extra_photo_ids"])


class SurveyWorkspace:
    """Builds (once) and serves the staged tables of one survey.

    ``root`` defaults to the session's work folder (see ``work_root``); tables for other
    inputs, parameters or code land in other sub-folders, so a stale stage is never read.
    """

    def __init__(self, inputs: SurveyInputs, cfg: SurveyConfig = DEFAULT_CONFIG, root: str | None = None):
        """``inputs`` is a ``SurveyInputs`` over a folder, or any object with the same table
        attributes holding DataFrames."""
        self.inputs = inputs
        self.spark = inputs.spark
        self.cfg = cfg
        self.root = (root or work_root(self.spark)).rstrip("/")

    @cached_property
    def fingerprint(self) -> str:
        """Key of the stage folder. Inputs given as DataFrames (no files to stamp) get a fresh
        key, so their stages are never shared."""
        if not hasattr(self.inputs, "paths"):
            return uuid.uuid4().hex[:20]
        digest = hashlib.sha1(_code_version().encode())
        digest.update(repr(self.cfg).encode())
        for path in self.inputs.paths(SURVEY_INPUTS):
            digest.update(file_stamp(self.spark, path).encode())
        return digest.hexdigest()[:20]

    @cached_property
    def terrain_key(self) -> str:
        """Key of the stages that also read the terrain grid. The survey's own key leaves the
        grid out (a new grid must not rebuild the survey), so these stages carry this key in
        their names and a new grid lands in new stages."""
        if not hasattr(self.inputs, "paths"):
            return uuid.uuid4().hex[:12]
        stamp = file_stamp(self.spark, self.inputs.paths(["terrain_cells"])[0])
        return hashlib.sha1(stamp.encode()).hexdigest()[:12]

    @property
    def folder(self) -> str:
        return f"{self.root}/survey-{self.fingerprint}"

    def stage(self, name: str, build, schema=None) -> DataFrame:
        return snapshot(self.spark, f"{self.folder}/{name}", build, schema)

    def isolations(self) -> DataFrame:
        return clean_isolations(self.inputs.isolations, self.cfg)

    def exif(self) -> DataFrame:
        return clean_exif(self.inputs.photo_exif)

    def genotyping(self) -> DataFrame:
        return clean_genotyping(self.inputs.genotype_sheet, self.cfg)

    def collections(self) -> DataFrame:
        """Cleaned collection records of the survey's collectors."""
        return self.numbered_collections().drop("_c_id")

    def numbered_collections(self) -> DataFrame:
        """``collections`` with a number of its own for each row, ``_c_id``. The build that writes them
        logs how many times could not be read and how many photo ids were dropped."""
        checks = []

        def build() -> DataFrame:
            checks.append(Observation())
            cleaned = clean_collections(self.inputs.field_sampling, self.cfg, checks[0])
            return cleaned.withColumn("_c_id", F.monotonically_increasing_id())

        table = self.stage("collections", build)
        for found in checks:
            _report(found.get)
        return table

    def positions(self) -> DataFrame:
        """Linked collections and isolations with resolved positions."""
        return self.stage(
            "positions",
            lambda: steps.link_positions(
                self.numbered_collections(), self.isolations(), clean_exif(self.inputs.photo_exif, ["latitude", "longitude"])
            ),
        )

    def plates(self) -> DataFrame:
        """Linked rows at plate grain, one row per plate label."""
        return self.stage("plates", lambda: steps.link_plate_rows(self.positions(), self.inputs.s_plates, self.cfg))

    def altitudes(self) -> DataFrame:
        """Plate rows joined to the saved altitude lookup, with islands and trails tagged."""
        return self.stage(
            "altitudes",
            lambda: steps.tag_regions(steps.attach_altitudes(self.plates(), self.inputs.collection_altitudes), self.cfg),
        )

    def survey(self) -> DataFrame:
        """The published 49-column survey table."""
        return self.stage(
            "survey",
            lambda: steps.assemble_survey(self.altitudes(), self.genotyping(), self.numbered_collections(), self.cfg),
            SURVEY_TABLE,
        )
