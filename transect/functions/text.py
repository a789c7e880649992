"""Text helpers: labels, photo ids, null tokens, slugs and report formatting."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_label(label: Column) -> Column:
    """Collection labels are compared in upper case (``c-1`` and ``C-1`` are one label)."""
    return F.upper(label)


def first_photo(photos: Column) -> Column:
    """The first id of a comma-separated photo list (the text before the first comma)."""
    return F.substring_index(photos, ",", 1)


def extra_photo_count(photos: Column) -> Column:
    """How many ids follow the first one in a comma-separated list; empty pieces count."""
    return F.when(photos.isNull(), F.lit(0)).otherwise(F.size(F.split(photos, ",", -1)) - 1)


def trim_space(text: Column) -> Column:
    """Remove surrounding white space (blanks, tabs and line breaks), unlike ``trim``."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def blank_to_null(text: Column, tokens: Iterable[str]) -> Column:
    """Trim a cell, then map the given missing-value tokens (exact, case-sensitive) to null."""
    trimmed = trim_space(text)
    return F.when(trimmed.isin(list(tokens)), F.lit(None).cast("string")).otherwise(trimmed)


# A plain decimal number, optionally signed, optionally with an exponent.
_NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def plain_number(text: Column) -> Column:
    """Text that is a decimal number and nothing else as a double, else null (also for ``NaN``)."""
    return F.when(text.rlike(rf"^{_NUMBER}\z"), text.try_cast("double"))


def number_with_unit(text: Column, unit: str) -> Column:
    """The number in text of the form ``<number> <unit>`` and nothing else, else null."""
    pattern = rf"^({_NUMBER}) {unit}\z"
    return F.when(text.rlike(pattern), F.regexp_extract(text, pattern, 1).try_cast("double"))


def photo_id_from_path(path: Column) -> Column:
    """File name of a photo path without its directory and without a trailing lower-case .jpg."""
    return F.regexp_replace(F.substring_index(path, "/", -1), r"\.jpg\z", "")


def slugify(text: Column, missing: str = "NA") -> Column:
    """Lower-case text with every character that is not a Unicode letter or digit as ``_``."""
    slug = F.regexp_replace(F.lower(text), r"[^\p{L}\p{Nd}]", "_")
    return F.coalesce(slug, F.lit(missing))


def format_share_percent(share: Column) -> Column:
    """A share as a percentage with one decimal, rounded half to even, e.g. ``12.5%``."""
    return F.concat(F.bround(share * 100.0, 1).cast("string"), F.lit("%"))
