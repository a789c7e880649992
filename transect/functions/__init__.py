"""Column expressions (``Column -> Column``) used by the survey jobs.

All of them are built from ``pyspark.sql.functions`` so they run inside whole-stage code
generation; only ``geodesic_distance_m`` runs Python (Arrow-batched NumPy).
"""

from transect.functions.classify import class_rank, outcome_class
from transect.functions.geo import (
    box_name,
    geodesic_distance_m,
    grid_cell,
    haversine_m,
    in_box,
)
from transect.functions.text import (
    blank_to_null,
    extra_photo_count,
    first_photo,
    format_share_percent,
    normalize_label,
    number_with_unit,
    plain_number,
    photo_id_from_path,
    slugify,
    trim_space,
)
from transect.functions.temperature import nan_to_null, repair_fahrenheit
from transect.functions.time import hours_between, parse_utc_timestamp, utc_date

__all__ = [
    "blank_to_null",
    "box_name",
    "class_rank",
    "extra_photo_count",
    "first_photo",
    "format_share_percent",
    "geodesic_distance_m",
    "grid_cell",
    "haversine_m",
    "hours_between",
    "in_box",
    "nan_to_null",
    "normalize_label",
    "number_with_unit",
    "plain_number",
    "outcome_class",
    "parse_utc_timestamp",
    "photo_id_from_path",
    "repair_fahrenheit",
    "slugify",
    "trim_space",
    "utc_date",
]
