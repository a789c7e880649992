"""DataFrame operators (``DataFrame -> DataFrame``) shared by the survey jobs."""

from transect.operators.components import connected_components
from transect.operators.counting import (
    add_group_count,
    distinct_with_null,
    repeated_key_count,
    row_changes,
    sorted_distinct_text,
)
from transect.operators.joins import balanced_outer_join, spread_join
from transect.operators.nearby import group_places, nearest_place
from transect.operators.ordering import (
    dedupe_keep_nulls,
    fill_forward,
    first_row_per_key,
    nearest_in_time,
    number_within_group,
    order_key,
    previous_in_order,
    running_count,
    stable_sort,
)
from transect.operators.regions import last_region
from transect.operators.spelling import closest_texts

__all__ = [
    "add_group_count",
    "balanced_outer_join",
    "closest_texts",
    "connected_components",
    "dedupe_keep_nulls",
    "distinct_with_null",
    "fill_forward",
    "first_row_per_key",
    "group_places",
    "last_region",
    "nearest_in_time",
    "nearest_place",
    "number_within_group",
    "order_key",
    "previous_in_order",
    "repeated_key_count",
    "row_changes",
    "running_count",
    "sorted_distinct_text",
    "spread_join",
    "stable_sort",
]
