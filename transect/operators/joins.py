"""Outer joins that stay balanced when one key (or the null key) holds much of a table.

Spark sends every row with a null key to one task, though such rows match nothing, and adaptive
execution can split a hot key of an outer join only on the side whose rows are all kept. So:

* a row without a key is dealt out by a hash of its other columns (``spread_join``) or not at all
  (``balanced_outer_join``);
* a full join is a left join from the side where a key may be hot, plus an anti join for what the
  other side has alone (``balanced_outer_join``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def spread_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, how: str = "left") -> DataFrame:
    """``left`` joined with ``right`` where ``left_key = right_key``; null never matches.

    ``how`` is ``"left"`` or ``"left_anti"``. A left join keeps both key columns, unless they have
    the same name.
    """
    others = [c for c in left.columns if c != left_key]
    spread = F.when(F.col(left_key).isNull(), F.xxhash64(*others)).otherwise(F.lit(0))
    keyed = right.withColumns({"_key": F.col(right_key), "_spread_key": F.col(right_key).isNull().cast("long")})
    if left_key == right_key:
        keyed = keyed.drop(right_key)
    on = (F.col(left_key) == F.col("_key")) & (F.col("_spread") == F.col("_spread_key"))
    return left.withColumn("_spread", spread).join(keyed, on, how).drop("_spread", "_key", "_spread_key")


def _same_key(left_key: str, right_key: str) -> Column:
    """Join condition on two keys that are not null.

    They are compared as structs. With plain columns Spark would not deal out anew the rows that were
    just made distinct by key, and it splits a hot key only where a join stands straight above its
    shuffles; it would also filter a side by what it knows of the other, and so shuffle it twice.
    """
    return F.struct(F.col(left_key).alias("key")) == F.struct(F.col(right_key).alias("key"))


def balanced_outer_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    how: str = "full",
) -> DataFrame:
    """``left <how> JOIN right ON left_key = right_key`` where null never matches.

    ``how`` is ``"left"`` (a key may hold much of either side) or ``"full"`` (of the left side).
    Column names of the two sides must not clash, except that ``left_key`` and ``right_key`` may be
    the same name, in which case the result has one key column holding whichever side's value is
    present (as a natural join would).

    Rows without a key are not shuffled. The side whose unmatched rows are kept goes into two joins
    that deal it out alike, so Spark shuffles it once for both. Each side is read several times and
    should be a written table or cheap.
    """
    if how not in ("left", "full"):
        raise ValueError(f"unsupported join type: {how}")
    key = right_key
    if left_key == right_key:
        key = "_key"
        right = right.withColumnRenamed(right_key, key)
    keyed_left, keyed_right = left.where(F.col(left_key).isNotNull()), right.where(F.col(key).isNotNull())
    joined = keyed_left.join(keyed_right, _same_key(left_key, key), "inner" if how == "left" else "left")
    if left_key == right_key:
        joined = joined.drop(key)

    def alone(side: DataFrame, side_key: str, other: DataFrame, other_key: str) -> DataFrame:
        """Rows without a partner; a hot key of the other side arrives as one row per task."""
        keys = other.select(F.col(other_key).alias("_other")).distinct()
        return side.join(keys, _same_key(side_key, "_other"), "left_anti")

    parts = [left.where(F.col(left_key).isNull())]
    if how == "left":
        parts.append(alone(keyed_left, left_key, keyed_right, key))
    else:
        rest = alone(keyed_right, key, keyed_left, left_key).unionByName(right.where(F.col(key).isNull()))
        parts.append(rest if key == right_key else rest.withColumnRenamed(key, right_key))
    for part in parts:
        joined = joined.unionByName(part, allowMissingColumns=True)
    return joined
