"""Counting operators: group sizes, distinct counts, repeated keys and id lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def add_group_count(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Attach to every row the number of rows sharing its key values (null is one value).

    Counted with a grouped aggregate (combined map-side) and joined back, instead of a window
    over the key, which would put a hot key's rows in one task. The join is an inner equi-join,
    so AQE may split a hot key across tasks.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    renamed = counts.select(*[F.col(k).alias(f"_g_{k}") for k in keys], name)
    cond = [df[k].eqNullSafe(renamed[f"_g_{k}"]) for k in keys]
    return df.join(renamed, cond, "inner").drop(*[f"_g_{k}" for k in keys])


def distinct_with_null(df: DataFrame, column: str) -> DataFrame:
    """One row: distinct values counting null as one value, and distinct non-null values."""
    c = F.col(column)
    non_null = F.count_distinct(c)
    has_null = F.max(c.isNull().cast("int"))
    return df.agg(
        (non_null + F.coalesce(has_null, F.lit(0))).cast("long").alias("distinct_with_null"),
        non_null.cast("long").alias("distinct_non_null"),
    )


def repeated_key_count(df: DataFrame, key: str, name: str = "repeated_keys") -> DataFrame:
    """One row: how many key values (null included) occur on more than one row; 0 when none."""
    sizes = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return sizes.agg(F.count_if(F.col("_n") > 1).cast("long").alias(name))


def sorted_distinct_text(
    df: DataFrame,
    column: str,
    sep: str = ",",
    null_text: str | None = None,
) -> DataFrame:
    """One row with ``n`` (distinct values) and ``ids``: the values in ascending order, joined.

    With ``null_text`` a null value is written as that text and placed last (and counted);
    otherwise nulls are left out. Distinct values are found by a grouped aggregate first, so
    only the distinct values ever meet in the final task, which builds the one output text.
    """
    values = df.select(F.col(column).alias("_v")).distinct()
    non_null = F.array_sort(F.collect_list(F.col("_v")))
    any_null = F.max(F.col("_v").isNull().cast("int")) == 1
    text = F.array_join(non_null, sep)
    n = F.count("_v")
    if null_text is not None:
        text = F.when(
            any_null,
            F.when(F.size(non_null) > 0, F.concat(text, F.lit(sep), F.lit(null_text))).otherwise(F.lit(null_text)),
        ).otherwise(text)
        n = n + F.when(any_null, 1).otherwise(0)
    return values.agg(n.cast("long").alias("n"), F.coalesce(text, F.lit("")).alias("ids"))


def row_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows whose number of copies differs between ``old`` and ``new`` (same columns): one row
    per distinct changed row, with ``change`` ('added' or 'removed') and ``copies`` (how many
    more or fewer copies ``new`` holds). A changed row shows as one removed and one added row.

    A weighted union grouped on every column: copies are summed map-side, so a row repeated a
    third of the table never gathers in one task, and null equals null as in set operations.
    """
    cols = new.columns
    both = new.select(*cols, F.lit(1).alias("_w")).unionByName(old.select(*cols, F.lit(-1).alias("_w")))
    net = both.groupBy(*cols).agg(F.sum("_w").alias("_net")).where(F.col("_net") != 0)
    change = F.when(F.col("_net") > 0, F.lit("added")).otherwise(F.lit("removed"))
    return net.select(change.alias("change"), F.abs(F.col("_net")).cast("long").alias("copies"), *cols)
