"""Intermediate tables and running totals shared by the jobs of this package."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transect.sources.snapshots import save_snapshot, work_root


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the cluster's shared checkpoint folder and read back.

    Later steps then start from files that every executor reaches, whichever executor is lost.
    """
    spark = df.sparkSession
    return spark.read.parquet(save_snapshot(df, f"{work_root(spark)}/llm/{name}"))


def with_running_total(
    df: DataFrame, groups: list[str], key: Column, amount: Column, name: str, block_rows: int = 1000
) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the group's earlier rows, in a fixed shuffled order.

    Rows are ordered by a hash of ``key`` (rows with one key: in no fixed order). The order is cut
    into blocks of about ``block_rows`` rows by the hash's leading bits; sums run within a block
    and are shifted by the totals of the group's earlier blocks, so no group meets in one task.
    ``groups`` must hold no nulls. ``df`` is read twice and should be a written table or cheap.
    """
    bits = max(1, (df.count() // block_rows).bit_length())
    rows = (df.withColumn("_order", F.xxhash64(key, F.lit(name)))
            .withColumn("_block", F.shiftrightunsigned("_order", 64 - bits))
            .withColumn("_amount", amount))
    blocks = rows.groupBy(*groups, "_block").agg(F.sum("_amount").alias("_total"))
    earlier_blocks = Window.partitionBy(*groups).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        *groups, "_block", F.coalesce(F.sum("_total").over(earlier_blocks), F.lit(0)).alias("_before"))
    earlier_rows = (Window.partitionBy(*groups, "_block").orderBy("_order")
                    .rowsBetween(Window.unboundedPreceding, -1))
    return (rows.join(blocks, [*groups, "_block"])
            .withColumn(name, F.col("_before") + F.coalesce(F.sum("_amount").over(earlier_rows), F.lit(0)))
            .select(*df.columns, name))


def packed_columns(docs: DataFrame, used: list[str]) -> tuple[DataFrame, list[Column]]:
    """``docs`` with all columns but ``used`` in one column, so that added names cannot clash,
    and the expressions that restore the original columns."""
    others = [c for c in docs.columns if c not in used]
    packed = docs.select(*used, F.struct(*others).alias("_others") if others else F.lit(None).alias("_others"))
    return packed, [F.col(c) if c in used else F.col("_others")[c].alias(c) for c in docs.columns]
