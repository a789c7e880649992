"""Order-dependent operators written to scale: no global single-partition window.

"First", "previous" and "number within group" all follow an explicit order given by columns.
Each operator pre-aggregates before shuffling or splits the order into blocks, so a hot key
(or a hot bucket of time) never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ColumnLike = str | Column


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def order_key(order: Sequence[ColumnLike], nulls_last: bool = True) -> Column:
    """A struct that sorts like ``ORDER BY order... ASC NULLS LAST`` (or NULLS FIRST).

    Struct comparison puts null fields first, so each column is preceded by its null flag.
    """
    parts = []
    for i, c in enumerate(order):
        c = _col(c)
        flag = c.isNull() if nulls_last else c.isNotNull()
        parts += [flag.alias(f"n{i}"), c.alias(f"v{i}")]
    return F.struct(*parts)


def stable_sort(
    df: DataFrame,
    keys: Sequence[ColumnLike],
    descending: Sequence[bool] | None = None,
    tie: Sequence[ColumnLike] = (),
) -> DataFrame:
    """Rows ordered by ``keys`` (ascending unless flagged in ``descending``), missing values
    last, then by ``tie`` ascending so rows equal on the keys keep a fixed order.

    A global ``orderBy`` is a range-partitioned sort: Spark samples the keys, cuts them into
    ranges and sorts each range in its own task, so no task holds the whole table.
    """
    flags = list(descending) if descending is not None else [False] * len(keys)
    order = [_col(k).desc_nulls_last() if d else _col(k).asc_nulls_last() for k, d in zip(keys, flags)]
    return df.orderBy(*order, *[_col(t).asc_nulls_last() for t in tie])


def first_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnLike],
    nulls_last: bool = True,
) -> DataFrame:
    """The whole first row of each key by ``order``; a null key is one key.

    Written as ``min`` in a grouped aggregate, so Spark combines rows map-side before the
    shuffle: a key holding a third of the table sends one row per map task. Rows tied on the
    order are broken by the row's own values, so the result never depends on partitioning. The
    smallest value holds the row itself, which ``min_by`` would carry a second time.
    """
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.select(*keys).distinct()
    row = F.struct(*[F.col(c) for c in others])
    rank = F.struct(order_key(order, nulls_last).alias("o"), row.alias("r"))
    picked = df.groupBy(*keys).agg(F.min(rank).alias("_first"))
    return picked.select(*keys, *[F.col("_first.r")[c].alias(c) for c in others]).select(*df.columns)


def dedupe_keep_nulls(
    df: DataFrame,
    key: str,
    order: Sequence[ColumnLike],
    row_id: Sequence[str] | None = None,
) -> DataFrame:
    """Keep the first row per non-null ``key`` and every row whose ``key`` is null.

    Null-key rows must not form one group (they would all land in one task). With ``row_id``
    (columns that together identify a row), each null-key row is grouped by its own identity,
    so the whole table goes through one aggregation. Without it, null-key rows are routed
    around the aggregation and unioned back, which reads the input twice.
    """
    if row_id:
        k = F.col(key)
        group = F.struct(k.alias("k"), F.when(k.isNull(), F.struct(*[F.col(c) for c in row_id])).alias("id"))
        staged = df.withColumn("_group", group)
        picked = first_row_per_key(staged, ["_group"], order)
        return picked.drop("_group").select(*df.columns)
    keyed = first_row_per_key(df.filter(F.col(key).isNotNull()), [key], order)
    return keyed.unionByName(df.filter(F.col(key).isNull()))


# Sorts after every Spark timestamp (the largest, 9999-12-31, is about 2.5e17 microseconds), so
# rows without a time come last.
_AFTER_ALL_TIMES = (1 << 63) - 1


def _order_longs(ts: str, tie: str) -> tuple[Column, Column]:
    """The order (ts NULLS LAST, tie) as two longs that sort the same way."""
    t = F.col(ts)
    return F.when(t.isNull(), F.lit(_AFTER_ALL_TIMES)).otherwise(F.unix_micros(t)), F.col(tie).cast("long")


def order_bounds(
    df: DataFrame,
    ts: str,
    tie: str,
    rows_per_bucket: int,
    oversample: int = 16,
    max_buckets: int = 1 << 16,
    seed: int = 17,
) -> list[tuple[int, int]]:
    """Bucket bounds that cut the order (ts NULLS LAST, tie) into ranges of about
    ``rows_per_bucket`` rows, as sorted (time key, tie) pairs; empty for a single bucket.

    There are at least as many buckets as ``spark.sql.shuffle.partitions`` (while rows last),
    so a small input still uses the session's parallelism, as Spark's own range sort does.
    The bounds are quantiles of a random sample of the order keys (``oversample`` keys per
    bucket), the way Spark's range partitioner finds its bounds: the sample (at most about
    ``max_buckets * oversample`` pairs of longs, whatever the input size) comes to the caller
    through Arrow and is sorted there, and at most ``max_buckets - 1`` bounds are kept. Because
    the tie is unique, a time shared by a third of the rows still spreads over many buckets.
    Runs two jobs: a count and one scan for the sample.
    """
    n = df.count()
    conf = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    parallel = int(conf) if conf.isdigit() else 200
    buckets = min(max_buckets, max(-(-n // max(rows_per_bucket, 1)), min(parallel, n)))
    if buckets <= 1:
        return []
    k1, k2 = _order_longs(ts, tie)
    keys = df.select(k1.alias("k1"), k2.alias("k2"))
    fraction = buckets * oversample / n
    if fraction < 1.0:
        keys = keys.sample(False, fraction, seed)
    sample = keys.toArrow()
    first, second = sample.column("k1").to_numpy(), sample.column("k2").to_numpy()
    ranked = np.lexsort((second, first))
    m = len(ranked)
    positions = sorted({(j * m) // buckets for j in range(1, buckets)} - {0})
    return [(int(first[ranked[p]]), int(second[ranked[p]])) for p in positions]


def _long_array(values: list[int]) -> Column:
    """An array<bigint> constant written as one text literal (folded once by the optimizer)."""
    return F.split(F.lit(",".join(str(v) for v in values)), ",").cast("array<bigint>")


def bucket_of(k1: Column, k2: Column, bounds: list[tuple[int, int]]) -> Column:
    """Number of bounds at or below (k1, k2): a binary search over the constant bounds."""
    if not bounds:
        return F.lit(0)
    b1 = _long_array([b[0] for b in bounds])
    b2 = _long_array([b[1] for b in bounds])

    def halve(acc: Column, _: Column) -> Column:
        lo, hi = acc["lo"], acc["hi"]
        mid = F.shiftright(lo + hi, 1)
        v1, v2 = F.try_element_at(b1, mid + 1), F.try_element_at(b2, mid + 1)
        at_or_below = (v1 < k1) | ((v1 == k1) & (v2 <= k2))
        return (
            F.when(lo >= hi, acc)
            .when(at_or_below, F.struct((mid + 1).alias("lo"), hi.alias("hi")))
            .otherwise(F.struct(lo.alias("lo"), mid.alias("hi")))
        )

    steps = len(bounds).bit_length()
    start = F.struct(F.lit(0).alias("lo"), F.lit(len(bounds)).alias("hi"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, halve)["lo"]


def ordered_buckets(df: DataFrame, ts: str, tie: str, rows_per_bucket: int) -> DataFrame:
    """Add ``_k1``, ``_k2`` (the order as longs) and ``_b``, a bucket number that rises with the
    order (ts NULLS LAST, tie) and holds about ``rows_per_bucket`` rows.

    The bounds are constants once sampled, so ``_b`` is a plain function of each row: a lost
    task recomputes the same buckets.
    """
    k1, k2 = _order_longs(ts, tie)
    bounds = order_bounds(df, ts, tie, rows_per_bucket)
    staged = df.withColumn("_k1", k1).withColumn("_k2", k2)
    return staged.withColumn("_b", bucket_of(F.col("_k1"), F.col("_k2"), bounds))


def previous_in_order(
    df: DataFrame,
    values: Sequence[str],
    ts: str,
    tie: str,
    rows_per_bucket: int = 1 << 20,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<v>``: the value of the previous row in the global order (ts NULLS LAST, tie).

    ``ts`` is a timestamp and ``tie`` a unique long. A plain ``lag`` over a global order runs
    in one task; instead rows are cut into buckets of about ``rows_per_bucket`` rows that follow
    the order (see ``ordered_buckets``). ``lag`` runs per bucket; the first row of each bucket
    takes the last row of the previous non-empty bucket, found on a table of one row per
    bucket. That carry table is joined on the bucket key, which the window has already
    partitioned the rows by, so it costs no second shuffle of the rows (and AQE turns it into a
    broadcast when it is small).
    """
    staged = ordered_buckets(df, ts, tie, rows_per_bucket)
    w = Window.partitionBy("_b").orderBy("_k1", "_k2")
    windowed = staged.withColumn("_rn", F.row_number().over(w))
    for v in values:
        windowed = windowed.withColumn(f"_lag_{v}", F.lag(F.col(v)).over(w))

    last_row = F.struct(*[F.col(v).alias(v) for v in values])
    per_bucket = staged.groupBy("_b").agg(F.max_by(last_row, F.struct("_k1", "_k2")).alias("_last"))
    # One row per bucket: a global window here is over the small bucket table only.
    carry = per_bucket.withColumn("_carry", F.lag("_last").over(Window.orderBy("_b"))).drop("_last")

    joined = windowed.join(carry, ["_b"], "left")
    out = joined
    for v in values:
        out = out.withColumn(
            f"{prefix}{v}", F.when(F.col("_rn") == 1, F.col("_carry")[v]).otherwise(F.col(f"_lag_{v}"))
        )
    return out.drop("_b", "_k1", "_k2", "_rn", "_carry", *[f"_lag_{v}" for v in values])


def number_within_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    block_of: str,
    block_rows: int = 1 << 20,
    name: str = "n",
    ties: bool = False,
) -> DataFrame:
    """Number rows 1, 2, ... within each group by ``order`` (a total order within the group; with
    ``ties``, rows equal in it share the number of their first).

    ``block_of`` is a long column that rises with the order (such as a row number in the export).
    Rows are numbered within (group, block) and shifted by the row count of the group's earlier
    blocks, so a group holding a third of the table is spread over many tasks. Only blocks with an
    earlier one have a shift, so where groups are small there is little to join.
    """
    blk = F.floor(F.col(block_of) / F.lit(block_rows)).cast("long")
    staged = df.withColumn("_blk", blk)
    w = Window.partitionBy(*group, "_blk").orderBy(*order)
    local = staged.withColumn("_local", (F.rank() if ties else F.row_number()).over(w))
    sizes = staged.groupBy(*group, "_blk").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.sum("_size").over(Window.partitionBy(*group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)),
    ).where(F.col("_offset").isNotNull()).drop("_size")
    cond = [local[g].eqNullSafe(offsets[g]) for g in group] + [local["_blk"] == offsets["_blk"]]
    out = local.join(offsets, cond, "left").select(local["*"], offsets["_offset"])
    return out.withColumn(name, (F.col("_local") + F.coalesce("_offset", F.lit(0))).cast("long")).drop(
        "_blk", "_local", "_offset"
    )


def fill_forward(
    df: DataFrame,
    column: str,
    ts: str,
    tie: str,
    rows_per_bucket: int = 1 << 20,
) -> DataFrame:
    """Replace nulls in ``column`` with the last non-null value before them in the global
    order (ts NULLS LAST, tie); leading nulls stay null.

    Same buckets as ``previous_in_order``: a running ``last(ignorenulls)`` per bucket, and for
    rows still null, the last non-null value of all earlier buckets, from a table of one row
    per bucket.
    """
    c = F.col(column)
    staged = ordered_buckets(df, ts, tie, rows_per_bucket)
    w = Window.partitionBy("_b").orderBy("_k1", "_k2").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = staged.withColumn("_local", F.last(c, ignorenulls=True).over(w))
    per_bucket = staged.groupBy("_b").agg(
        F.max_by(c, F.when(c.isNotNull(), F.struct("_k1", "_k2"))).alias("_last")
    )
    earlier = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.withColumn("_carry", F.last("_last", ignorenulls=True).over(earlier)).drop("_last")
    out = local.join(carry, ["_b"], "left")
    return out.withColumn(column, F.coalesce(F.col("_local"), F.col("_carry"))).drop(
        "_b", "_k1", "_k2", "_local", "_carry"
    )


def running_count(
    df: DataFrame, counted: Column, ts: str, tie: str, rows_per_bucket: int = 1 << 20, name: str = "n"
) -> DataFrame:
    """Add how many rows, up to and including this one in the global order (ts NULLS LAST, tie),
    satisfy ``counted`` (null: not).

    Same buckets as ``previous_in_order``: a running sum per bucket, shifted by the counts of all
    earlier buckets. ``df`` is read several times and should be a written table or cheap.
    """
    staged = ordered_buckets(df, ts, tie, rows_per_bucket).withColumn("_one", F.when(counted, 1).otherwise(0))
    w = Window.partitionBy("_b").orderBy("_k1", "_k2").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = staged.groupBy("_b").agg(F.sum("_one").alias("_sum")).withColumn(
        "_before", F.coalesce(F.sum("_sum").over(earlier), F.lit(0))).drop("_sum")
    out = staged.withColumn("_within", F.sum("_one").over(w)).join(carry, ["_b"], "left")
    return out.withColumn(name, F.col("_before") + F.col("_within")).drop("_b", "_k1", "_k2", "_one", "_within", "_before")


def nearest_in_time(df: DataFrame, group: str, ts: str, value: str, rows_per_bucket: int = 1 << 20) -> DataFrame:
    """Add ``nearest``: the time ``at`` and the non-null ``value`` of the group's row nearest in time,
    before, at or after this row's; of two equally near ones, the earlier.

    ``df`` has one row per group and time, neither of them null; ``nearest`` is null in a group
    without any ``value``. The rows are cut into ranges of time, so that a group holding a third of
    them is spread over many tasks. Windows run within a range, and a table of one row per group and
    range passes the last value before and the first value after each range on. ``df`` is read
    several times and should be a written table or cheap.
    """
    found = F.when(F.col(value).isNotNull(), F.struct(F.col(ts).alias("at"), F.col(value).alias("value")))
    # Times differ within a group, so the order of groups at one time makes no difference.
    tied = df.withColumns({"_found": found, "_tie": F.xxhash64(group)})
    staged = ordered_buckets(tied, ts, "_tie", rows_per_bucket).drop("_tie", "_k2")
    rows = Window.partitionBy(group, "_b").orderBy("_k1")
    ranges = Window.partitionBy(group).orderBy("_b")
    first, last = Window.unboundedPreceding, Window.unboundedFollowing
    local = staged.withColumns({
        "_before": F.last("_found", ignorenulls=True).over(rows.rowsBetween(first, 0)),
        "_after": F.first("_found", ignorenulls=True).over(rows.rowsBetween(0, last)),
    })
    carry = staged.groupBy(group, "_b").agg(F.max("_found").alias("_last"), F.min("_found").alias("_first")).select(
        group, "_b",
        F.last("_last", ignorenulls=True).over(ranges.rowsBetween(first, -1)).alias("_earlier"),
        F.first("_first", ignorenulls=True).over(ranges.rowsBetween(1, last)).alias("_later"))
    out = local.join(carry, [group, "_b"], "left").withColumns({
        "_before": F.coalesce("_before", "_earlier"), "_after": F.coalesce("_after", "_later")})
    now = F.unix_micros(ts)
    nearer = F.unix_micros("_after.at") - now < now - F.unix_micros("_before.at")
    nearest = F.when(F.col("_before").isNull() | nearer, F.col("_after")).otherwise(F.col("_before"))
    return out.withColumn("nearest", nearest).drop("_b", "_k1", "_found", "_before", "_after", "_earlier", "_later")
