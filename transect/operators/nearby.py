"""Places on the globe: those within walking distance of each other, and the nearest one."""

from __future__ import annotations

from functools import reduce
from itertools import product
from math import sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transect.functions.geo import HAVERSINE_RADIUS_M, haversine_m
from transect.operators.components import connected_components
from transect.sources.snapshots import written

#: Two cells with at most this many pairs of positions are compared position by position.
PAIRS_COMPARED = 1000


def _distance(a: str, b: str) -> Column:
    return haversine_m(F.col(f"{a}.lon"), F.col(f"{a}.lat"), F.col(f"{b}.lon"), F.col(f"{b}.lat"))


def _in_space(points: DataFrame, lon: str, lat: str, name: str) -> DataFrame:
    """Each different position once, as ``at``: ``lon``, ``lat`` and its place on the unit sphere."""
    x, y = F.col(lon).cast("double"), F.col(lat).cast("double")
    across, up = F.radians(x), F.radians(y)
    at = F.struct(x.alias("lon"), y.alias("lat"), (F.cos(up) * F.cos(across)).alias("x"),
                  (F.cos(up) * F.sin(across)).alias("y"), F.sin(up).alias("z"))
    present = x.isNotNull() & y.isNotNull() & ~F.isnan(x) & ~F.isnan(y)
    return written(points.where(present).select(at.alias("at")).distinct(), name)


def group_places(points: DataFrame, lon: str, lat: str, metres: float, pairs_compared: int = PAIRS_COMPARED) -> DataFrame:
    """``at`` (``lon``, ``lat``) and ``place`` for every different position in ``points``.

    Positions at most ``metres`` apart on the sphere are linked, and positions connected by links
    share a ``place``, a value without further meaning. Rows without a coordinate are left out.

    The sphere is cut into cubes so small that all positions in one belong together, with no special
    case at the poles or the date line. Cubes are then linked by any one pair of their positions
    that is near enough. Where two crowded cubes leave that open, only the parts whose distance can
    still decide are cut finer, so a place where a third of all records lie is never compared
    pair by pair.
    """
    side = metres / sqrt(3) * (1 - 1e-6)
    x, y = F.col(lon).cast("double"), F.col(lat).cast("double")
    at = F.struct(x.alias("lon"), y.alias("lat"))
    present = x.isNotNull() & y.isNotNull() & ~F.isnan(x) & ~F.isnan(y)
    across, up = F.radians("at.lon"), F.radians("at.lat")
    unit = {"x": F.cos(up) * F.cos(across), "y": F.cos(up) * F.sin(across), "z": F.sin(up)}
    positions = written(points.where(present).select(at.alias("at")).distinct().select(
        "at", *[(v * (HAVERSINE_RADIUS_M / side)).alias(k) for k, v in unit.items()]), "positions")

    def cube(level: int) -> Column:
        """The cube of a position; at each further level it is cut into four along every edge."""
        return F.struct(*[F.floor(F.col(k) * float(4**level)).alias(k) for k in unit])

    def cubes(level: int) -> DataFrame:
        return positions.groupBy(cube(max(level - 1, 0)).alias("parent"), cube(level).alias("cube")).agg(
            F.count("*").alias("n"), F.min("at").alias("at"))

    def side_of(df: DataFrame, name: str) -> DataFrame:
        return df.select(*[F.col(c).alias(f"{name}_{c}") for c in df.columns])

    first = cubes(0).drop("parent")
    # Each pair of cubes is met from one side, and only if the other one touches the sphere.
    steps = [s for s in product(range(-2, 3), repeat=3) if s > (0, 0, 0)]
    step = F.explode(F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in zip(unit, s)]) for s in steps]))
    moved = F.struct(*[(F.col(f"a_cube.{k}") + F.col(f"step.{k}")).alias(k) for k in unit])
    height = F.sqrt(sum((F.col(f"b_cube.{k}") + 0.5) ** 2 for k in unit)) * side - HAVERSINE_RADIUS_M
    near = side_of(first, "a").withColumn("step", step).withColumn("b_cube", moved).drop("step").where(F.abs(height) <= side)
    pairs = near.join(side_of(first, "b"), "b_cube").withColumns({"a": F.col("a_cube"), "b": F.col("b_cube")})

    links, level = [], 0
    while True:
        # ``a`` and ``b`` are the first cubes, ``a_cube`` and ``b_cube`` their parts at this level.
        pairs = written(pairs.withColumn("metres", _distance("a_at", "b_at")), "cube_pairs")
        linked = pairs.where(F.col("metres") <= metres).select("a", "b").distinct()
        reach = 2 * side * sqrt(3) / 4**level * 1.001
        unsettled = pairs.where((F.col("a_n") * F.col("b_n") > 1) & F.col("metres").between(metres, metres + reach)).join(
            linked, ["a", "b"], "left_anti")
        few = F.col("a_n") * F.col("b_n") <= pairs_compared
        members = positions.select(cube(level).alias("cube"), "at")
        compared = (unsettled.where(few).select("a", "b", "a_cube", "b_cube")
                    .join(side_of(members, "a"), "a_cube").join(side_of(members, "b"), "b_cube")
                    .where(_distance("a_at", "b_at") <= metres).select("a", "b").distinct())
        links += [linked, compared]
        crowded = unsettled.where(~few).select("a", "b", F.col("a_cube").alias("a_parent"), F.col("b_cube").alias("b_parent"))
        if crowded.isEmpty():
            break
        level += 1
        parts = cubes(level)
        pairs = crowded.join(side_of(parts, "a"), "a_parent").join(side_of(parts, "b"), "b_parent").drop("a_parent", "b_parent")
    # Cubes without a link are a place of their own and take no part in the rounds below. Where a cube's
    # three numbers fit into one, that one stands for it.
    half = 1 << 20
    short = HAVERSINE_RADIUS_M / side + 2 < half

    def name(cube: Column) -> Column:
        return reduce(lambda all_, k: all_ * (2 * half) + cube[k] + half, unit, F.lit(0).cast("long")) if short else cube

    places = connected_components(reduce(DataFrame.union, links).select(name(F.col("a")).alias("a"), name(F.col("b")).alias("b")))
    return positions.select("at", name(cube(0)).alias("id")).join(places, "id", "left").select(
        "at", F.coalesce("component", "id").alias("place"))


#: Cubes at this level measure some micrometres, so all their positions are equally far away.
FINEST_LEVEL = 20


def nearest_place(points: DataFrame, places: DataFrame, lon: str, lat: str, pairs_compared: int = PAIRS_COMPARED) -> DataFrame:
    """``at`` (``lon``, ``lat``) and ``metres`` for every different position in ``points``: the
    distance on the sphere to the nearest position in ``places``, however far away.

    Both tables have the columns ``lon`` and ``lat``; rows without a coordinate are left out, and
    without any place there are no rows.

    Both sides start as one cube around the globe and are cut finer together, into four along every
    edge. At each level a cube of points keeps only those cubes of places that may hold the nearest
    one of any of its points, so far places drop out in bulk and near ones are compared last, in
    small groups.
    """
    wanted, known = _in_space(points, lon, lat, "points"), _in_space(places, lon, lat, "places")

    def cube(level: int) -> Column:
        return F.struct(*[F.floor((F.col(f"at.{k}") + 1) / 2.001 * float(4**level)).alias(k) for k in "xyz"])

    def cubes(positions: DataFrame, level: int, side: str) -> DataFrame:
        return positions.groupBy(cube(max(level - 1, 0)).alias(f"{side}_parent"), cube(level).alias(f"{side}_cube")).agg(
            F.count("*").alias(f"{side}_n"), F.min("at").alias(f"{side}_at"))

    start = cubes(wanted, 0, "a").join(cubes(known, 0, "b"), F.col("a_cube") == F.col("b_cube"))
    pairs, level, found = start, 0, []
    while True:
        # Straight through the globe; positions in one cube are at most ``across`` apart.
        apart = F.sqrt(sum((F.col(f"a_at.{k}") - F.col(f"b_at.{k}")) ** 2 for k in "xyz"))
        across = 2.001 * sqrt(3) / 4**level * 1.001
        a_slack, b_slack = (F.when(F.col(f"{s}_n") > 1, across).otherwise(0.0) for s in "ab")
        nearest = F.min("apart").over(Window.partitionBy("a_cube"))
        kept = written(
            pairs.withColumn("apart", apart).withColumn("nearest", nearest)
            .where(F.col("apart") <= F.col("nearest") + 2 * a_slack + b_slack + 1e-12)
            .select("a_cube", "b_cube", "a_n", "b_n"), "near_cubes")
        few = (F.col("a_n") * F.col("b_n") <= pairs_compared) | F.lit(level == FINEST_LEVEL)
        a, b = (side.select(cube(level).alias(f"{s}_cube"), F.col("at").alias(f"{s}_at")) for s, side in (("a", wanted), ("b", known)))
        found.append(kept.where(few).select("a_cube", "b_cube").join(a, "a_cube").join(b, "b_cube").groupBy("a_at").agg(
            F.min(_distance("a_at", "b_at")).alias("metres")))
        crowded = kept.where(~few).select(F.col("a_cube").alias("a_parent"), F.col("b_cube").alias("b_parent"))
        if crowded.isEmpty():
            break
        level += 1
        pairs = crowded.join(cubes(wanted, level, "a"), "a_parent").join(cubes(known, level, "b"), "b_parent")
    return reduce(DataFrame.unionByName, found).groupBy(F.struct("a_at.lon", "a_at.lat").alias("at")).agg(
        F.min("metres").alias("metres"))
