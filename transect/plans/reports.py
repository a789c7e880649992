"""Report tables over the published survey table: counts, shares, id lists and metric sheets.

Every report is a grouped aggregate (combined map-side) or a union of one-row aggregates; none
collects survey rows to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transect.operators import distinct_with_null, first_row_per_key, order_key, sorted_distinct_text

# Order that picks the representative row of a collection: earliest isolation, then smallest
# plate id, then earliest collection time, nulls last in each.
REPRESENTATIVE_ORDER = ("isolation_datetime_UTC", "isolation_id", "collection_datetime_UTC")


def representative_rows(survey: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per non-null collection_id: its representative row, restricted to ``columns``."""
    needed = list(dict.fromkeys(["collection_id", *REPRESENTATIVE_ORDER, *columns]))
    rows = survey.where(F.col("collection_id").isNotNull()).select(*needed)
    return first_row_per_key(rows, ["collection_id"], list(REPRESENTATIVE_ORDER))


def _stack(df: DataFrame, rows: Sequence[tuple[Sequence[Column], Column]], names: Sequence[str]) -> DataFrame:
    """Turn one aggregated row into several rows: each entry is (label columns, value column)."""
    structs = [F.struct(*[c.alias(n) for c, n in zip([*labels, value], names)]) for labels, value in rows]
    return df.select(F.explode(F.array(*structs)).alias("_r")).select(*[F.col(f"_r.{n}").alias(n) for n in names])


def personnel(survey: DataFrame) -> DataFrame:
    """Distinct collectors and isolators of the survey table (a null person is a value)."""
    collectors = survey.select(F.lit("collector").alias("role"), F.col("collection_by").alias("person"))
    isolators = survey.select(F.lit("isolator").alias("role"), F.col("isolation_by").alias("person"))
    return collectors.unionByName(isolators).distinct()


def distinct_id_counts(survey: DataFrame) -> DataFrame:
    """Distinct collections and plates, counting null as one value and leaving it out."""
    parts = [
        distinct_with_null(survey, column).select(F.lit(column).alias("id_column"), "*")
        for column in ("collection_id", "isolation_id")
    ]
    return parts[0].unionByName(parts[1])


WORM_OUTCOMES = ("Yes", "Tracks", "No", "?")


def outcome_counts(survey: DataFrame) -> DataFrame:
    """Collections per worm outcome, judged by each collection's representative row, with
    shares of all non-null collections (no share for '?')."""
    rep = representative_rows(survey, ["worms_on_sample"])
    worms = F.col("worms_on_sample")
    agg = rep.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(worms == w).alias(f"_c{i}") for i, w in enumerate(WORM_OUTCOMES)],
    )
    rows = []
    for i, w in enumerate(WORM_OUTCOMES):
        count = F.col(f"_c{i}").cast("long")
        share = F.try_divide(count.cast("double"), F.col("_total")) if w != "?" else F.lit(None).cast("double")
        rows.append(([F.lit(w)], F.struct(count.alias("c"), share.alias("s"))))
    out = _stack(agg, rows, ["worms_on_sample", "_v"])
    return out.select("worms_on_sample", F.col("_v.c").alias("collections"), F.col("_v.s").alias("share"))


METHODS = (
    ("location", "photo", "collection_lat_long_method"),
    ("location", "fulcrum", "collection_lat_long_method"),
    ("altitude", "geonames", "altitude_method"),
    ("altitude", "fulcrum", "altitude_method"),
)


def _method_rows(agg: DataFrame, total: Column, keys: Sequence[str] = ()) -> DataFrame:
    rows = []
    for i, (kind, method, _) in enumerate(METHODS):
        count = F.col(f"_m{i}").cast("long")
        share = F.try_divide(count.cast("double"), total)
        rows.append(([*[F.col(k) for k in keys], F.lit(kind), F.lit(method)],
                     F.struct(count.alias("c"), share.alias("s"))))
    out = _stack(agg, rows, [*keys, "kind", "method", "_v"])
    return out.select(*keys, "kind", "method", F.col("_v.c").alias("collections"), F.col("_v.s").alias("share"))


def _method_counts(rep: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("_total")] + [
        F.count_if(F.col(col) == method).alias(f"_m{i}") for i, (_, method, col) in enumerate(METHODS)
    ]
    agg = rep.groupBy(*keys).agg(*aggs) if keys else rep.agg(*aggs)
    return _method_rows(agg, F.col("_total"), keys)


def method_counts(survey: DataFrame) -> DataFrame:
    """Collections per position method and per altitude method, with shares."""
    rep = representative_rows(survey, ["collection_lat_long_method", "altitude_method"])
    return _method_counts(rep)


def method_share_by_island(survey: DataFrame) -> DataFrame:
    """``method_counts`` within each island of the representative rows (null and '?' included)."""
    rep = representative_rows(survey, ["collection_island", "collection_lat_long_method", "altitude_method"])
    return _method_counts(rep, ["collection_island"])


def duplicated_collection_count(survey: DataFrame) -> DataFrame:
    """Distinct (collection, isolation time) pairs of collections with two or more such pairs."""
    pairs = (
        survey.where(F.col("collection_id").isNotNull())
        .select("collection_id", "isolation_datetime_UTC")
        .distinct()
    )
    per = pairs.groupBy("collection_id").agg(F.count(F.lit(1)).alias("_n"))
    return per.agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).cast("long").alias("n"))


def null_collection_id_count(survey: DataFrame) -> DataFrame:
    """Survey rows without a collection id (genotyping rows that matched no plate)."""
    return survey.agg(F.count_if(F.col("collection_id").isNull()).cast("long").alias("n"))


def mean_plates_per_collection(survey: DataFrame) -> DataFrame:
    """Mean survey rows per collection over rows with both a collection id and a plate id."""
    per = (
        survey.where(F.col("collection_id").isNotNull() & F.col("isolation_id").isNotNull())
        .groupBy("collection_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return per.agg(F.avg("_n").cast("double").alias("mean"))


def duplicated_plate_ids(survey: DataFrame) -> DataFrame:
    """Plate ids carried by two or more survey rows, one row each (the scalable form)."""
    return (
        survey.where(F.col("isolation_id").isNotNull())
        .groupBy("isolation_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


def duplicated_plate_list(survey: DataFrame) -> DataFrame:
    """Plate ids on more than one survey row, as one ascending comma-joined text."""
    return sorted_distinct_text(duplicated_plate_ids(survey), "isolation_id")


def unpaired_plate_ids(survey: DataFrame) -> DataFrame:
    """Plate ids of survey rows without a collection, one row each (null is one id) with its
    row count: the form of ``unpaired_plates`` that stays one small row per id."""
    return (
        survey.where(F.col("collection_id").isNull())
        .groupBy("isolation_id")
        .agg(F.count(F.lit(1)).cast("long").alias("rows"))
    )


def unpaired_plates(survey: DataFrame) -> DataFrame:
    """Survey rows without a collection: their number and their distinct plate ids as text.

    One aggregate: the row count and the set of distinct plate ids (combined map-side, so only
    distinct ids meet in the final task, which builds the one output text).
    """
    rows = survey.where(F.col("collection_id").isNull())
    ids = F.array_sort(F.collect_set(F.col("isolation_id")))
    any_null = F.max(F.col("isolation_id").isNull().cast("int")) == 1
    text = F.array_join(ids, ",")
    text = F.when(any_null, F.when(F.size(ids) > 0, F.concat(text, F.lit(",NA"))).otherwise(F.lit("NA"))).otherwise(text)
    agg = rows.agg(F.count(F.lit(1)).cast("long").alias("n"), F.coalesce(text, F.lit("")).alias("ids"))
    label = F.concat(F.lit("("), F.col("n").cast("string"), F.lit(" plates) "), F.col("ids"))
    return agg.select("n", "ids", label.alias("text"))


def _metric_rows(df: DataFrame, pairs: Sequence[tuple[str, Column]]) -> DataFrame:
    return _stack(df, [([F.lit(name)], value.cast("string")) for name, value in pairs], ["metric", "value"])


def _percent(share: Column) -> Column:
    return F.when(share.isNotNull(), F.concat(F.bround(share * 100.0, 1).cast("string"), F.lit("%")))


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def collection_report(survey: DataFrame) -> DataFrame:
    """Nineteen collection metrics as (metric, value) text rows; shares print as '12.5%'.

    The survey is read once: rows are combined per collection and isolation time, these per
    collection, and the collections into one row that holds all metrics.
    """
    def first(*columns: str) -> Column:
        return F.min(F.struct(order_key(REPRESENTATIVE_ORDER).alias("order"), *columns))

    visits = survey.groupBy("collection_id", "isolation_datetime_UTC").agg(
        F.count(F.lit(1)).alias("rows"),
        first("worms_on_sample").alias("outcome"),
        first("collection_lat_long_method", "altitude_method").alias("methods"),
    )
    collections = visits.groupBy("collection_id").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("visits"),
        F.min("outcome").alias("outcome"), F.min("methods").alias("methods"),
    )
    named = F.col("collection_id").isNotNull()
    worms = {"Yes": "with_nematodes", "Tracks": "tracks_only", "No": "without_nematodes", "?": "without_isolation"}
    methods = {"loc_photo": ("collection_lat_long_method", "photo"),
               "loc_fulcrum": ("collection_lat_long_method", "fulcrum"),
               "alt_geonames": ("altitude_method", "geonames"), "alt_fulcrum": ("altitude_method", "fulcrum")}
    totals = collections.agg(
        F.count(F.lit(1)).alias("total_distinct"),
        F.count_if(named).alias("total_distinct_non_null"),
        F.coalesce(F.sum(F.when(named & (F.col("visits") > 1), F.col("visits"))), F.lit(0)).alias("duplicated_ids"),
        F.coalesce(F.sum(F.when(~named, F.col("rows"))), F.lit(0)).alias("null_collection_id"),
        *[F.count_if(named & (F.col("outcome.worms_on_sample") == w)).alias(name) for w, name in worms.items()],
        *[F.count_if(named & (F.col("methods")[column] == m)).alias(name) for name, (column, m) in methods.items()],
    )
    shares = {"pct_nematodes": "with_nematodes", "pct_tracks_only": "tracks_only", "pct_no_worms": "without_nematodes",
              **{f"pct_{name}": name for name in methods}}
    return _metric_rows(totals, [(name, F.col(name)) for name in totals.columns] + [
        (name, _percent(F.try_divide(F.col(count).cast("double"), F.col("total_distinct_non_null"))))
        for name, count in shares.items()
    ])


def isolation_report(survey: DataFrame, genotype_counts: DataFrame) -> DataFrame:
    """Plate metrics as (metric, value) text rows, then one row per genotype class."""
    ids = _metric_rows(distinct_with_null(survey.select("isolation_id"), "isolation_id"), [
        ("total_distinct", F.col("distinct_with_null")),
        ("total_distinct_non_null", F.col("distinct_non_null")),
    ])
    mean = _metric_rows(mean_plates_per_collection(survey), [
        ("mean_per_collection", F.when(F.col("mean").isNotNull(), F.format_string("%.4f", F.col("mean"))).otherwise("")),
    ])
    dup = _metric_rows(duplicated_plate_list(survey), [("duplicated_ids", F.col("ids"))])
    unpaired = _metric_rows(unpaired_plates(survey), [("without_collection", F.col("text"))])
    classes = genotype_counts.select(F.col("collection_type").alias("metric"), F.col("n").cast("string").alias("value"))
    return _union([ids, mean, dup, unpaired, classes])


def location_review(survey: DataFrame) -> DataFrame:
    """One point per collection, coloured by position method, with a text label for review.

    Red points use app positions and may need correcting; green points use photo positions.
    """
    color = (
        F.when(F.col("collection_lat_long_method") == "fulcrum", F.lit("red"))
        .when(F.col("collection_lat_long_method") == "photo", F.lit("green"))
    )
    cols = [
        "collection_id", "collection_longitude", "collection_latitude", "collection_lat_long_method",
        "substrate", "collection_by", "collection_datetime_UTC", "collection_local_time", "altitude",
        "landscape",
    ]
    rows = survey.where(F.col("collection_id").isNotNull() & color.isNotNull()).select(*cols)
    first = first_row_per_key(rows, ["collection_id"], ["collection_datetime_UTC", "collection_by"])

    def part(c: Column) -> Column:
        return F.coalesce(c.cast("string"), F.lit("NA"))

    def six(c: Column) -> Column:
        return F.when(c.isNotNull(), F.format_string("%.6f", c)).otherwise(F.lit("NA"))

    label = F.concat(
        part(F.col("collection_id")),
        F.lit(" | collected by "), part(F.col("collection_by")),
        F.lit(" | latitude, longitude: "), six(F.col("collection_latitude")),
        F.lit(", "), six(F.col("collection_longitude")),
        F.lit(" | position method: "), part(F.col("collection_lat_long_method")),
        F.lit(" | local time: "), part(F.col("collection_local_time")),
        F.lit(" | altitude: "), part(F.col("altitude")), F.lit(" meters"),
        F.lit(" | landscape: "), part(F.col("landscape")),
    )
    return first.select(
        "collection_id", "collection_longitude", "collection_latitude", "collection_lat_long_method",
        color.alias("color"), F.coalesce(F.col("substrate"), F.lit("")).alias("substrate"), label.alias("label"),
    )
