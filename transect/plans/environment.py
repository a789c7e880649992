"""Conditions under which each outcome class was found."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transect.config import DEFAULT_CONFIG, SurveyConfig
from transect.functions.chance import chi_square_p
from transect.plans.overview import with_outcome_class
from transect.sources.snapshots import written

MEASURES = ("altitude", "ambient_temperature", "ambient_humidity", "substrate_temperature", "substrate_moisture")
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def measured_values(survey: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct (collection, class, measure, value), so that neither plates nor repeated records
    add weight. Missing readings and heights over the sea are null values."""
    def reading(measure: str) -> Column:
        value = F.nanvl(F.col(measure).cast("double"), F.lit(None).cast("double"))
        return F.round(F.when(value != cfg.terrain_sea_value, value) if measure == "altitude" else value, 6)

    rows = with_outcome_class(survey, cfg).where("collection_id IS NOT NULL AND collection_type IS NOT NULL")
    readings = F.array(*[F.struct(F.lit(m).alias("measure"), reading(m).alias("value")) for m in MEASURES])
    return rows.select("collection_id", "collection_type", F.inline(readings)).distinct()


def species_environment(survey: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Mean and quartiles of every measure per outcome class.

    Quartiles are exact, with linear interpolation. Values are counted first and ranked within
    whole units (a metre, a degree, a percent), shifted by the counts of lower units, so that a
    class with very many collections is never sorted in one task.
    """
    values = measured_values(survey, cfg)
    group = ["collection_type", "measure"]
    value = F.col("value")
    # Decimal sums do not depend on the order of rows; readings too large for them are averaged as they are.
    exact_mean = F.sum(value.try_cast("decimal(38,6)")).cast("double") / F.count(value)
    summary = values.groupBy(*group).agg(
        F.count_distinct(F.when(value.isNotNull(), F.col("collection_id"))).alias("collections"),
        F.when(F.max(F.abs(value)) < 1e20, exact_mean).otherwise(F.avg(value)).alias("mean"), F.min(value).alias("minimum"), F.max(value).alias("maximum"))

    counts = values.where(value.isNotNull()).groupBy(*group, F.floor(value).alias("unit"), "value").agg(F.count("*").alias("n"))
    units = counts.groupBy(*group, "unit").agg(F.sum("n").alias("in_unit"))
    in_group = Window.partitionBy(*group)
    units = units.select(
        *group, "unit", F.sum("in_unit").over(in_group).alias("total"),
        (F.sum("in_unit").over(in_group.orderBy("unit")) - F.col("in_unit")).alias("lower"))
    in_unit = Window.partitionBy(*group, "unit").orderBy("value")
    ranked = counts.join(units, [*group, "unit"]).withColumn("last", F.col("lower") + F.sum("n").over(in_unit))

    def value_at(rank: Column) -> Column:
        return F.max(F.when((rank > F.col("last") - F.col("n")) & (rank <= F.col("last")), value))

    def quantile(share: float) -> Column:
        position = 1 + (F.col("total") - 1) * share
        below = value_at(F.floor(position))
        return below + F.max(position - F.floor(position)) * (value_at(F.ceil(position)) - below)

    quartiles = ranked.groupBy(*group).agg(*[quantile(share).alias(name) for name, share in QUARTILES.items()])
    return summary.join(quartiles, group, "left").select(
        *group, "collections", "mean", "minimum", "q1", "median", "q3", "maximum")


def compare_species_environment(survey: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per measure, whether the species were found under different conditions (Kruskal-Wallis test).

    ``h`` is the test statistic with its correction for equal values, ``p_value`` the probability of
    one at least as large if the species do not differ. Both are null with fewer than two species or
    with equal values only.

    Equal values are counted first. Each value's mean rank comes from the counts of lower values in
    its whole unit (a metre, a degree, a percent) and of all lower units, so that no task sorts all
    values of a measure.
    """
    value = F.col("value")
    counts = written(
        measured_values(survey, cfg).where(value.isNotNull() & ~F.col("collection_type").isin(list(cfg.non_species_classes)))
        .groupBy("measure", F.floor(value).alias("unit"), "value", "collection_type").agg(F.count("*").alias("m")), "species_values")
    equal = counts.groupBy("measure", "unit", "value").agg(F.sum("m").alias("t"))
    units = equal.groupBy("measure", "unit").agg(F.sum("t").alias("in_unit"))
    lower_units = Window.partitionBy("measure").orderBy("unit").rowsBetween(Window.unboundedPreceding, -1)
    lower_values = Window.partitionBy("measure", "unit").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    units = units.select("measure", "unit", F.coalesce(F.sum("in_unit").over(lower_units), F.lit(0)).alias("lower"))
    # Twice the mean rank is a whole number, and decimals add up exactly in any order of rows.
    ranked = equal.join(units, ["measure", "unit"]).select(
        "measure", "unit", "value",
        (2 * (F.col("lower") + F.coalesce(F.sum("t").over(lower_values), F.lit(0))) + F.col("t") + 1).alias("double_rank"))
    species = counts.join(ranked, ["measure", "unit", "value"]).groupBy("measure", "collection_type").agg(
        F.sum("m").alias("m"), F.sum((F.col("m") * F.col("double_rank")).cast("decimal(38,0)")).cast("double").alias("double_sum"))
    # Sums over species in a fixed order, so that reruns agree to the last digit.
    squares = F.expr("""aggregate(array_sort(collect_list(struct(collection_type, double_sum * double_sum / (4 * m) AS part))),
                                  0D, (total, s) -> total + s.part)""")
    groups = species.groupBy("measure").agg(F.sum("m").alias("n"), F.count("*").alias("species"), squares.alias("squares"))
    ties = equal.groupBy("measure").agg(
        F.sum((F.col("t").cast("decimal(38,0)") * F.col("t") * F.col("t") - F.col("t")).cast("decimal(38,0)")).cast("double").alias("ties"))
    n = F.col("n").cast("double")
    shared = 1 - F.col("ties") / (n * n * n - n)
    h = (12 / (n * (n + 1)) * F.col("squares") - 3 * (n + 1)) / shared
    measures = survey.sparkSession.createDataFrame([(m,) for m in MEASURES], "measure string")
    tested = measures.join(groups.join(ties, "measure"), "measure", "left").withColumn(
        "h", F.when((F.col("species") > 1) & (shared > 0), h))
    return tested.select(
        "measure", F.coalesce("n", F.lit(0)).cast("long").alias("n"), F.coalesce("species", F.lit(0)).cast("long").alias("species"),
        "h", chi_square_p("h", F.col("species") - 1).alias("p_value"))
