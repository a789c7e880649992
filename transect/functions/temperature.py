"""Temperature repair for readings typed in Fahrenheit into Celsius fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (F - 32) * (5 / 9), with 5 / 9 evaluated once as a double, as in the original field scripts.
_FIVE_NINTHS = 5.0 / 9.0


def nan_to_null(reading: Column) -> Column:
    """NaN readings count as missing (Spark orders NaN above every number)."""
    return F.when(~F.isnan(reading), reading)


def repair_fahrenheit(reading: Column, above: float) -> Column:
    """Convert a reading strictly above ``above`` from Fahrenheit to Celsius."""
    return F.when(reading > F.lit(above), (reading - F.lit(32.0)) * F.lit(_FIVE_NINTHS)).otherwise(reading)
