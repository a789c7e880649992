"""Tail probabilities of test statistics."""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

# This code runs in Python workers; ship it by value so executors need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def chi_square_tail(value: float, freedom: int) -> float:
    """Probability that a chi-square variable with ``freedom`` (1 or more) degrees is at least ``value``.

    For whole degrees it is a finite sum, and its terms are all positive.
    """
    if value <= 0:
        return 1.0
    half, odd = value / 2, freedom % 2
    tail = math.erfc(math.sqrt(half)) if odd else 0.0
    for i in range(freedom // 2):
        power = i + odd / 2
        tail += math.exp(power * math.log(half) - half - math.lgamma(power + 1))
    return min(tail, 1.0)


@pandas_udf(DoubleType())
def chi_square_p(value: pd.Series, freedom: pd.Series) -> pd.Series:
    """``chi_square_tail`` of each row; null where a value is missing."""
    return pd.Series([None if pd.isna(v) or pd.isna(k) else chi_square_tail(v, int(k)) for v, k in zip(value, freedom)], dtype="float64")


@pandas_udf(DoubleType())
def missed_share(total: pd.Series, held: pd.Series, drawn: pd.Series) -> pd.Series:
    """Share of all ways to draw ``drawn`` of ``total`` things that miss every one of ``held`` things."""
    def share(n: int, m: int, k: int) -> float:
        if k > n - m:
            return 0.0
        return math.exp(math.lgamma(n - m + 1) - math.lgamma(n - m - k + 1) - math.lgamma(n + 1) + math.lgamma(n - k + 1))

    return pd.Series([share(n, m, k) for n, m, k in zip(total, held, drawn)], dtype="float64")
