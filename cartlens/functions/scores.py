"""Scalar functions over scores and log-odds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def threshold_predict(score, t: float = 0.5) -> Column:
    """1 when the score reaches the threshold (``score >= t``), else 0."""
    return F.when(_c(score) >= F.lit(float(t)), 1).otherwise(0)


def exceeds(score, t: float = 0.5) -> Column:
    """1 when the score is strictly above the threshold, as a classifier's predict does."""
    return F.when(_c(score) > F.lit(float(t)), 1).otherwise(0)


def logistic(x) -> Column:
    """Probability from log-odds: 1 / (1 + exp(-x))."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-_c(x)))


def safe_ratio(num, den) -> Column:
    """num / den, 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(_c(num).cast("double"), _c(den).cast("double")), F.lit(0.0))
