"""Aggregate expressions with exact, order-independent results.

Scores carry a fixed number of decimals, so their mean is computed from the
integer sum of scaled values and one division: the result does not depend
on how rows are split across partitions, which also keeps rankings on
means stable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_mean(x: Column, digits: int = 2) -> Column:
    """Mean of non-null values with ``digits`` decimals; null when there is none.

    A value with ``digits`` decimals times ``10**digits`` lies within
    floating-point error of an integer, never near a half, so
    ``floor(v + 0.5)`` recovers that integer exactly (and is cheaper than a
    decimal ``round``).
    """
    scale = 10**digits
    total = F.sum(F.floor(x * F.lit(float(scale)) + F.lit(0.5)))
    return F.try_divide(total, F.count(x) * F.lit(float(scale)))


def ci_half_width(x: Column, z: float = 1.96) -> Column:
    """Half width of the normal 95% band of the mean: ``z * stddev_samp / sqrt(n)``.

    Null when fewer than two values are present.
    """
    return F.try_divide(F.lit(z) * F.stddev_samp(x), F.sqrt(F.count(x)))


def _both(x: Column, y: Column) -> Column:
    return x.isNotNull() & y.isNotNull()


def pair_count(x: Column, y: Column) -> Column:
    """Rows where both values are present."""
    return F.count(F.when(_both(x, y), F.lit(1)))


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation over rows with both values; null when n < 2 or either is constant."""
    cov = F.covar_samp(x, y)
    vx = F.var_samp(F.when(_both(x, y), x))
    vy = F.var_samp(F.when(_both(x, y), y))
    denominator = F.sqrt(vx * vy)
    return F.when(vx > 0, F.when(vy > 0, F.try_divide(cov, denominator)))


def ols_slope(x: Column, y: Column) -> Column:
    """Least-squares slope of y on x; null when n < 2 or x is constant."""
    vx = F.var_samp(F.when(_both(x, y), x))
    return F.when(vx > 0, F.try_divide(F.covar_samp(x, y), vx))
