"""Temperatures that don't fit the rest of their site's month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sunwind.functions.calendar import wall_clock
from sunwind.schemas import OBSERVATION_COLUMNS

_EXACT = "decimal(28,12)"


def _times(count: Column | int, value: Column) -> Column:
    """A decimal times a number from 0 to 4, without loss of places."""
    return (F.lit(count) if isinstance(count, int) else count).cast("decimal(1,0)") * value


def temperature_bounds(readings: DataFrame) -> DataFrame:
    """Per ``site`` and ``month``, four times the lowest and the highest temperature that fits, as exact decimals.

    The bounds lie three interquartile ranges outside the quartiles, which
    are interpolated between neighbours.  Equal temperatures are counted
    before they are ordered, so a month holds as many rows as it has
    different temperatures.
    """
    counts = readings.groupBy("site", "month", "exact").agg(F.count(F.lit(1)).alias("n"))
    month = Window.partitionBy("site", "month")
    upto = month.orderBy("exact").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.select("site", "month", "exact", F.sum("n").over(upto).alias("seen"), (F.sum("n").over(month) - 1).alias("last"))

    def at(quarters: int, further: int) -> Column:
        place = F.floor(F.col("last") * quarters / 4) + further
        return F.min(F.when(F.col("seen") > place, F.col("exact")))

    picked = ranked.groupBy("site", "month", "last").agg(
        at(1, 0).alias("a1"), at(1, 1).alias("b1"), at(3, 0).alias("a3"), at(3, 1).alias("b3")
    )

    def quartile(quarters: int) -> Column:  # times four
        part = F.col("last") * quarters % 4
        a, b = F.col(f"a{quarters}"), F.col(f"b{quarters}")
        return _times(4 - part, a) + _times(part, F.coalesce(b, a))

    q = picked.select("site", "month", quartile(1).alias("q1"), quartile(3).alias("q3"))
    return q.select(
        "site", "month",
        (_times(4, F.col("q1")) - _times(3, F.col("q3"))).alias("low4"),
        (_times(4, F.col("q3")) - _times(3, F.col("q1"))).alias("high4"),
    )


def suspect_temperatures(observations: DataFrame) -> DataFrame:
    """Observations whose temperature lies outside the bounds of their site's month, with ``low`` and ``high``.

    Rows without a time or a finite temperature are left out; repeats are
    kept.  Temperatures are compared as decimals of twelve places, so one
    equal to a bound is never listed.  Those beyond 10^15 count as 10^15.
    """
    finite = F.col("dt").isNotNull() & (F.abs("temp") < float("inf"))
    exact = F.greatest(F.lit(-1e15), F.least(F.lit(1e15), F.col("temp"))).cast(_EXACT)
    month = F.trunc(F.to_date(wall_clock(F.col("dt"), "UTC")), "month")
    readings = observations.where(finite).select(*OBSERVATION_COLUMNS, month.alias("month"), exact.alias("exact"))
    bounds = temperature_bounds(readings).select(F.col("site").alias("_site"), F.col("month").alias("_month"), "low4", "high4")
    same = F.col("site").eqNullSafe(F.col("_site")) & F.col("month").eqNullSafe(F.col("_month"))
    four = _times(4, F.col("exact"))
    return (
        readings.join(bounds, same)
        .where((four < F.col("low4")) | (four > F.col("high4")))
        .select(*OBSERVATION_COLUMNS, *[(F.col(f"{c}4").cast("double") / 4).alias(c) for c in ("low", "high")])
    )
