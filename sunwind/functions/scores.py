"""Solar and wind scores of one reading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunwind.config import DEFAULT_RULES, ScoreRules


# Below this magnitude a double times 10**digits is exact enough for the
# floating-point path of ``round_half_away``.
_FAST_LIMIT = 1e6
# Distance from a half below which the decimal rounding decides.
_TIE_BAND = 1e-6


def round_half_away(x: Column, digits: int = 2) -> Column:
    """``round(x, digits)`` (half away from zero), computed without decimals when that is exact.

    Spark's ``round`` on a double goes through a decimal per row.  Away from a
    tie the floating-point form ``sign(x) * floor(|x| * 10**d + 0.5) / 10**d``
    gives the same double: the integer is the same, and one correctly rounded
    division by ``10**d`` gives the double nearest to the decimal result.  Values
    within ``_TIE_BAND`` of a half, very large values and non-finite values take
    Spark's ``round``; ``+ 0.0`` turns a negative zero into zero as ``round`` does.
    """
    scale = float(10**digits)
    scaled = F.abs(x) * F.lit(scale)
    frac = scaled - F.floor(scaled)
    fast = (F.signum(x) * F.floor(scaled + F.lit(0.5))) / F.lit(scale) + F.lit(0.0)
    safe = (F.abs(x) < F.lit(_FAST_LIMIT)) & (F.abs(frac - F.lit(0.5)) > F.lit(_TIE_BAND))
    return F.when(safe, fast).otherwise(F.round(x, digits))


def is_daylight(hour: Column, rules: ScoreRules = DEFAULT_RULES) -> Column:
    """True for hours in the daylight window, both ends included; null hour is not daylight."""
    return hour.between(rules.daylight_first, rules.daylight_last)


def solar_score(
    hour: Column, temp: Column, clouds: Column, rules: ScoreRules = DEFAULT_RULES
) -> Column:
    """By day ``temp_weight * temp - cloud_weight * clouds`` rounded; the night value otherwise.

    A null ``temp`` or ``clouds`` gives null by day.  A null hour counts as
    night, so it scores the night value.
    """
    by_day = round_half_away(
        F.lit(rules.temp_weight) * temp - F.lit(rules.cloud_weight) * clouds, rules.digits
    )
    return F.when(is_daylight(hour, rules), by_day).otherwise(F.lit(rules.night_solar))


def wind_score(wind_speed: Column, rules: ScoreRules = DEFAULT_RULES) -> Column:
    """``wind_factor * wind_speed`` rounded, at any hour; null when the speed is null."""
    return round_half_away(F.lit(rules.wind_factor) * wind_speed, rules.digits)


def with_scores(df: DataFrame, rules: ScoreRules = DEFAULT_RULES, hour: str = "hour") -> DataFrame:
    """Add or replace ``solar_score`` and ``wind_score``."""
    return df.withColumns(
        {
            "solar_score": solar_score(F.col(hour), F.col("temp"), F.col("clouds"), rules),
            "wind_score": wind_score(F.col("wind_speed"), rules),
        }
    )
