"""Gold rows: observations with calendar columns and both scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunwind.config import DEFAULT_RULES, DEFAULT_ZONE, ScoreRules
from sunwind.functions.calendar import with_calendar
from sunwind.functions.scores import with_scores
from sunwind.schemas import GOLD_COLUMNS, OBSERVATION_COLUMNS


def to_gold(
    observations: DataFrame, zone: str | Column = DEFAULT_ZONE, rules: ScoreRules = DEFAULT_RULES
) -> DataFrame:
    """Score every observation and add its calendar columns; one row per input row.

    Calendar columns already present (for example on processed stream rows)
    are recomputed, so every row follows the same rule.  The result holds the
    14 gold columns in their fixed order.
    """
    base = observations.select(*OBSERVATION_COLUMNS)
    return with_scores(with_calendar(base, zone), rules).select(*GOLD_COLUMNS)


def solar_scores(observations: DataFrame, rules: ScoreRules = DEFAULT_RULES) -> DataFrame:
    """Each reading's UTC hour and solar score, with the inputs that produced it."""
    gold = to_gold(observations, rules=rules)
    return gold.select("site", "dt", "temp", "clouds", "hour", "solar_score")


def wind_scores(observations: DataFrame, rules: ScoreRules = DEFAULT_RULES) -> DataFrame:
    """Each reading's wind score next to its wind speed."""
    gold = with_scores(observations.withColumn("hour", F.lit(None).cast("int")), rules)
    return gold.select("site", "dt", "wind_speed", "wind_score")


def calendar_columns(observations: DataFrame, zone: str | Column = DEFAULT_ZONE) -> DataFrame:
    """Calendar columns of every distinct ``dt`` (null included) in ``zone``."""
    return with_calendar(observations.select("dt").distinct(), zone).select(
        "dt", "observed_at", "day", "hour", "month"
    )
