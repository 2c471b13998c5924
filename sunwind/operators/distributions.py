"""How scores spread, from daily summaries that add up to any period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunwind.config import DEFAULT_RULES, ScoreRules
from sunwind.functions.scores import is_daylight

#: Size of a summary; at 800 a percentile is off by less than half a percent of rank.
DETAIL = 800
PERCENTILES = (5, 25, 50, 75, 95)


def daily_summaries(gold: DataFrame, rules: ScoreRules = DEFAULT_RULES, detail: int = DETAIL) -> DataFrame:
    """``site``, ``day``, ``score`` (``solar`` by daylight, ``wind`` at all hours), ``n`` and a sketch of the values.

    A sketch keeps a sample of the sorted values whose size hardly grows, and
    two sketches merge into that of all their values.
    """
    solar = F.when(is_daylight(F.col("hour"), rules), F.col("solar_score"))
    values = gold.where(F.col("day").isNotNull()).select(
        "site", "day", F.explode(F.create_map(F.lit("solar"), solar, F.lit("wind"), F.col("wind_score"))).alias("score", "value")
    )
    return values.where(F.col("value").isNotNull()).groupBy("site", "day", "score").agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("value", detail).alias("sketch")
    )


def monthly_distributions(summaries: DataFrame) -> DataFrame:
    """Count and percentiles per site, calendar month and score, from daily summaries alone."""
    months = summaries.groupBy("site", F.trunc("day", "month").alias("month_start"), "score").agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("sketch").alias("_sketch")
    )
    found = [F.kll_sketch_get_quantile_double("_sketch", F.lit(p / 100)).alias(f"p{p:02d}") for p in PERCENTILES]
    return months.select("site", "month_start", "score", "n", *found)
