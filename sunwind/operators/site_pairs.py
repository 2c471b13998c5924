"""How the potential of two sites rises and falls together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunwind.functions.stats import pair_count, pearson

SCORES = {"solar": "mean_solar", "wind": "mean_wind"}


def pair_sites(daily: DataFrame) -> DataFrame:
    """Pearson correlation of the daily means of every two sites, over the days that both have.

    ``daily`` holds one row per site and day.  Sites meet day by day, and each
    task combines its days before pairs are shuffled; so the work grows with
    the days and with the pairs asked for, not with the readings.
    """
    a, b = (daily.select("day", F.col("site").alias(f"site_{s}"), *[F.col(c).alias(f"{n}_{s}") for n, c in SCORES.items()]) for s in "ab")
    both = a.join(b, "day").where("site_a < site_b").groupBy("site_a", "site_b")
    found = both.agg(*[
        F.struct(
            F.lit(n).alias("score"),
            pair_count(F.col(f"{n}_a"), F.col(f"{n}_b")).alias("days"),
            pearson(F.col(f"{n}_a"), F.col(f"{n}_b")).alias("correlation"),
        ).alias(n)
        for n in SCORES
    ])
    return found.select("site_a", "site_b", F.inline(F.array(*SCORES))).where("days > 0")
