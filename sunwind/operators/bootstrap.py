"""Bootstrapped confidence band of the hourly mean solar score.

The chart the analyses reproduce draws the mean with a 95% band from 1,000
bootstrap resamples.  Resampling ``n`` scores with replacement only changes
how often each distinct value is drawn, so each (site, hour) group is first
reduced by Spark to its distinct scores and their counts (a map-side
combined aggregation).  A site's payload is then bounded by its daylight
hours times the number of distinct two-decimal scores, not by its row
count, and one pandas call per site draws multinomial counts for the
resamples of each hour.  Seeds derive from the (site, hour) key, so results
repeat exactly whatever the partitioning.
"""

from __future__ import annotations

import sys
import zlib

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunwind.config import DEFAULT_RULES, ScoreRules
from sunwind.operators.analytics import filter_daylight

# The per-site function travels to the Python workers by value, so they do
# not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BAND_SCHEMA = (
    "site STRING, hour INT, n BIGINT, mean_solar DOUBLE, ci_low DOUBLE, ci_high DOUBLE"
)


def _hour_band(values, counts, n_boot, quantiles, rng, scale):
    n = int(counts.sum())
    mean = float(values @ counts) / (scale * n)
    means = np.empty(n_boot)
    # Resampling rows is drawing how often each value is picked.
    p = counts / n
    block = max(1, min(n_boot, 2_000_000 // len(values)))
    for start in range(0, n_boot, block):
        size = min(block, n_boot - start)
        draws = rng.multinomial(n, p, size=size)
        means[start : start + size] = draws @ values / (scale * n)
    low, high = np.percentile(means, quantiles)
    return n, mean, float(low), float(high)


def _band(n_boot: int, level: float, seed: int, scale: int):
    quantiles = [50 * (1 - level), 100 - 50 * (1 - level)]

    def per_site(pdf: pd.DataFrame) -> pd.DataFrame:
        site = pdf["site"].iloc[0]
        rows = []
        for hour, part in pdf.sort_values(["hour", "v"]).groupby("hour", sort=True):
            key = zlib.crc32(f"{site}\x00{int(hour)}".encode("utf-8"))
            rng = np.random.default_rng([seed, key])
            values = part["v"].to_numpy(dtype=np.float64)
            counts = part["c"].to_numpy(dtype=np.int64)
            rows.append((site, int(hour), *_hour_band(values, counts, n_boot, quantiles, rng, scale)))
        return pd.DataFrame(rows, columns=["site", "hour", "n", "mean_solar", "ci_low", "ci_high"])

    return per_site


def solar_hour_bootstrap_band(
    gold: DataFrame,
    n_boot: int = 1000,
    level: float = 0.95,
    seed: int = 0,
    rules: ScoreRules = DEFAULT_RULES,
) -> DataFrame:
    """Per site and daylight hour: n, mean solar score and its bootstrapped ``level`` band."""
    scale = 10**rules.digits
    distinct_scores = (
        filter_daylight(gold, rules.daylight_first, rules.daylight_last)
        .where(F.col("solar_score").isNotNull())
        .groupBy("site", "hour", F.round(F.col("solar_score") * scale).cast("long").alias("v"))
        .agg(F.count(F.lit(1)).alias("c"))
    )
    return distinct_scores.groupBy("site").applyInPandas(
        _band(n_boot, level, seed, scale), BAND_SCHEMA
    )
