"""Forecasts of solar potential from past scores.

A site's solar score follows two waves, one over the year and one over the
day.  Each site gets its own waves by least squares.  All sites together give
a first guess from latitude and longitude: the yearly wave grows with the
distance from the equator and turns over on the other half of the globe, and
the daily wave follows the sun.  A site with few readings stays near that
guess, one with many follows its own.

Spark adds up the products that least squares needs, so a site's rows shrink
to a few dozen sums before any of them moves.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunwind.config import DEFAULT_RULES, ScoreRules
from sunwind.functions.scores import is_daylight

#: Air temperatures that a thermometer can meet on earth; others are faults, not weather.
PLAUSIBLE_TEMP = (-90.0, 60.0)


def _waves(day: Column, hour: Column) -> list[Column]:
    """One, then cosine and sine over the year and over the day."""
    year, turn = F.dayofyear(day) * (2 * np.pi / 365.25), hour * (2 * np.pi / 24)
    return [F.lit(1.0), F.cos(year), F.sin(year), F.cos(turn), F.sin(turn)]


def _placed(waves: list[Column]) -> list[Column]:
    """The same waves as seen from a site's latitude and longitude."""
    one, year_cos, year_sin, day_cos, day_sin = waves
    tilt, east = F.col("_lat") / 90, F.radians(F.col("_lon"))
    return [one, F.abs(tilt), year_cos * tilt, year_sin * tilt,
            day_cos * F.cos(east) - day_sin * F.sin(east), day_sin * F.cos(east) + day_cos * F.sin(east)]


def _products(terms: list[Column], score: Column) -> Column:
    """Sums of all products of two terms, and of each term and the score."""
    pairs = [a * b for i, a in enumerate(terms) for b in terms[i:]] + [t * score for t in terms]
    return F.array(*[F.sum(p) for p in pairs])


def _solve(sums: np.ndarray, size: int, pull: np.ndarray, towards: np.ndarray) -> np.ndarray:
    """Coefficients by least squares, each held to a first guess as by ``pull`` rows."""
    square = np.zeros((size, size))
    square[np.triu_indices(size)] = sums[:-size]
    square = square + np.triu(square, 1).T
    return towards + np.linalg.solve(square + np.diag(pull), sums[-size:] - square @ towards)


def fit_solar(gold: DataFrame, registry: DataFrame, before: date, rules: ScoreRules = DEFAULT_RULES,
              rows_of_guess: float = 20.0) -> DataFrame:
    """``site`` and ``waves``, five coefficients, for each site with a daylight score before the day ``before``.

    The guess from all sites weighs as much as ``rows_of_guess`` readings.
    Sites that the registry lacks count as lying at latitude and longitude 0.
    """
    lit = is_daylight(F.col("hour"), rules) & F.col("solar_score").isNotNull() & (F.col("day") < F.lit(before))
    places = registry.groupBy("site").agg(F.first("lat").alias("_lat"), F.first("lon").alias("_lon"))
    past = gold.where(lit).join(places, "site", "left").fillna(0.0, ["_lat", "_lon"]).where("site IS NOT NULL")
    # A score of a faulty temperature still shows that the site exists, but teaches nothing.
    sound = F.col("temp").between(*PLAUSIBLE_TEMP)
    score, waves = F.col("solar_score"), _waves(F.col("day"), F.col("hour"))
    own = [F.when(sound, w).otherwise(0.0) for w in waves]
    shared = [F.when(sound, w).otherwise(0.0) for w in _placed(waves)]
    sums = past.groupBy("site").agg(F.first("_lat").alias("_lat"), F.first("_lon").alias("_lon"),
                                    _products(own, score).alias("own"), _products(shared, score).alias("shared"))
    count = 6 * 7 // 2 + 6
    whole = sums.agg(F.array(*[F.sum(F.col("shared")[i]) for i in range(count)]))

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for sites in batches:
            found = []
            for row in sites.itertuples(index=False):
                level, lift, year_cos, year_sin, day_cos, day_sin = _solve(np.array(row.all), 6, np.full(6, 1e-3), np.zeros(6))
                tilt, east = row.lat / 90, np.radians(row.lon)
                guess = np.array([level + lift * abs(tilt), year_cos * tilt, year_sin * tilt,
                                  day_cos * np.cos(east) + day_sin * np.sin(east), day_sin * np.cos(east) - day_cos * np.sin(east)])
                found.append(_solve(np.array(row.own), 5, np.full(5, rows_of_guess), guess))
            yield pd.DataFrame({"site": sites["site"], "waves": found})

    beside = sums.select("site", F.col("_lat").alias("lat"), F.col("_lon").alias("lon"), "own", whole.scalar().alias("all"))
    return beside.mapInPandas(solve, "site string, waves array<double>")


def forecast_solar(models: DataFrame, first: date, last: date, rules: ScoreRules = DEFAULT_RULES) -> DataFrame:
    """``predicted_solar`` for every site, day and daylight hour from ``first`` to ``last``."""
    hours = F.sequence(F.lit(rules.daylight_first), F.lit(rules.daylight_last))
    times = models.withColumn("day", F.explode(F.sequence(F.lit(first), F.lit(last)))).withColumn("hour", F.explode(hours))
    terms = [F.col("waves")[i] * w for i, w in enumerate(_waves(F.col("day"), F.col("hour")))]
    return times.select("site", "day", "hour", sum(terms[1:], terms[0]).alias("predicted_solar"))
