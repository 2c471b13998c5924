"""The business analyses over gold rows.

Every grouping is a built-in hash aggregation with map-side partial
aggregation, so a site that holds a large share of the rows is combined
inside each input task before anything is shuffled.  Rankings run over the
small daily tables (one row per site and day), never over raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunwind.config import DEFAULT_RULES, FALLBACK_ZONE, ScoreRules
from sunwind.functions.calendar import calendar_of, wall_clock
from sunwind.functions.scores import is_daylight, solar_score
from sunwind.functions.stats import ci_half_width, exact_mean, ols_slope, pair_count, pearson
from sunwind.schemas import GOLD_COLUMNS

# --- filters and projections -------------------------------------------------


def filter_daylight(gold: DataFrame, first: int = 7, last: int = 18) -> DataFrame:
    """Rows whose hour lies between ``first`` and ``last``, both included; null hours dropped."""
    return gold.where(F.col("hour").between(first, last))


def filter_site(gold: DataFrame, site: str) -> DataFrame:
    """Rows of one site, compared exactly (case, spaces and Unicode matter)."""
    return gold.where(F.col("site") == F.lit(site))


def busiest_site(df: DataFrame) -> str | None:
    """The site with the most rows (ties to the smallest code), or None for no rows."""
    top = (
        df.groupBy("site")
        .count()
        .where(F.col("site").isNotNull())
        .orderBy(F.col("count").desc(), F.col("site"))
        .limit(1)
        .collect()
    )
    return top[0]["site"] if top else None


def cloud_solar_points(gold: DataFrame, rules: ScoreRules = DEFAULT_RULES) -> DataFrame:
    """Daylight points of cloud cover against solar score, repeats kept."""
    return (
        filter_daylight(gold, rules.daylight_first, rules.daylight_last)
        .where(F.col("clouds").isNotNull() & F.col("solar_score").isNotNull())
        .select("site", "clouds", "solar_score")
    )


def table_shape(df: DataFrame) -> DataFrame:
    """One row: the row count and the column count."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"), F.lit(len(df.columns)).cast("int").alias("n_columns")
    )


PREVIEW_ORDER = ["site", "dt", "lat", "lon", "temp", "humidity", "wind_speed", "clouds"]


def preview(gold: DataFrame, n: int = 5, order: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows under a total ordering (ascending, nulls last), numbered from 1.

    The limit runs as a per-partition top-n followed by a merge of ``n`` rows
    per partition, so no partition is sorted in full and nothing is
    gathered in one place but those few rows.
    """
    keys = [F.col(c).asc_nulls_last() for c in (order or PREVIEW_ORDER)]
    top = gold.orderBy(*keys).limit(n)
    numbered = top.withColumn("rn", F.row_number().over(Window.orderBy(*keys)))
    return numbered.select("rn", *gold.columns)


# --- aggregations --------------------------------------------------------------


def daily_scores(gold: DataFrame, digits: int = 2) -> DataFrame:
    """Mean solar and wind score per site and day over all hours, night zeros included."""
    return (
        gold.where(F.col("day").isNotNull() & F.col("site").isNotNull())
        .groupBy("site", "day")
        .agg(
            exact_mean(F.col("solar_score"), digits).alias("mean_solar"),
            exact_mean(F.col("wind_score"), digits).alias("mean_wind"),
        )
    )


def wind_by_day(gold: DataFrame, digits: int = 2) -> DataFrame:
    """Mean wind score per day and site."""
    return (
        gold.where(F.col("day").isNotNull() & F.col("site").isNotNull())
        .groupBy("day", "site")
        .agg(exact_mean(F.col("wind_score"), digits).alias("mean_wind"))
    )


def _daylight(rules: ScoreRules):
    return is_daylight(F.col("hour"), rules)


def _profile(gold: DataFrame, keys: list[str], rules: ScoreRules, band: bool) -> DataFrame:
    """Count and exact mean (and band) of daylight solar scores per ``keys``.

    No row filter refers to the hour: a filter would be pushed below the
    projection that derives it and repeat the derivation.  The aggregates
    take only daylight scores instead, and groups without any are dropped
    after aggregating, which keeps exactly the groups a daylight filter
    would.
    """
    score = F.when(_daylight(rules), F.col("solar_score"))
    aggs = [
        F.count(F.col("_day_score")).alias("n"),
        exact_mean(F.col("_day_score"), rules.digits).alias("mean_solar"),
    ]
    if band:
        aggs.append(ci_half_width(F.col("_day_score")).alias("ci_half_width"))
    return (
        gold.select(*keys, score.alias("_day_score"))
        .groupBy(*keys)
        .agg(*aggs)
        .where(F.col("n") > 0)
    )


def solar_by_hour(gold: DataFrame, rules: ScoreRules = DEFAULT_RULES) -> DataFrame:
    """Mean daylight solar score per site and hour, with count and a normal 95% band."""
    return _profile(gold, ["site", "hour"], rules, True)


def solar_by_month(gold: DataFrame, rules: ScoreRules = DEFAULT_RULES) -> DataFrame:
    """Mean daylight solar score per site and month of year (years pooled)."""
    return _profile(gold, ["site", "month"], rules, False).select("site", "month", "mean_solar")


def solar_hour_month_profile(gold: DataFrame, rules: ScoreRules = DEFAULT_RULES) -> DataFrame:
    """Mean daylight solar score and count per site, month and hour."""
    return _profile(gold, ["site", "month", "hour"], rules, False).select(
        "site", "month", "hour", "n", "mean_solar"
    )


def cloud_impact(gold: DataFrame, width: int = 10, rules: ScoreRules = DEFAULT_RULES) -> DataFrame:
    """Row count and mean daylight solar score per site and cloud band ``floor(clouds / width)``."""
    band = F.floor(F.col("clouds") / F.lit(width)).cast("int")
    score = F.when(_daylight(rules) & F.col("clouds").isNotNull(), F.col("solar_score"))
    return (
        gold.select("site", band.alias("cloud_band"), score.alias("_day_score"))
        .groupBy("site", "cloud_band")
        .agg(
            F.count(F.col("_day_score")).alias("n"),
            exact_mean(F.col("_day_score"), rules.digits).alias("mean_solar"),
        )
        .where(F.col("n") > 0)
    )


def local_hour_profile(
    observations: DataFrame, registry: DataFrame, rules: ScoreRules = DEFAULT_RULES
) -> DataFrame:
    """Hourly daylight solar profile per site, with hour and daylight taken in the site's own zone.

    The registry is a fixed list of sites; it is joined on ``site`` and
    Spark broadcasts it from its measured size.  The local hour costs a zone
    conversion per row, so no row filter refers to it (a filter would be
    pushed below the projection and repeat the conversion).  Instead the
    aggregates take only daylight scores, and hours without any, the night
    hours among them, are dropped after aggregating.
    """
    local = with_local_calendar(observations.where(F.col("dt").isNotNull()), registry)
    hour = F.col("hour")
    score = solar_score(hour, F.col("temp"), F.col("clouds"), rules)
    daylight_score = F.when(is_daylight(hour, rules), score)
    profile = (
        local.select("site", "hour", daylight_score.alias("solar_score"))
        .groupBy("site", "hour")
        .agg(
            F.count("solar_score").alias("n"),
            exact_mean(F.col("solar_score"), rules.digits).alias("mean_solar"),
            ci_half_width(F.col("solar_score")).alias("ci_half_width"),
        )
    )
    return profile.where(F.col("n") > 0)


def with_local_calendar(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Add ``zone`` (the site's registry zone, or Etc/UTC) and calendar columns in that zone."""
    zones = registry.select("site", F.col("zone").alias("_registry_zone"))
    joined = df.join(zones, on="site", how="left")
    zone = F.coalesce(F.col("_registry_zone"), F.lit(FALLBACK_ZONE))
    observed_at = wall_clock(F.col("dt"), F.col("zone"))
    return (
        joined.withColumn("zone", zone)
        .drop("_registry_zone")
        .withColumn("observed_at", observed_at)
        .withColumns(calendar_of(F.col("observed_at")))
    )


def calendar_local_zone(observations: DataFrame, registry: DataFrame) -> DataFrame:
    """Calendar columns of each distinct (site, dt) in the site's own zone."""
    keys = observations.where(F.col("dt").isNotNull()).select("site", "dt").distinct()
    return with_local_calendar(keys, registry).select(
        "site", "dt", "zone", "observed_at", "day", "hour", "month"
    )


def cloud_solar_regression(gold: DataFrame, rules: ScoreRules = DEFAULT_RULES) -> DataFrame:
    """Least-squares line and Pearson correlation of daylight solar score on cloud cover, per site.

    Pairs are daylight rows with both values; night rows enter the
    aggregates as nulls, which every aggregate here skips.
    """
    day = _daylight(rules)
    both = day & F.col("clouds").isNotNull() & F.col("solar_score").isNotNull()
    points = gold.select(
        "site",
        F.when(both, F.col("clouds").cast("double")).alias("_x"),
        F.when(both, F.col("solar_score")).alias("_y"),
    )
    x, y = F.col("_x"), F.col("_y")
    fitted = points.groupBy("site").agg(
        F.count(x).alias("n"),
        ols_slope(x, y).alias("slope"),
        F.avg(x).alias("_mx"),
        F.avg(y).alias("_my"),
        pearson(x, y).alias("correlation"),
    )
    intercept = F.col("_my") - F.col("slope") * F.col("_mx")
    return fitted.where(F.col("n") > 0).select(
        "site", "n", "slope", F.when(F.col("slope").isNotNull(), intercept).alias("intercept"),
        "correlation",
    )


CONDITIONS = ["clouds", "temp", "humidity", "wind_speed"]


def condition_correlations(
    gold: DataFrame, rules: ScoreRules = DEFAULT_RULES, conditions: list[str] | None = None
) -> DataFrame:
    """Pearson correlation of each weather condition with the daylight solar score, per site.

    All conditions are aggregated in one pass per site (one shuffle of
    partial aggregates); the small per-site result is then unpivoted.  Night
    rows enter as nulls, which the pair counts and correlations skip.
    """
    conditions = conditions or CONDITIONS
    day = _daylight(rules)
    daylight = gold.select(
        "site",
        F.when(day, F.col("solar_score")).alias("_y"),
        *[F.when(day, F.col(c).cast("double")).alias(f"_x_{c}") for c in conditions],
    )
    y = F.col("_y")
    aggs = []
    for c in conditions:
        x = F.col(f"_x_{c}")
        aggs += [pair_count(x, y).alias(f"n_{c}"), pearson(x, y).alias(f"r_{c}")]
    wide = daylight.groupBy("site").agg(*aggs)
    long = wide.select(
        "site",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("condition"),
                        F.col(f"n_{c}").alias("n"),
                        F.col(f"r_{c}").alias("correlation"),
                    )
                    for c in conditions
                ]
            )
        ).alias("_c"),
    ).select("site", "_c.condition", "_c.n", "_c.correlation")
    return long.where(F.col("n") > 0)


# --- rankings over daily rows ---------------------------------------------------


def top_days(daily: DataFrame, k: int = 3, by: str = "mean_solar") -> DataFrame:
    """Per site the first ``k`` days by ``by`` descending (nulls last), ties to the earlier day."""
    order = Window.partitionBy("site").orderBy(F.col(by).desc_nulls_last(), F.col("day").asc())
    return (
        daily.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("site", "rank", "day", "mean_solar", "mean_wind")
    )


def top_solar_days(daily: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best solar days per site."""
    return top_days(daily, k, "mean_solar")


def calmest_day(daily: DataFrame) -> DataFrame:
    """Per site the whole daily row with the lowest mean wind; null means ignored, earlier day wins."""
    order = Window.partitionBy("site").orderBy(F.col("mean_wind").asc(), F.col("day").asc())
    return (
        daily.where(F.col("mean_wind").isNotNull())
        .withColumn("_rn", F.row_number().over(order))
        .where(F.col("_rn") == 1)
        .select("site", "day", "mean_solar", "mean_wind")
    )


def extreme_days(daily: DataFrame) -> DataFrame:
    """Best and worst day per site for each mean score; null values ignored, earlier day wins ties."""
    long = daily.select(
        "site",
        "day",
        F.explode(
            F.array(
                F.struct(F.lit("solar").alias("metric"), F.col("mean_solar").alias("value")),
                F.struct(F.lit("wind").alias("metric"), F.col("mean_wind").alias("value")),
            )
        ).alias("_m"),
    ).select("site", "day", "_m.metric", "_m.value")
    long = long.where(F.col("value").isNotNull())
    best = Window.partitionBy("site", "metric").orderBy(F.col("value").desc(), F.col("day"))
    worst = Window.partitionBy("site", "metric").orderBy(F.col("value").asc(), F.col("day"))
    ranked = long.withColumn("_best", F.row_number().over(best)).withColumn(
        "_worst", F.row_number().over(worst)
    )
    picked = ranked.where((F.col("_best") == 1) | (F.col("_worst") == 1))
    extremes = picked.select(
        "site",
        "metric",
        "day",
        "value",
        F.explode(
            F.array_compact(
                F.array(
                    F.when(F.col("_best") == 1, F.lit("best")),
                    F.when(F.col("_worst") == 1, F.lit("worst")),
                )
            )
        ).alias("extreme"),
    )
    return extremes.select("site", "metric", "extreme", "day", "value")


def solar_extremes_local(
    observations: DataFrame, registry: DataFrame, rules: ScoreRules = DEFAULT_RULES
) -> DataFrame:
    """Best and worst day per site by mean solar score, with days and daylight hours in the site's own zone."""
    local = with_local_calendar(observations.where(F.col("dt").isNotNull()), registry)
    score = solar_score(F.col("hour"), F.col("temp"), F.col("clouds"), rules)
    scored = local.select("site", "day", score.alias("solar_score"), F.lit(None).cast("double").alias("wind_score"))
    return extreme_days(daily_scores(scored, rules.digits)).where("metric = 'solar'").select("site", "extreme", "day", "value")


def current_potential(gold: DataFrame) -> DataFrame:
    """Each site's newest gold row, as a whole; rows without a site or a time don't count."""
    newest = F.max_by(F.struct(*GOLD_COLUMNS), "dt").alias("_row")
    timed = gold.where(F.col("site").isNotNull() & F.col("dt").isNotNull())
    return timed.groupBy("site").agg(newest).select(*[F.col(f"_row.{c}").alias(c) for c in GOLD_COLUMNS])


def rank_sites(gold: DataFrame, rules: ScoreRules = DEFAULT_RULES) -> DataFrame:
    """Sites by mean daylight solar score and by mean wind score; equal means share a rank, null means have none."""
    day_score = F.when(_daylight(rules), F.col("solar_score"))
    means = gold.select("site", day_score.alias("_solar"), F.col("wind_score").alias("_wind")).groupBy("site").agg(
        exact_mean(F.col("_solar"), rules.digits).alias("mean_solar"),
        exact_mean(F.col("_wind"), rules.digits).alias("mean_wind"),
    )

    def place(mean: str):
        # The ranking covers one row per site.
        return F.when(F.col(mean).isNotNull(), F.rank().over(Window.orderBy(F.col(mean).desc_nulls_last())))

    return means.withColumns({"solar_rank": place("mean_solar"), "wind_rank": place("mean_wind")})


__all__ = [
    "busiest_site",
    "calendar_local_zone",
    "calmest_day",
    "cloud_impact",
    "cloud_solar_points",
    "cloud_solar_regression",
    "condition_correlations",
    "current_potential",
    "daily_scores",
    "extreme_days",
    "filter_daylight",
    "filter_site",
    "local_hour_profile",
    "preview",
    "rank_sites",
    "solar_by_hour",
    "solar_by_month",
    "solar_extremes_local",
    "solar_hour_month_profile",
    "table_shape",
    "top_days",
    "top_solar_days",
    "wind_by_day",
    "with_local_calendar",
]
