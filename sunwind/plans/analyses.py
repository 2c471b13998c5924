"""Business analyses of a lake folder.

Each function takes a Spark session and a lake folder holding the tables as
``<name>.parquet`` and returns the answer as a lazy DataFrame.  Gold rows
are derived from ``observations`` on the fly (scoring is a narrow
projection inside the scan's stage), so no analysis depends on a gold
table having been written first.

Each analysis has DuckDB SQL beside it that states the same answer over the
same tables; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sunwind.operators import analytics as A
from sunwind.operators.bootstrap import solar_hour_bootstrap_band as bootstrap_band
from sunwind.operators.coverage import reporting_gaps as gaps_of
from sunwind.operators.coverage import site_coverage as coverage_of
from sunwind.operators.gold import calendar_columns as calendar_of_dt
from sunwind.operators.gold import solar_scores, to_gold, wind_scores
from sunwind.operators.outliers import suspect_temperatures as suspects_of
from sunwind.operators.site_pairs import pair_sites as pairs_of
from sunwind.sources.tables import read_table


def gold_of(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Gold rows of the lake's refined observations."""
    return to_gold(read_table(spark, lake_dir, "observations"))


# Gold rows of the observations table in DuckDB: UTC calendar columns and
# both scores (7 to 18 o'clock, 0.8 * temp - 0.2 * clouds, 10 * wind speed,
# two decimals); ``+ 0e0`` turns a rounded -0.0 into 0.0 as Spark does.
def gold_sql(source: str = "observations") -> str:
    """CTEs ``cal`` and ``gold`` over any relation with the eight observation columns."""
    return f"""
WITH cal AS (
  SELECT *, CAST(observed_at AS DATE) AS day,
         CAST(hour(observed_at) AS INTEGER) AS hour,
         CAST(month(observed_at) AS INTEGER) AS month
  FROM (SELECT dt, lat, lon, temp, humidity, wind_speed, clouds, site,
               make_timestamp(dt * 1000000) AS observed_at FROM {source})
), gold AS (
  SELECT dt, lat, lon, temp, humidity, wind_speed, clouds, site, observed_at, day, hour, month,
         CASE WHEN hour BETWEEN 7 AND 18 THEN round(8e-1 * temp - 2e-1 * clouds, 2) + 0e0
              ELSE 0e0 END AS solar_score,
         round(10e0 * wind_speed, 2) + 0e0 AS wind_score
  FROM cal
)
"""


GOLD_SQL = gold_sql("observations")


def daily_sql(gold_ctes: str) -> str:
    """``gold_ctes`` plus a ``daily`` CTE of mean scores per site and day."""
    return gold_ctes + f""", daily AS (
  SELECT site, day, {_mean_sql('solar_score')} AS mean_solar, {_mean_sql('wind_score')} AS mean_wind
  FROM gold WHERE day IS NOT NULL AND site IS NOT NULL GROUP BY site, day)
"""


TOP_DAYS_SELECT = """
SELECT site, rank, day, mean_solar, mean_wind FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY site ORDER BY mean_solar DESC NULLS LAST, day)
                 AS INTEGER) AS rank
  FROM daily) WHERE rank <= 3
"""


def _mean_sql(x: str) -> str:
    return f"sum(CAST(round({x} * 100) AS BIGINT)) / (100e0 * count({x}))"


def score_rows(spark: SparkSession, lake_dir: str) -> DataFrame:
    """All 14 gold columns of every observation (the rows that score_gold writes)."""
    return gold_of(spark, lake_dir)


SCORE_ROWS_SQL = GOLD_SQL + "SELECT * FROM gold"


def solar_score(spark: SparkSession, lake_dir: str) -> DataFrame:
    return solar_scores(read_table(spark, lake_dir, "observations"))


SOLAR_SCORE_SQL = GOLD_SQL + "SELECT site, dt, temp, clouds, hour, solar_score FROM gold"


def wind_score(spark: SparkSession, lake_dir: str) -> DataFrame:
    return wind_scores(read_table(spark, lake_dir, "observations"))


WIND_SCORE_SQL = GOLD_SQL + "SELECT site, dt, wind_speed, wind_score FROM gold"


def calendar_columns(spark: SparkSession, lake_dir: str) -> DataFrame:
    return calendar_of_dt(read_table(spark, lake_dir, "observations"))


CALENDAR_COLUMNS_SQL = (
    GOLD_SQL + "SELECT DISTINCT dt, observed_at, day, hour, month FROM cal"
)


def calendar_local_zone(spark: SparkSession, lake_dir: str) -> DataFrame:
    return A.calendar_local_zone(
        read_table(spark, lake_dir, "observations"), read_table(spark, lake_dir, "site_registry")
    )


CALENDAR_LOCAL_ZONE_SQL = """
WITH keys AS (SELECT DISTINCT o.site, o.dt, coalesce(r.zone, 'Etc/UTC') AS zone
              FROM observations o LEFT JOIN site_registry r ON o.site = r.site
              WHERE o.dt IS NOT NULL),
loc AS (SELECT site, dt, zone, timezone(zone, to_timestamp(dt)) AS observed_at FROM keys)
SELECT site, dt, zone, observed_at, CAST(observed_at AS DATE) AS day,
       CAST(hour(observed_at) AS INTEGER) AS hour, CAST(month(observed_at) AS INTEGER) AS month
FROM loc
"""


def filter_daylight(spark: SparkSession, lake_dir: str) -> DataFrame:
    return A.filter_daylight(gold_of(spark, lake_dir))


FILTER_DAYLIGHT_SQL = GOLD_SQL + "SELECT * FROM gold WHERE hour BETWEEN 7 AND 18"


def filter_site(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Gold rows of the site with the most observations."""
    observations = read_table(spark, lake_dir, "observations")
    return A.filter_site(to_gold(observations), A.busiest_site(observations))


FILTER_SITE_SQL = GOLD_SQL + """
SELECT * FROM gold WHERE site = (
  SELECT site FROM observations WHERE site IS NOT NULL
  GROUP BY site ORDER BY count(*) DESC, site LIMIT 1)
"""


def cloud_solar_points(spark: SparkSession, lake_dir: str) -> DataFrame:
    return A.cloud_solar_points(gold_of(spark, lake_dir))


CLOUD_SOLAR_POINTS_SQL = GOLD_SQL + """
SELECT site, clouds, solar_score FROM gold
WHERE hour BETWEEN 7 AND 18 AND clouds IS NOT NULL AND solar_score IS NOT NULL
"""


def table_shape(spark: SparkSession, lake_dir: str) -> DataFrame:
    return A.table_shape(gold_of(spark, lake_dir))


TABLE_SHAPE_SQL = "SELECT count(*) AS n_rows, CAST(14 AS INTEGER) AS n_columns FROM observations"


def preview(spark: SparkSession, lake_dir: str) -> DataFrame:
    return A.preview(gold_of(spark, lake_dir), 5)


PREVIEW_SQL = GOLD_SQL + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY site ASC NULLS LAST, dt ASC NULLS LAST,
         lat ASC NULLS LAST, lon ASC NULLS LAST, temp ASC NULLS LAST, humidity ASC NULLS LAST,
         wind_speed ASC NULLS LAST, clouds ASC NULLS LAST) AS INTEGER) AS rn, *
  FROM gold) WHERE rn <= 5
"""


def daily_scores(spark: SparkSession, lake_dir: str) -> DataFrame:
    return A.daily_scores(gold_of(spark, lake_dir))


DAILY_SQL = daily_sql(GOLD_SQL)
DAILY_SCORES_SQL = DAILY_SQL + "SELECT * FROM daily"


def wind_by_day(spark: SparkSession, lake_dir: str) -> DataFrame:
    return A.wind_by_day(gold_of(spark, lake_dir))


WIND_BY_DAY_SQL = DAILY_SQL + "SELECT day, site, mean_wind FROM daily"


def solar_by_hour(spark: SparkSession, lake_dir: str) -> DataFrame:
    return A.solar_by_hour(gold_of(spark, lake_dir))


SOLAR_BY_HOUR_SQL = GOLD_SQL + f"""
SELECT site, hour, count(solar_score) AS n, {_mean_sql('solar_score')} AS mean_solar,
       1.96e0 * stddev_samp(solar_score) / sqrt(count(solar_score)) AS ci_half_width
FROM gold WHERE hour BETWEEN 7 AND 18 AND solar_score IS NOT NULL GROUP BY site, hour
"""


def solar_by_month(spark: SparkSession, lake_dir: str) -> DataFrame:
    return A.solar_by_month(gold_of(spark, lake_dir))


SOLAR_BY_MONTH_SQL = GOLD_SQL + f"""
SELECT site, month, {_mean_sql('solar_score')} AS mean_solar
FROM gold WHERE hour BETWEEN 7 AND 18 AND solar_score IS NOT NULL GROUP BY site, month
"""


def solar_hour_month_profile(spark: SparkSession, lake_dir: str) -> DataFrame:
    return A.solar_hour_month_profile(gold_of(spark, lake_dir))


SOLAR_HOUR_MONTH_PROFILE_SQL = GOLD_SQL + f"""
SELECT site, month, hour, count(solar_score) AS n, {_mean_sql('solar_score')} AS mean_solar
FROM gold WHERE hour BETWEEN 7 AND 18 AND solar_score IS NOT NULL GROUP BY site, month, hour
"""


def cloud_impact(spark: SparkSession, lake_dir: str) -> DataFrame:
    return A.cloud_impact(gold_of(spark, lake_dir), 10)


CLOUD_IMPACT_SQL = GOLD_SQL + f"""
SELECT site, CAST(floor(clouds / 10) AS INTEGER) AS cloud_band, count(*) AS n,
       {_mean_sql('solar_score')} AS mean_solar
FROM gold WHERE hour BETWEEN 7 AND 18 AND clouds IS NOT NULL AND solar_score IS NOT NULL
GROUP BY 1, 2
"""


def solar_by_local_hour(spark: SparkSession, lake_dir: str) -> DataFrame:
    return A.local_hour_profile(
        read_table(spark, lake_dir, "observations"), read_table(spark, lake_dir, "site_registry")
    )


SOLAR_BY_LOCAL_HOUR_SQL = f"""
WITH loc AS (
  SELECT o.*, CAST(hour(timezone(coalesce(r.zone, 'Etc/UTC'), to_timestamp(o.dt))) AS INTEGER) AS hour
  FROM observations o LEFT JOIN site_registry r ON o.site = r.site WHERE o.dt IS NOT NULL
), scored AS (
  SELECT site, hour, round(8e-1 * temp - 2e-1 * clouds, 2) + 0e0 AS solar_score
  FROM loc WHERE hour BETWEEN 7 AND 18
)
SELECT site, hour, count(solar_score) AS n, {_mean_sql('solar_score')} AS mean_solar,
       1.96e0 * stddev_samp(solar_score) / sqrt(count(solar_score)) AS ci_half_width
FROM scored WHERE solar_score IS NOT NULL GROUP BY site, hour
"""


def cloud_solar_regression(spark: SparkSession, lake_dir: str) -> DataFrame:
    return A.cloud_solar_regression(gold_of(spark, lake_dir))


CLOUD_SOLAR_REGRESSION_SQL = GOLD_SQL + """
, pts AS (SELECT site, CAST(clouds AS DOUBLE) AS x, solar_score AS y FROM gold
          WHERE hour BETWEEN 7 AND 18 AND clouds IS NOT NULL AND solar_score IS NOT NULL)
SELECT site, count(*) AS n,
       CASE WHEN var_samp(x) > 0 THEN covar_samp(x, y) / var_samp(x) END AS slope,
       CASE WHEN var_samp(x) > 0 THEN avg(y) - covar_samp(x, y) / var_samp(x) * avg(x) END
         AS intercept,
       CASE WHEN var_samp(x) > 0 AND var_samp(y) > 0
            THEN covar_samp(x, y) / sqrt(var_samp(x) * var_samp(y)) END AS correlation
FROM pts GROUP BY site
"""


def condition_correlations(spark: SparkSession, lake_dir: str) -> DataFrame:
    return A.condition_correlations(gold_of(spark, lake_dir))


def _correlation_sql(condition: str) -> str:
    return f"""
SELECT site, '{condition}' AS condition, count(*) AS n,
       CASE WHEN var_samp(x) > 0 AND var_samp(y) > 0
            THEN covar_samp(x, y) / sqrt(var_samp(x) * var_samp(y)) END AS correlation
FROM (SELECT site, CAST({condition} AS DOUBLE) AS x, solar_score AS y FROM gold
      WHERE hour BETWEEN 7 AND 18 AND {condition} IS NOT NULL AND solar_score IS NOT NULL)
GROUP BY site"""


CONDITION_CORRELATIONS_SQL = GOLD_SQL + " UNION ALL ".join(
    _correlation_sql(c) for c in A.CONDITIONS
)


def top_solar_days(spark: SparkSession, lake_dir: str) -> DataFrame:
    return A.top_solar_days(A.daily_scores(gold_of(spark, lake_dir)), 3)


TOP_SOLAR_DAYS_SQL = DAILY_SQL + TOP_DAYS_SELECT


def calmest_day(spark: SparkSession, lake_dir: str) -> DataFrame:
    return A.calmest_day(A.daily_scores(gold_of(spark, lake_dir)))


CALMEST_DAY_SQL = DAILY_SQL + """
SELECT site, day, mean_solar, mean_wind FROM (
  SELECT *, row_number() OVER (PARTITION BY site ORDER BY mean_wind, day) AS rn
  FROM daily WHERE mean_wind IS NOT NULL) WHERE rn = 1
"""


def extreme_days(spark: SparkSession, lake_dir: str) -> DataFrame:
    return A.extreme_days(A.daily_scores(gold_of(spark, lake_dir)))


def _extreme_sql(metric: str, column: str, extreme: str, direction: str) -> str:
    return f"""
SELECT site, '{metric}' AS metric, '{extreme}' AS extreme, day, {column} AS value FROM (
  SELECT *, row_number() OVER (PARTITION BY site ORDER BY {column} {direction}, day) AS rn
  FROM daily WHERE {column} IS NOT NULL) WHERE rn = 1"""


EXTREME_DAYS_SQL = DAILY_SQL + " UNION ALL ".join(
    _extreme_sql(m, c, e, d)
    for m, c in (("solar", "mean_solar"), ("wind", "mean_wind"))
    for e, d in (("best", "DESC"), ("worst", "ASC"))
)


def rank_sites(spark: SparkSession, lake_dir: str) -> DataFrame:
    return A.rank_sites(gold_of(spark, lake_dir))


RANK_SITES_SQL = GOLD_SQL + f""", means AS (
  SELECT site, {_mean_sql("CASE WHEN hour BETWEEN 7 AND 18 THEN solar_score END")} AS mean_solar,
         {_mean_sql('wind_score')} AS mean_wind FROM gold GROUP BY site)
SELECT site, mean_solar, mean_wind,
       CASE WHEN mean_solar IS NOT NULL THEN CAST(rank() OVER (ORDER BY mean_solar DESC NULLS LAST) AS INTEGER) END
         AS solar_rank,
       CASE WHEN mean_wind IS NOT NULL THEN CAST(rank() OVER (ORDER BY mean_wind DESC NULLS LAST) AS INTEGER) END
         AS wind_rank
FROM means
"""


def daily_extremes_local_zone(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Best and worst solar day per site, by the site's own calendar."""
    return A.solar_extremes_local(read_table(spark, lake_dir, "observations"), read_table(spark, lake_dir, "site_registry"))


DAILY_EXTREMES_LOCAL_ZONE_SQL = f"""
WITH loc AS (
  SELECT o.*, timezone(coalesce(r.zone, 'Etc/UTC'), to_timestamp(o.dt)) AS observed_at
  FROM observations o LEFT JOIN site_registry r ON o.site = r.site WHERE o.dt IS NOT NULL
), scored AS (
  SELECT site, CAST(observed_at AS DATE) AS day,
         CASE WHEN hour(observed_at) BETWEEN 7 AND 18 THEN round(8e-1 * temp - 2e-1 * clouds, 2) + 0e0
              ELSE 0e0 END AS solar_score FROM loc
), daily AS (SELECT site, day, {_mean_sql('solar_score')} AS value FROM scored GROUP BY site, day),
ranked AS (SELECT *, row_number() OVER (PARTITION BY site ORDER BY value DESC, day) AS b,
                  row_number() OVER (PARTITION BY site ORDER BY value, day) AS w
           FROM daily WHERE value IS NOT NULL)
SELECT site, 'best' AS extreme, day, value FROM ranked WHERE b = 1
UNION ALL SELECT site, 'worst', day, value FROM ranked WHERE w = 1
"""


def reporting_gaps(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every period of more than a day in which a site sent nothing."""
    return gaps_of(read_table(spark, lake_dir, "observations"))


REPORTING_GAPS_SQL = """
WITH t AS (SELECT DISTINCT site, dt FROM observations WHERE dt IS NOT NULL),
n AS (SELECT site, dt, lead(dt) OVER (PARTITION BY site ORDER BY dt) AS nxt, (SELECT max(dt) FROM t) AS newest FROM t)
SELECT site, make_timestamp(dt * 1000000) AS gap_start, make_timestamp(nxt * 1000000) AS gap_end,
       coalesce(nxt, newest) - dt AS gap_seconds
FROM n WHERE coalesce(nxt, newest) - dt > 86400
"""


def pair_sites(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Which sites balance each other: near -1 one is strong when the other is weak."""
    return pairs_of(A.daily_scores(gold_of(spark, lake_dir)))


PAIR_SITES_SQL = DAILY_SQL + " UNION ALL ".join(
    f"""
SELECT a.site AS site_a, b.site AS site_b, '{score}' AS score, count(*) AS days,
       CASE WHEN min(a.{mean}) < max(a.{mean}) AND min(b.{mean}) < max(b.{mean}) THEN corr(a.{mean}, b.{mean}) END AS correlation
FROM daily a JOIN daily b ON a.day = b.day AND a.site < b.site
WHERE a.{mean} IS NOT NULL AND b.{mean} IS NOT NULL GROUP BY a.site, b.site
"""
    for score, mean in (("solar", "mean_solar"), ("wind", "mean_wind"))
)


def suspect_temperatures(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Readings whose temperature is far from the rest of their site's month."""
    return suspects_of(read_table(spark, lake_dir, "observations"))


# q1 and q3 are four times the quartiles, so all comparisons are of exact decimals.
SUSPECT_TEMPERATURES_SQL = """
WITH r AS (SELECT *, date_trunc('month', make_timestamp(dt * 1000000)) AS m, CAST(temp AS DECIMAL(18, 6)) AS t
           FROM observations WHERE dt IS NOT NULL AND isfinite(temp)),
l AS (SELECT site, m, list(t ORDER BY t) AS v, CAST(count(*) - 1 AS INTEGER) AS n FROM r GROUP BY site, m),
q AS (SELECT site, m, (4 - n % 4) * v[n // 4 + 1] + (n % 4) * coalesce(v[n // 4 + 2], 0) AS q1,
             (4 - 3 * n % 4) * v[3 * n // 4 + 1] + (3 * n % 4) * coalesce(v[3 * n // 4 + 2], 0) AS q3 FROM l),
b AS (SELECT site, m, CAST(q1 AS DECIMAL(24, 6)) AS q1, CAST(q3 AS DECIMAL(24, 6)) AS q3 FROM q)
SELECT dt, lat, lon, temp, humidity, wind_speed, clouds, r.site,
       CAST(4 * q1 - 3 * q3 AS DOUBLE) / 4 AS low, CAST(4 * q3 - 3 * q1 AS DOUBLE) / 4 AS high
FROM r JOIN b ON r.site IS NOT DISTINCT FROM b.site AND r.m IS NOT DISTINCT FROM b.m
WHERE 4 * t < 4 * q1 - 3 * q3 OR 4 * t > 4 * q3 - 3 * q1
"""


def solar_hour_bootstrap_band(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Hourly daylight solar mean per site with a 1,000-resample bootstrapped 95% band."""
    return bootstrap_band(gold_of(spark, lake_dir))


def site_coverage(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per registry site: readings, UTC days covered, readings without a time, first and last day."""
    return coverage_of(
        read_table(spark, lake_dir, "observations"), read_table(spark, lake_dir, "site_registry")
    )


SITE_COVERAGE_SQL = """
WITH d AS (
  SELECT site, CAST(make_timestamp(dt * 1000000) AS DATE) AS day, count(*) AS n,
         count(*) FILTER (WHERE dt IS NULL) AS no_time
  FROM observations GROUP BY 1, 2
), s AS (
  SELECT site, sum(n) AS readings, count(day) AS days, sum(no_time) AS no_time,
         min(day) AS first_day, max(day) AS last_day
  FROM d GROUP BY site
)
SELECT r.site, r.zone, CAST(coalesce(s.readings, 0) AS BIGINT) AS readings,
       CAST(coalesce(s.days, 0) AS BIGINT) AS days,
       CAST(coalesce(s.no_time, 0) AS BIGINT) AS readings_without_time, s.first_day, s.last_day
FROM site_registry r LEFT JOIN s ON r.site = s.site
"""
