"""Queries over the refined table of a lake folder (``observations``)."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunwind.operators import forecast
from sunwind.operators import listing as L
from sunwind.operators.distributions import daily_summaries, monthly_distributions
from sunwind.operators.gold import to_gold
from sunwind.operators.normalize import dedupe_observations as dedupe_rows
from sunwind.operators.normalize import drop_incomplete as complete_rows
from sunwind.operators.screening import KEPT, screen
from sunwind.operators.series import MEASUREMENTS
from sunwind.operators.series import hourly_series as series_of
from sunwind.plans.batch import score_gold as score_job
from sunwind.plans.batch import screen_observations as screen_job
from sunwind.session import run_folder
from sunwind.sources.files import scan_parquet as read_refined
from sunwind.sources.tables import read_table, table_path

# Stamp of the archiving examples.
EXAMPLE_STAMP = datetime(2025, 1, 2, 3, 4, 5, tzinfo=timezone.utc)


def scan_parquet(spark: SparkSession, lake_dir: str) -> DataFrame:
    return read_refined(spark, table_path(lake_dir, "observations"))


SCAN_PARQUET_SQL = "SELECT dt, lat, lon, temp, humidity, wind_speed, clouds, site FROM observations"


def drop_incomplete(spark: SparkSession, lake_dir: str) -> DataFrame:
    return complete_rows(read_table(spark, lake_dir, "observations"))


DROP_INCOMPLETE_SQL = SCAN_PARQUET_SQL + " WHERE site IS NOT NULL AND dt IS NOT NULL"


def dedupe_observations(spark: SparkSession, lake_dir: str) -> DataFrame:
    return dedupe_rows(read_table(spark, lake_dir, "observations"))


DEDUPE_OBSERVATIONS_SQL = """
SELECT dt, lat, lon, temp, humidity, wind_speed, clouds, site FROM (
  SELECT *, row_number() OVER (PARTITION BY site, dt ORDER BY lat ASC NULLS LAST,
         lon ASC NULLS LAST, temp ASC NULLS LAST, humidity ASC NULLS LAST,
         wind_speed ASC NULLS LAST, clouds ASC NULLS LAST) AS rn
  FROM observations WHERE site IS NOT NULL AND dt IS NOT NULL) WHERE rn = 1
UNION ALL
SELECT dt, lat, lon, temp, humidity, wind_speed, clouds, site FROM observations
WHERE site IS NULL OR dt IS NULL
"""


def score_gold(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Score the lake's refined table into a new gold folder (Parquet by site plus one CSV)."""
    out = run_folder(spark, "score_gold")
    return score_job(spark, table_path(lake_dir, "observations"), f"{out}/gold", f"{out}/gold_csv")


def screen_observations(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Screen the lake's refined table into new clean and quarantine tables; all rows with their status."""
    out = run_folder(spark, "screen_observations")
    return screen_job(spark, table_path(lake_dir, "observations"), f"{out}/clean", f"{out}/quarantine")


SCREEN_OBSERVATIONS_SQL = """
SELECT dt, lat, lon, temp, humidity, wind_speed, clouds, site,
       coalesce(fault, CASE WHEN row_number() OVER (PARTITION BY site, dt, fault ORDER BY lat NULLS LAST,
         lon NULLS LAST, temp NULLS LAST, humidity NULLS LAST, wind_speed NULLS LAST, clouds NULLS LAST) = 1
         THEN 'kept' ELSE 'repeated' END) AS status
FROM (SELECT *, CASE WHEN site IS NULL OR dt IS NULL THEN 'incomplete'
        WHEN coalesce(temp < -273.15, false) OR coalesce(NOT isfinite(temp), false)
          OR coalesce(humidity NOT BETWEEN 0 AND 100, false) OR coalesce(clouds NOT BETWEEN 0 AND 100, false)
          OR coalesce(wind_speed < 0, false) OR coalesce(NOT isfinite(wind_speed), false)
          OR coalesce(NOT isfinite(lat) OR abs(lat) > 90, false)
          OR coalesce(NOT isfinite(lon) OR abs(lon) > 180, false) THEN 'impossible' END AS fault
      FROM observations)
"""


def hourly_series(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The screened readings as a gapless hourly series per site, ready for charts and models."""
    kept = screen(read_table(spark, lake_dir, "observations")).where(F.col("status") == KEPT)
    return series_of(kept)


def _filled_sql(c: str) -> str:
    """Value of ``c`` at an hour, on the line between neighbours at most six hours apart."""
    return (
        f"CASE WHEN {c} IS NOT NULL THEN {c} WHEN {c}_h2 - {c}_h1 <= 6 "
        f"THEN {c}_v1 + ({c}_v2 - {c}_v1) * (hour - {c}_h1) / ({c}_h2 - {c}_h1) END AS {c}"
    )


def _neighbours_sql(c: str) -> str:
    hour = f"CASE WHEN {c} IS NOT NULL THEN hour END"
    return (
        f"last_value({hour} IGNORE NULLS) OVER before AS {c}_h1, last_value({c} IGNORE NULLS) OVER before AS {c}_v1, "
        f"first_value({hour} IGNORE NULLS) OVER later AS {c}_h2, first_value({c} IGNORE NULLS) OVER later AS {c}_v2"
    )


HOURLY_SERIES_SQL = f"""
WITH h AS (SELECT site, CAST(floor(dt / 3600) AS BIGINT) AS hour, count(*) AS readings,
                  {', '.join(f'avg({c}) AS {c}' for c in MEASUREMENTS)}
           FROM ({SCREEN_OBSERVATIONS_SQL}) WHERE status = 'kept' GROUP BY ALL),
g AS (SELECT site, unnest(range(min(hour), max(hour) + 1)) AS hour FROM h GROUP BY site),
n AS (SELECT g.site, g.hour, coalesce(readings, 0) AS readings, {', '.join(MEASUREMENTS)}
      FROM g LEFT JOIN h ON g.site = h.site AND g.hour = h.hour),
f AS (SELECT *, {', '.join(_neighbours_sql(c) for c in MEASUREMENTS)} FROM n
      WINDOW before AS (PARTITION BY site ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
             later AS (PARTITION BY site ORDER BY hour ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT site, make_timestamp(hour * 3600000000) AS hour_start, readings, {', '.join(_filled_sql(c) for c in MEASUREMENTS)} FROM f
"""


def forecast_solar(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Solar potential of every site and daylight hour of December 2024, learned from what was seen before."""
    first, last = date(2024, 12, 1), date(2024, 12, 31)
    gold = to_gold(read_table(spark, lake_dir, "observations"))
    return forecast.forecast_solar(forecast.fit_solar(gold, read_table(spark, lake_dir, "site_registry"), first), first, last)


def score_distributions(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Monthly percentiles of both scores, made from daily summaries that are stored first."""
    summaries = f"{run_folder(spark, 'score_distributions')}/daily"
    daily_summaries(to_gold(read_table(spark, lake_dir, "observations"))).write.parquet(summaries)
    return monthly_distributions(spark.read.parquet(summaries))


def list_landed_files(spark: SparkSession, lake_dir: str) -> DataFrame:
    listing = read_table(spark, lake_dir, "landed_files").select("site", "path", "modified_at")
    return L.list_landed_files(read_table(spark, lake_dir, "site_registry"), listing)


LIST_LANDED_FILES_SQL = """
SELECT r.site, l.path, timezone('UTC', l.modified_at) AS modified_at FROM landed_files l
JOIN site_registry r ON starts_with(l.path, r.landing_prefix)
WHERE NOT ends_with(l.path, '/')
"""


def latest_file(spark: SparkSession, lake_dir: str) -> DataFrame:
    return L.latest_file(list_landed_files(spark, lake_dir))


LATEST_FILE_SQL = """
SELECT site, path, timezone('UTC', modified_at) AS modified_at FROM (
  SELECT r.site, l.path, l.modified_at,
         row_number() OVER (PARTITION BY r.site ORDER BY l.modified_at DESC, l.path) AS rn
  FROM landed_files l JOIN site_registry r ON starts_with(l.path, r.landing_prefix)
  WHERE NOT ends_with(l.path, '/')) WHERE rn = 1
"""


def archive_name(spark: SparkSession, lake_dir: str) -> DataFrame:
    return L.archive_names(read_table(spark, lake_dir, "landed_files"), EXAMPLE_STAMP)


ARCHIVE_NAME_SQL = """
SELECT path, '20250102T030405Z_' || regexp_extract(path, '[^/]*$') AS archive_name
FROM landed_files WHERE NOT ends_with(path, '/')
"""


def unarchived_files(spark: SparkSession, lake_dir: str) -> DataFrame:
    return L.unarchived_files(
        read_table(spark, lake_dir, "landed_files"), read_table(spark, lake_dir, "archived_files")
    )


UNARCHIVED_FILES_SQL = """
SELECT site, path, timezone('UTC', modified_at) AS modified_at FROM landed_files l
WHERE NOT ends_with(path, '/') AND NOT EXISTS (
  SELECT 1 FROM archived_files a
  WHERE a.source_path = l.path AND a.source_mtime = epoch(l.modified_at))
"""
