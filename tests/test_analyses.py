"""Analyses against the same answers stated in DuckDB SQL, and the ranking tie rules."""

import datetime as dt

import pytest

from sunwind.operators import analytics as A
from sunwind.plans import analyses as Q
from sunwind.schemas import OBSERVATION_SCHEMA
from sunwind.testing import assert_same_rows, run_sql

from .conftest import LAKE_TABLES

PAIRS = [
    ("score_rows", "SCORE_ROWS_SQL"),
    ("solar_score", "SOLAR_SCORE_SQL"),
    ("wind_score", "WIND_SCORE_SQL"),
    ("calendar_columns", "CALENDAR_COLUMNS_SQL"),
    ("calendar_local_zone", "CALENDAR_LOCAL_ZONE_SQL"),
    ("filter_daylight", "FILTER_DAYLIGHT_SQL"),
    ("filter_site", "FILTER_SITE_SQL"),
    ("cloud_solar_points", "CLOUD_SOLAR_POINTS_SQL"),
    ("table_shape", "TABLE_SHAPE_SQL"),
    ("preview", "PREVIEW_SQL"),
    ("daily_scores", "DAILY_SCORES_SQL"),
    ("wind_by_day", "WIND_BY_DAY_SQL"),
    ("solar_by_hour", "SOLAR_BY_HOUR_SQL"),
    ("solar_by_month", "SOLAR_BY_MONTH_SQL"),
    ("solar_hour_month_profile", "SOLAR_HOUR_MONTH_PROFILE_SQL"),
    ("cloud_impact", "CLOUD_IMPACT_SQL"),
    ("solar_by_local_hour", "SOLAR_BY_LOCAL_HOUR_SQL"),
    ("cloud_solar_regression", "CLOUD_SOLAR_REGRESSION_SQL"),
    ("condition_correlations", "CONDITION_CORRELATIONS_SQL"),
    ("top_solar_days", "TOP_SOLAR_DAYS_SQL"),
    ("calmest_day", "CALMEST_DAY_SQL"),
    ("extreme_days", "EXTREME_DAYS_SQL"),
    ("site_coverage", "SITE_COVERAGE_SQL"),
    ("rank_sites", "RANK_SITES_SQL"),
    ("daily_extremes_local_zone", "DAILY_EXTREMES_LOCAL_ZONE_SQL"),
    ("reporting_gaps", "REPORTING_GAPS_SQL"),
]


@pytest.mark.parametrize("name,sql", PAIRS)
@pytest.mark.parametrize("which", ["lake", "lake_odd"])
def test_matches_duckdb_sql(spark, request, which, name, sql):
    lake_dir = request.getfixturevalue(which)
    got = getattr(Q, name)(spark, lake_dir)
    want = run_sql(lake_dir, getattr(Q, sql), LAKE_TABLES)
    assert_same_rows(got, want)


def test_same_answer_after_repartitioning(spark, lake):
    gold = Q.gold_of(spark, lake)
    a = A.daily_scores(gold).toPandas()
    b = A.daily_scores(gold.repartition(7, "temp")).toPandas()
    assert_same_rows(a, b, rel=0, abs_=0)


TIES = [
    ("south", dt.date(2024, 1, 1), 10.0, 5.0),
    ("south", dt.date(2024, 1, 2), 10.0, 5.0),
    ("south", dt.date(2024, 1, 3), 12.0, 7.0),
    ("south", dt.date(2024, 1, 4), 10.0, None),
    ("north", dt.date(2024, 1, 1), -2.0, 9.0),
]
DAILY = "site string, day date, mean_solar double, mean_wind double"


def test_top_days_ties(spark):
    daily = spark.createDataFrame(TIES, DAILY)
    got = [(r["site"], r["rank"], r["day"].day) for r in
           A.top_solar_days(daily, 3).orderBy("site", "rank").collect()]
    assert got == [("north", 1, 1), ("south", 1, 3), ("south", 2, 1), ("south", 3, 2)]


def test_calmest_day_ignores_nulls_and_prefers_earlier(spark):
    daily = spark.createDataFrame(TIES, DAILY)
    got = {r["site"]: r["day"].day for r in A.calmest_day(daily).collect()}
    assert got == {"south": 1, "north": 1}


def test_extreme_days(spark):
    daily = spark.createDataFrame(TIES + [("east", dt.date(2024, 1, 1), 1.0, None)], DAILY)
    got = {(r["site"], r["metric"], r["extreme"]): (r["day"].day, r["value"])
           for r in A.extreme_days(daily).collect()}
    assert got[("south", "solar", "best")] == (3, 12.0)
    assert got[("south", "solar", "worst")] == (1, 10.0)
    assert got[("south", "wind", "worst")] == (1, 5.0)
    assert got[("north", "wind", "best")] == (1, 9.0)
    assert ("east", "wind", "best") not in got
    assert got[("east", "solar", "best")] == (1, 1.0)


def test_ci_null_for_single_reading(spark):
    rows = [(1704110400, 1.0, 1.0, 20.0, 50, 1.0, 0, "solo")]
    gold = Q.to_gold(spark.createDataFrame(rows, OBSERVATION_SCHEMA))
    r = A.solar_by_hour(gold).first()
    assert (r["n"], r["mean_solar"], r["ci_half_width"]) == (1, 16.0, None)


def test_daylight_filter_pushes_site_filter_to_scan(spark, lake):
    plan = A.filter_site(Q.gold_of(spark, lake), "wx_x")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(site), EqualTo(site,wx_x)]" in plan


def test_analysis_reads_only_needed_columns(spark, lake):
    plan = Q.wind_by_day(spark, lake)._jdf.queryExecution().executedPlan().toString()
    read_schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "temp" not in read_schema and "humidity" not in read_schema


def test_silent_sites_are_listed(spark, lake):
    cov = Q.site_coverage(spark, lake)
    registry = spark.read.parquet(f"{lake}/site_registry.parquet").count()
    assert cov.count() == registry
    assert cov.where("readings = 0 AND first_day IS NULL").count() >= 1
