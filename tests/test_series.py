"""Hourly series, temperatures that don't fit, and pairs of sites."""

import datetime

import numpy as np
import pytest

from sunwind.operators.outliers import suspect_temperatures
from sunwind.operators.series import MEASUREMENTS, hourly_series
from sunwind.operators.site_pairs import pair_sites
from sunwind.plans import analyses, refined
from sunwind.testing import assert_same_rows, run_sql

READING = "dt long, lat double, lon double, temp double, humidity int, wind_speed double, clouds int, site string"
QUERIES = {
    "suspect temperatures": (analyses.suspect_temperatures, analyses.SUSPECT_TEMPERATURES_SQL),
    "pairs of sites": (analyses.pair_sites, analyses.PAIR_SITES_SQL),
}


@pytest.mark.parametrize("name", QUERIES)
def test_same_as_sql(spark, lake_odd, name):
    query, sql = QUERIES[name]
    expected = run_sql(lake_odd, sql, ["observations"])
    assert len(expected)
    assert_same_rows(query(spark, lake_odd), expected)


def test_hourly_series_same_as_sql(spark, lake_odd):
    """Compared column by column, as silent hours make millions of rows."""
    expected = run_sql(lake_odd, refined.HOURLY_SERIES_SQL, ["observations"])
    got = refined.hourly_series(spark, lake_odd).toPandas()[expected.columns]
    expected, got = (df.sort_values(["site", "hour_start"], ignore_index=True) for df in (expected, got))
    assert len(got) == len(expected)
    assert (got["site"] == expected["site"]).all() and (got["hour_start"] == expected["hour_start"]).all()
    for c in ["readings", *MEASUREMENTS]:
        np.testing.assert_allclose(got[c].astype(float), expected[c].astype(float), rtol=1e-9, atol=1e-9)


def _readings(spark, rows):
    return spark.createDataFrame([(dt, 0.0, 0.0, temp, humidity, None, 0, site) for site, dt, temp, humidity in rows], READING)


def test_short_gaps_are_filled_and_long_ones_are_not(spark):
    h = 3600
    rows = [("a", -h, 1.0, 10), ("a", -1, 3.0, None), ("a", 5 * h, 8.0, None), ("a", 12 * h, 1.0, 40), ("b", 7, None, 5)]
    got = {(r.site, r.hour_start): r for r in hourly_series(_readings(spark, rows)).collect()}
    at = [got["a", datetime.datetime(1970, 1, 1) + datetime.timedelta(hours=i)] for i in range(-1, 13)]
    assert [r.temp for r in at] == [2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0] + [None] * 6 + [1.0]
    assert [r.readings for r in at] == [2, 0, 0, 0, 0, 0, 1] + [0] * 6 + [1]
    assert [r.humidity for r in at] == [10.0] + [None] * 12 + [40.0]
    assert len(got) == 15 and all(r.wind_speed is None for r in at)


def test_no_window_reads_all_later_hours_for_each_hour(spark):
    """Such frames take time with the square of a site's hours."""
    plan = hourly_series(_readings(spark, [("a", 0, 1.0, 10)]))._jdf.queryExecution().optimizedPlan().toString()
    assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan


def test_a_temperature_on_the_bound_fits(spark):
    # Quartiles 0.1 and 0.3, so the bounds are -0.5 and 0.9.
    temps = [0.1, 0.1, 0.1, 0.2, 0.3, 0.3, 0.3]
    rows = [("a", i, t, 0) for i, t in enumerate(temps * 9 + [0.9, -0.5])]
    assert suspect_temperatures(_readings(spark, rows)).count() == 0
    rows += [("a", 99, 0.91, 0), ("a", 99, -0.51, 0), ("a", 99, float("nan"), 0), ("a", None, 50.0, 0), ("b", 99, 1e300, 0)]
    got = suspect_temperatures(_readings(spark, rows)).collect()
    assert sorted(r.temp for r in got) == [-0.51, 0.91]
    assert {(r.low, r.high) for r in got} == {(-0.5, 0.9)}


def test_pairs_without_a_common_day_or_without_change(spark):
    day = [datetime.date(2024, 1, i) for i in (1, 2, 3)]
    rows = [("a", day[0], 1.0, 5.0), ("a", day[1], 2.0, 5.0), ("b", day[0], 4.0, 1.0), ("b", day[1], 2.0, 2.0), ("c", day[2], 1.0, 1.0), ("d", day[0], None, 1.0)]
    got = pair_sites(spark.createDataFrame(rows, "site string, day date, mean_solar double, mean_wind double")).collect()
    assert {(r.site_a, r.site_b, r.score): (r.days, r.correlation and round(r.correlation, 9)) for r in got} == {
        ("a", "b", "solar"): (2, -1.0), ("a", "b", "wind"): (2, None), ("a", "d", "wind"): (1, None), ("b", "d", "wind"): (1, None),
    }
