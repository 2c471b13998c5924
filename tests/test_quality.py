"""Screening, forecasts, gaps, spreads and nearest readings on small made-up tables and the lake."""

import bisect
import datetime as dt
import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from sunwind.operators.coverage import reporting_gaps
from sunwind.operators.distributions import PERCENTILES, daily_summaries, monthly_distributions
from sunwind.operators.forecast import fit_solar, forecast_solar
from sunwind.operators.gold import to_gold
from sunwind.operators.nearest_reading import nearest_reading
from sunwind.operators.screening import screen
from sunwind.schemas import OBSERVATION_COLUMNS, OBSERVATION_SCHEMA

FIRST, LAST = dt.date(2024, 12, 1), dt.date(2024, 12, 31)


def _reading(at, site="s", temp=1.0, **other):
    row = {"dt": at, "lat": 1.0, "lon": 1.0, "temp": temp, "humidity": 1, "wind_speed": 1.0, "clouds": 1, "site": site}
    return tuple((row | other)[c] for c in OBSERVATION_COLUMNS)


def test_every_row_gets_a_status(spark):
    rows = [_reading(1), _reading(1, temp=0.5), _reading(None), _reading(2, site=None), _reading(1, "S"),
            _reading(3, temp=math.nan), _reading(3, wind_speed=math.inf), _reading(3, clouds=101), _reading(3, lat=-91.0),
            _reading(4, temp=None, clouds=None), _reading(5, temp=-273.16), _reading(5)]
    table = spark.createDataFrame(rows, OBSERVATION_SCHEMA)
    many = spark.range(10_000).select(*[F.lit(v).cast(f.dataType).alias(f.name) for f, v in zip(OBSERVATION_SCHEMA, _reading(9))])
    got = Counter((r.site, r.dt, r.status) for r in screen(table.union(many)).collect())
    assert got == {
        ("s", 1, "kept"): 1, ("s", 1, "repeated"): 1, ("s", None, "incomplete"): 1, (None, 2, "incomplete"): 1,
        ("S", 1, "kept"): 1, ("s", 3, "impossible"): 4, ("s", 4, "kept"): 1, ("s", 5, "impossible"): 1, ("s", 5, "kept"): 1,
        ("s", 9, "kept"): 1, ("s", 9, "repeated"): 9999,
    }
    kept = screen(table).where("status = 'kept'").drop("status")
    assert screen(kept).where("status != 'kept'").count() == 0
    assert screen(table.limit(0)).count() == 0


def test_forecast_beats_the_mean_and_ignores_the_future(spark, lake):
    gold = to_gold(spark.read.parquet(f"{lake}/observations.parquet"))
    registry = spark.read.parquet(f"{lake}/site_registry.parquet").where("site > 'wx_d'")  # some sites are unknown
    found = forecast_solar(fit_solar(gold, registry, FIRST), FIRST, LAST).toPandas().set_index(["site", "day", "hour"])
    past = forecast_solar(fit_solar(gold.where(F.col("day") < FIRST), registry, FIRST), FIRST, LAST).toPandas()
    past = past.set_index(["site", "day", "hour"])
    assert found.index.is_unique and len(found) == len(past)
    assert (found - past).abs().max().item() < 1e-9
    day = gold.where("hour BETWEEN 7 AND 18 AND solar_score IS NOT NULL").select("site", "day", "hour", "solar_score").toPandas()
    before, after = day[day.day < FIRST], day[day.day >= FIRST]
    assert set(found.index.get_level_values(0)) == set(before.site)
    after = after[after.site.isin(set(before.site))]
    error = (after.solar_score - after.set_index(["site", "day", "hour"]).index.map(found.predicted_solar)).abs().mean()
    plain = (after.solar_score - after.site.map(before.groupby("site").solar_score.mean())).abs().mean()
    assert error < 0.8 * plain


def test_a_site_with_one_faulty_reading_gets_a_forecast(spark):
    noon = 1_710_000_000 // 86_400 * 86_400 + 43_200
    gold = to_gold(spark.createDataFrame([_reading(noon, "a"), _reading(noon, "b", temp=-999.0), _reading(noon, "c", temp=None)], OBSERVATION_SCHEMA))
    registry = spark.createDataFrame([("a", None, None)], "site string, lat double, lon double")
    rows = forecast_solar(fit_solar(gold, registry, FIRST), FIRST, LAST).collect()
    assert Counter(r.site for r in rows) == {"a": 31 * 12, "b": 31 * 12}
    assert all(math.isfinite(r.predicted_solar) for r in rows)


def test_gaps_reach_over_spans_and_may_still_last(spark):
    day = 86_400
    times = {"a": [0, 0, day, day + 1, 5 * day + 7], "b": [10, 10 + day + 1], "c": [5 * day + 7 - day], "d": [5 * day + 6 - day, None]}
    table = spark.createDataFrame([_reading(t, s) for s, ts in times.items() for t in ts], OBSERVATION_SCHEMA)
    start = dt.datetime(1970, 1, 1)
    got = {(r.site, (r.gap_start - start).total_seconds(), r.gap_end and (r.gap_end - start).total_seconds(), r.gap_seconds)
           for r in reporting_gaps(table).collect()}
    assert got == {("a", day + 1, 5 * day + 7, 4 * day + 6), ("b", 10, day + 11, day + 1),
                   ("b", day + 11, None, 4 * day - 4), ("d", 4 * day + 6, None, day + 1)}


def test_percentiles_from_daily_summaries_are_close(spark, lake):
    gold = to_gold(spark.read.parquet(f"{lake}/observations.parquet")).where("day IS NOT NULL")
    big = gold.union(gold.withColumn("site", F.lit("all")))
    values = defaultdict(list)
    for r in big.select("site", F.trunc("day", "month").alias("month"), "hour", "solar_score", "wind_score").collect():
        if 7 <= r.hour <= 18 and r.solar_score is not None:
            values[r.site, r.month, "solar"].append(r.solar_score)
        if r.wind_score is not None:
            values[r.site, r.month, "wind"].append(r.wind_score)
    rows = monthly_distributions(daily_summaries(big)).collect()
    assert len(rows) == len(values)
    for r in rows:
        exact = sorted(values[r.site, r.month_start, r.score])
        assert r.n == len(exact)
        for p in PERCENTILES:
            found = r[f"p{p:02d}"]
            assert bisect.bisect_right(exact, found) >= (p - 1) / 100 * r.n
            assert r.n - bisect.bisect_left(exact, found) >= (99 - p) / 100 * r.n


def test_nearest_reading_equals_brute_force_at_the_edges_of_spans(spark):
    held = {"a": [0, 99, 100, 350, 1000], "b": [205], "none": []}
    asked = {s: [*range(0, 420, 7), 99, 100, 101, 199, 200, 675, 5000, 5000] for s in held}
    table = spark.createDataFrame([_reading(t, s, temp=float(t)) for s, ts in held.items() for t in ts], OBSERVATION_SCHEMA)
    times = spark.createDataFrame([(s, t) for s, ts in asked.items() for t in ts], "site string, dt long")
    got = {(r.site, r.dt): r.near and (r.near["dt"], r.near["temp"]) for r in nearest_reading(times, table, span=100).collect()}
    assert got == {
        (s, t): min(((h, float(h)) for h in held[s]), key=lambda x: (abs(x[0] - t), x[0]), default=None)
        for s, ts in asked.items() for t in ts
    }
