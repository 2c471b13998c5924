"""Score, calendar and conversion rules on hand-made rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sunwind.functions.calendar import wall_clock
from sunwind.functions.convert import to_double, to_int, to_long
from sunwind.operators.gold import to_gold
from sunwind.schemas import OBSERVATION_SCHEMA

# (dt, temp, clouds, wind_speed, solar_score, wind_score), all on 2024-01-01 UTC.
GOLDEN = [
    (1704092399, 20.0, 0, 3.0, 0.0, 30.0),  # 06:59:59, before daylight
    (1704092400, 20.0, 0, 3.0, 16.0, 30.0),  # 07:00:00, first second
    (1704110400, 15.5, 10, 22.4, 10.4, 224.0),  # noon
    (1704135599, 30.0, 50, 0.0, 14.0, 0.0),  # 18:59:59, last second
    (1704135600, 30.0, 50, 5.55, 0.0, 55.5),  # 19:00:00, after daylight
    (1704114000, 5.0, 100, 1.0, -16.0, 10.0),  # negative score kept
    (1704117600, None, 10, None, None, None),  # nulls by day
    (1704074400, None, None, 2.0, 0.0, 20.0),  # nulls by night
    (None, 25.0, 0, 4.0, 0.0, 40.0),  # null time counts as night
]


def _obs(spark, rows):
    full = [(d, 1.0, 2.0, t, 50, w, c, "south") for d, t, c, w, *_ in rows]
    return spark.createDataFrame(full, OBSERVATION_SCHEMA)


def test_golden_scores(spark):
    out = to_gold(_obs(spark, GOLDEN)).select("dt", "solar_score", "wind_score").collect()
    got = {(r["dt"], r["solar_score"], r["wind_score"]) for r in out}
    want = {(d, s, w) for d, _, _, _, s, w in GOLDEN}
    assert got == want


def test_gold_columns_and_row_count(spark):
    gold = to_gold(_obs(spark, GOLDEN + GOLDEN))
    assert gold.count() == 2 * len(GOLDEN)
    assert gold.columns == [
        "dt", "lat", "lon", "temp", "humidity", "wind_speed", "clouds", "site",
        "observed_at", "day", "hour", "month", "solar_score", "wind_score",
    ]
    assert dict(gold.dtypes)["observed_at"] == "timestamp_ntz"


def test_calendar_ignores_session_zone(spark):
    row = to_gold(_obs(spark, GOLDEN[2:3])).first()
    assert row["observed_at"] == dt.datetime(2024, 1, 1, 12, 0, 0)
    assert (row["day"], row["hour"], row["month"]) == (dt.date(2024, 1, 1), 12, 1)


@pytest.mark.parametrize(
    "zone,hour", [("UTC", 12), ("America/Argentina/Catamarca", 9), ("America/Bogota", 7)]
)
def test_zone_hours(spark, zone, hour):
    df = spark.createDataFrame([(1704110400,)], "dt bigint")
    got = df.select(F.hour(wall_clock(F.col("dt"), zone)).alias("h")).first()["h"]
    assert got == hour


def test_zone_per_row_follows_daylight_saving(spark):
    df = spark.createDataFrame(
        [(1719835200, "America/New_York"), (1704110400, "America/New_York")], "dt bigint, z string"
    )
    hours = [r["h"] for r in df.select(F.hour(wall_clock(F.col("dt"), F.col("z"))).alias("h")).collect()]
    assert hours == [8, 7]  # summer UTC-4, winter UTC-5


def test_conversion_rule(spark):
    texts = ["15.75", " 12 ", "n/a", "60.9", "-60.9", "true", '{"x":1}', None, "1e2", "NaN",
             "Infinity", "3000000000", "1.0E-5", ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(to_double(F.col("t")).alias("d"), to_int(F.col("t")).alias("i"),
                     to_long(F.col("t")).alias("l")).collect()
    got = [(r["d"], r["i"], r["l"]) for r in rows]
    assert got == [
        (15.75, 15, 15),
        (12.0, 12, 12),
        (None, None, None),
        (60.9, 60, 60),
        (-60.9, -60, -60),
        (None, None, None),
        (None, None, None),
        (None, None, None),
        (100.0, 100, 100),
        (None, None, None),
        (None, None, None),
        (3e9, None, 3000000000),
        (1e-5, 0, 0),
        (None, None, None),
    ]


def test_no_python_in_scoring_plan(spark):
    plan = to_gold(_obs(spark, GOLDEN))._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEval" not in plan
    assert "Exchange" not in plan


def test_fast_rounding_equals_spark_round(spark):
    import random

    from sunwind.functions.scores import round_half_away

    rnd = random.Random(3)
    values = [rnd.uniform(-1000, 1000) for _ in range(20000)]
    values += [k / 1000 for k in range(-20000, 20001, 5)]  # decimal ties such as 1.005
    values += [0.8 * t / 100 - 0.2 * c for t in range(-4000, 5000, 7) for c in (0, 37, 100)]
    values += [-0.004, -0.005, 0.005, 1e13 + 0.125, -1e15, 2.675, -2.675, 1.0e-9, -1.0e-9]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for digits in (0, 1, 2, 3):
        bad = df.where(~round_half_away(F.col("x"), digits).eqNullSafe(F.round(F.col("x"), digits)))
        assert bad.count() == 0, bad.limit(5).collect()
    specials = spark.createDataFrame([(None,), (float("nan"),), (float("inf"),)], "x double")
    got = [r[0] for r in specials.select(round_half_away(F.col("x"), 2)).collect()]
    assert got[0] is None and got[1] != got[1] and got[2] == float("inf")
