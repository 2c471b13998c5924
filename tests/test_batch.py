"""Batch jobs: history to refined to gold, unified gold with and without stream data."""

import os

import pytest
from pyspark.sql import functions as F

from sunwind.operators.gold import to_gold
from sunwind.operators.normalize import refine_lines
from sunwind.plans import batch
from sunwind.plans.questions import answer_business_questions
from sunwind.schemas import GOLD_COLUMNS, OBSERVATION_SCHEMA, PROCESSED_SCHEMA
from sunwind.sinks.files import sink_csv, sink_parquet, sink_partitioned
from sunwind.streaming.jobs import enrich
from sunwind.testing import assert_same_rows


def _history(spark, lake, root):
    lines = spark.read.parquet(f"{lake}/weather_lines.parquet")
    (lines.select(F.col("body").alias("value"), "site",
                  F.substring_index("file_path", "/", -1).alias("archive_name"))
     .write.option("compression", "gzip").partitionBy("site", "archive_name").text(root))
    return lines


def test_refresh_batch_refines_then_scores(spark, lake, scratch):
    lines = _history(spark, lake, f"{scratch}/history")
    gold = batch.refresh_batch(spark, f"{scratch}/history", f"{scratch}/refined",
                               f"{scratch}/gold", f"{scratch}/csv", csv_single_file=True)
    want = refine_lines(lines, body="body")
    non_blank = lines.where(~F.col("body").rlike(r"^\s*$")).count()
    assert gold.count() == non_blank
    assert gold.columns == GOLD_COLUMNS
    refined = spark.read.parquet(f"{scratch}/refined")
    assert_same_rows(refined, want.toPandas(), rel=0, abs_=0)
    assert len([f for f in os.listdir(scratch.replace("file:", "") + "/csv") if f.endswith(".csv")]) == 1
    answers = answer_business_questions(spark, f"{scratch}/csv")
    assert {r["question"] for r in answers.select("question").distinct().collect()} == {
        "solar_by_hour", "solar_by_month", "wind_by_day", "cloud_impact", "top_solar_days",
        "calmest_day"}


def test_answers_hold_the_right_figures(spark, scratch):
    rows = [
        (1704110400, 1.0, 2.0, 15.5, 60, 2.5, 10, "south"),  # 1 January 2024, 12:00
        (1704196800, 1.0, 2.0, 20.0, 60, 1.0, 95, "south"),  # the next day
    ]
    sink_csv(to_gold(spark.createDataFrame(rows, OBSERVATION_SCHEMA)), f"{scratch}/csv")
    got = {(r["question"], r["label"]): (r["value"], r["n"]) for r in answer_business_questions(spark, f"{scratch}/csv").collect()}
    assert got == {
        ("solar_by_hour", "12"): (pytest.approx((10.4 - 3) / 2), 2),
        ("solar_by_month", "1"): (pytest.approx((10.4 - 3) / 2), None),
        ("wind_by_day", "2024-01-01"): (25.0, None),
        ("wind_by_day", "2024-01-02"): (10.0, None),
        ("cloud_impact", "1"): (10.4, 1),
        ("cloud_impact", "9"): (-3.0, 1),
        ("top_solar_days", "1:2024-01-01"): (10.4, None),
        ("top_solar_days", "2:2024-01-02"): (-3.0, None),
        ("calmest_day", "2024-01-02"): (10.0, None),
    }


def test_refresh_fails_before_touching_gold(spark, scratch):
    os.makedirs(scratch.replace("file:", "") + "/history/site=a/archive_name=x")
    with open(scratch.replace("file:", "") + "/history/site=a/archive_name=x/part.gz", "wb") as fh:
        fh.write(b"\x1f\x8b corrupt gzip")
    with pytest.raises(Exception):
        batch.refresh_batch(spark, f"{scratch}/history", f"{scratch}/refined", f"{scratch}/gold")
    assert not os.path.exists(scratch.replace("file:", "") + "/gold")


def _unified_inputs(spark, scratch):
    rows = [
        (1704110400, 1.0, 2.0, 15.5, 60, 22.4, 10, "south"),
        (1704114000, 1.0, 2.0, 5.0, 60, 1.0, 100, "south"),
        (1704117600, 1.0, 2.0, 20.0, 60, 2.0, 10, "north"),
    ]
    stream_rows = [
        (1704110400, 9.0, 9.0, 30.0, 10, 5.0, 0, "south"),
        (1704200000, 1.0, 2.0, 11.0, 60, 3.0, 20, "north"),
    ]
    sink_parquet(spark.createDataFrame(rows, OBSERVATION_SCHEMA), f"{scratch}/batch")
    sink_partitioned(enrich(spark.createDataFrame(stream_rows, OBSERVATION_SCHEMA)), f"{scratch}/stream")


@pytest.mark.parametrize("dedupe,n", [(False, 5), (True, 4)])
def test_gold_unified(spark, scratch, dedupe, n):
    _unified_inputs(spark, scratch)
    out = batch.gold_unified(spark, f"{scratch}/batch", f"{scratch}/stream", f"{scratch}/u", dedupe)
    assert out.count() == n and out.columns == GOLD_COLUMNS
    assert out.where("day IS NULL OR hour IS NULL OR month IS NULL").count() == 0
    if dedupe:
        south_noon = out.where("site = 'south' AND dt = 1704110400").collect()
        assert len(south_noon) == 1 and south_noon[0]["lat"] == 1.0


@pytest.mark.parametrize("state", ["missing", "empty"])
def test_gold_unified_without_stream_rows(spark, scratch, state):
    _unified_inputs(spark, scratch)
    stream = f"{scratch}/nostream"
    if state == "empty":
        os.makedirs(stream.replace("file:", ""))
    out = batch.gold_unified(spark, f"{scratch}/batch", stream, f"{scratch}/u")
    assert out.count() == 3 and out.columns == GOLD_COLUMNS


def test_gold_unified_fails_on_corrupt_stream(spark, scratch):
    _unified_inputs(spark, scratch)
    bad = scratch.replace("file:", "") + "/badstream/site=a"
    os.makedirs(bad)
    with open(bad + "/part-0.parquet", "wb") as fh:
        fh.write(b"garbage")
    with pytest.raises(Exception):
        batch.gold_unified(spark, f"{scratch}/batch", f"{scratch}/badstream", f"{scratch}/u")


def test_processed_schema_is_twelve_columns():
    assert len(PROCESSED_SCHEMA.fields) == 12


def test_command_line_refresh(spark, lake, scratch):
    from sunwind.cli import _parser, run

    _history(spark, lake, f"{scratch}/history")
    args = _parser().parse_args(["refresh", "--history", f"{scratch}/history", "--refined",
                                 f"{scratch}/refined", "--gold", f"{scratch}/gold", "--csv",
                                 f"{scratch}/csv"])
    run(args, spark)
    assert spark.read.parquet(f"{scratch}/gold").count() == spark.read.parquet(f"{scratch}/refined").count()


def test_small_history_files_do_not_each_give_a_refined_file(spark, scratch):
    lines = spark.range(60).selectExpr("'{}' AS value", "concat('f', id) AS archive_name", "'south' AS site")
    lines.repartition(1).write.partitionBy("site", "archive_name").text(f"{scratch}/history")
    cost = spark.conf.get("spark.sql.files.openCostInBytes")
    most = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    try:
        refined = batch.refine_history(spark, f"{scratch}/history", f"{scratch}/refined")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", most)
    assert refined.count() == 60
    assert len(refined.inputFiles()) < 15
    assert spark.conf.get("spark.sql.files.openCostInBytes") == cost


def test_small_history_files_are_cleaned_across_files(spark, scratch):
    body = '{"_airbyte_data":{"dt":7}}'  # made up for the test
    lines = spark.range(60).selectExpr(f"'{body}' AS value", "concat('f', id) AS archive_name", "'south' AS site")
    lines.repartition(1).write.partitionBy("site", "archive_name").text(f"{scratch}/history")
    refined = batch.refine_history(spark, f"{scratch}/history", f"{scratch}/refined", quality=True)
    assert [(r.site, r.dt) for r in refined.collect()] == [("south", 7)]
