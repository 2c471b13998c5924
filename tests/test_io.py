"""Round trips through every file source and sink."""

import glob
import os

import pytest
from pyspark.sql import functions as F
from sunwind.operators.normalize import dedupe_observations
from sunwind.operators.gold import to_gold
from sunwind.schemas import GOLD_COLUMNS, GOLD_SCHEMA, OBSERVATION_COLUMNS, OBSERVATION_SCHEMA, PROCESSED_SCHEMA
from sunwind.sinks.files import sink_csv, sink_parquet, sink_partitioned
from sunwind.sources.files import (
    concat_exports,
    group_by_header,
    scan_csv_tree,
    scan_optional,
    scan_parquet,
    scan_stream_output,
)
from sunwind.testing import assert_same_rows


def _local(path):
    return path.replace("file:", "")


@pytest.fixture()
def odd_obs(spark, lake_odd):
    return spark.read.parquet(f"{lake_odd}/observations.parquet")


def test_sink_parquet_replaces_and_refuses_self_overwrite(spark, odd_obs, scratch):
    out = f"{scratch}/refined"
    sink_parquet(odd_obs.limit(5).withColumn("site", F.lit("old")), out)
    sink_parquet(odd_obs, out)
    back = scan_parquet(spark, out)
    assert_same_rows(back, odd_obs.select(*OBSERVATION_COLUMNS).toPandas(), rel=0, abs_=0)
    with pytest.raises(ValueError):
        sink_parquet(spark.read.parquet(out).where("dt > 0"), out)
    assert spark.read.parquet(out).count() == odd_obs.count()


def test_scan_parquet_pushes_filters(spark, lake):
    df = scan_parquet(spark, f"{lake}/observations.parquet").where(F.col("site") == "wx_x")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(site,wx_x)" in plan


def test_sink_partitioned_replaces_whole_table(spark, odd_obs, scratch):
    out = f"{scratch}/gold"
    gold = to_gold(odd_obs)
    odd = spark.createDataFrame(
        [(1, 1.0, 1.0, 1.0, 1, 1.0, 1, "wx_ñandú"), (2, 1.0, 1.0, 1.0, 1, 1.0, 1, None),
         (3, 1.0, 1.0, 1.0, 1, 1.0, 1, "WX_UP "), (4, 1.0, 1.0, 1.0, 1, 1.0, 1, "")],
        OBSERVATION_SCHEMA,
    )
    sink_partitioned(to_gold(odd_obs.limit(3).withColumn("site", F.lit("gone"))), out)
    sink_partitioned(gold.unionByName(to_gold(odd)), out)
    back = scan_stream_output(spark, out, GOLD_SCHEMA)
    sites = {r["site"] for r in back.select("site").distinct().collect()}
    assert "gone" not in sites and "wx_ñandú" in sites and None in sites and "WX_UP " in sites
    assert back.count() == odd_obs.count() + 4
    assert os.path.isdir(_local(out) + "/site=wx_ñandú")


def test_sink_csv_single_file_round_trip(spark, odd_obs, scratch):
    out = f"{scratch}/csv"
    gold = to_gold(odd_obs)
    sink_csv(gold.limit(2), out)
    sink_csv(gold, out, single_file=True)
    files = glob.glob(_local(out) + "/*.csv")
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as fh:
        assert fh.readline().strip() == ",".join(GOLD_COLUMNS)
    back = scan_csv_tree(spark, out)
    assert_same_rows(back, gold.toPandas(), rel=0, abs_=0)


def test_sink_csv_writes_part_files_from_all_tasks(spark, scratch):
    sink_csv(spark.range(0, 100, 1, 4), f"{scratch}/csv")
    assert len(glob.glob(_local(f"{scratch}/csv") + "/*.csv")) == 4


def test_csv_tree_skips_other_files_and_reads_all_depths(spark, lake, scratch):
    gold = to_gold(spark.read.parquet(f"{lake}/observations.parquet"))
    root = f"{scratch}/tree"
    sink_csv(gold.where("hour < 12"), f"{root}/a")
    sink_csv(gold.where("NOT (hour < 12) OR hour IS NULL"), f"{root}/b/c/d")
    with open(_local(root) + "/notes.txt", "w") as fh:
        fh.write("not,a,csv\n")
    back = scan_csv_tree(spark, root)
    assert back.count() == gold.count()


def test_concat_exports_aligns_by_header_name(spark, lake, scratch):
    gold = to_gold(spark.read.parquet(f"{lake}/observations.parquet"))
    root = f"{scratch}/exports"
    sink_csv(gold.where("hour < 12").select(*reversed(GOLD_COLUMNS)), f"{root}/one")
    rest = gold.where("NOT (hour < 12) OR hour IS NULL")
    sink_csv(rest.drop("humidity"), f"{root}/two")
    out = concat_exports(spark, group_by_header(spark, root))
    assert out.columns == GOLD_COLUMNS
    want = gold.where("hour < 12").unionByName(rest.withColumn("humidity", F.lit(None).cast("int")))
    assert_same_rows(out, want.select(*GOLD_COLUMNS).toPandas(), rel=0, abs_=0)


def test_scan_optional_missing_empty_and_corrupt(spark, scratch):
    assert scan_optional(spark, f"{scratch}/nothing").count() == 0
    empty = _local(scratch) + "/empty"
    os.makedirs(empty)
    df = scan_optional(spark, empty)
    assert df.count() == 0 and df.schema == PROCESSED_SCHEMA
    bad = _local(scratch) + "/bad"
    os.makedirs(bad + "/site=a")
    with open(bad + "/site=a/part-0.parquet", "wb") as fh:
        fh.write(b"not parquet at all")
    with pytest.raises(Exception):
        scan_optional(spark, bad).count()


@pytest.mark.parametrize("form", ["{root}/a table", "{root}/x/../a table", "{root}", "{root}/a table/part", "file:{root}/a table"])
def test_overwriting_an_input_is_refused_however_it_is_named(spark, scratch, form):
    table = f"{scratch}/a table"
    spark.range(5).write.parquet(table)
    with pytest.raises(ValueError):
        sink_parquet(spark.read.parquet(table), form.format(root=scratch))
    assert spark.read.parquet(table).count() == 5


def test_overwriting_an_input_by_a_relative_path_is_refused(spark, scratch):
    table = f"{scratch}/table"
    spark.range(5).write.parquet(table)
    with pytest.raises(ValueError):
        sink_parquet(spark.read.parquet(table), os.path.relpath(table))
    assert spark.read.parquet(table).count() == 5


def test_csv_keeps_spaces_around_text(spark, scratch):
    sink_csv(spark.createDataFrame([("WX_UP ",), (" x",)], "site string"), f"{scratch}/csv")
    assert {r[0] for r in spark.read.option("header", True).csv(f"{scratch}/csv").collect()} == {"WX_UP ", " x"}


def test_deduplication_reads_its_input_once(spark, odd_obs):
    plan = dedupe_observations(odd_obs)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1
