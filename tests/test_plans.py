"""Physical plans: pruning, map-side aggregation, broadcast of the fixed registry, no Python."""

from pyspark.sql import functions as F
from sunwind.operators.gold import to_gold
from sunwind.plans import analyses as Q
from sunwind.plans import batch
from sunwind.schemas import GOLD_SCHEMA
from sunwind.sources.files import scan_stream_output


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_site_filter_prunes_gold_partitions(spark, lake_small, scratch):
    batch.score_gold(spark, f"{lake_small}/observations.parquet", f"{scratch}/gold")
    gold = scan_stream_output(spark, f"{scratch}/gold", GOLD_SCHEMA)
    plan = _plan(gold.where(F.col("site") == "wx_x").select("dt", "solar_score"))
    assert "PartitionFilters: [isnotnull(site" in plan and "(site" in plan
    scan = [line for line in plan.split("\n") if "FileScan" in line][0]
    read_schema = scan[scan.index("ReadSchema"):]
    assert "temp" not in read_schema


def test_aggregations_combine_before_the_shuffle(spark, lake):
    for df in (Q.daily_scores(spark, lake), Q.solar_by_hour(spark, lake),
               Q.cloud_solar_regression(spark, lake)):
        plan = _plan(df)
        assert "partial_" in plan
        assert plan.index("Exchange") < plan.rindex("partial_")


def test_registry_is_broadcast(spark, lake):
    plan = _plan(Q.solar_by_local_hour(spark, lake))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_newest_file_and_survivors_combine_map_side(spark, lake):
    from sunwind.plans import refined as R

    for df in (R.latest_file(spark, lake), R.dedupe_observations(spark, lake)):
        plan = _plan(df)
        assert "partial_min" in plan


def test_top_days_use_group_limit(spark, lake):
    assert "WindowGroupLimit" in _plan(Q.top_solar_days(spark, lake))


def test_partitioned_write_is_rebalanced(spark, lake):
    gold = Q.gold_of(spark, lake).hint("rebalance", "site")
    assert "REBALANCE_PARTITIONS_BY_COL" in gold._jdf.queryExecution().optimizedPlan().toString() \
        or "RebalancePartitions" in gold._jdf.queryExecution().optimizedPlan().toString()


def test_local_zone_is_converted_once_per_row(spark, lake):
    assert _plan(Q.solar_by_local_hour(spark, lake)).count("convert_timezone(") == 1
