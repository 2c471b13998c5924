"""Jobs that keep tables up to date: hourly means, landed files, unified gold."""

import gzip
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sunwind.operators.gold import to_gold
from sunwind.plans.batch import unify
from sunwind.plans.incremental import refresh_unified_gold
from sunwind.schemas import OBSERVATION_COLUMNS, RECORD_SCHEMA
from sunwind.streaming import jobs as S
from sunwind.streaming.hourly import hourly_scores, read_hourly, stream_hourly_scores
from sunwind.streaming.landing import LANDED_SCHEMA, stream_refine
from sunwind.testing import assert_same_rows

from .test_streaming import _write_records

DRAIN = {"availableNow": True}
FEED = StructType(RECORD_SCHEMA.fields + [StructField("msg_id", LongType())])


@pytest.mark.parametrize("batches_per_span", [50, 2])
def test_hourly_means_count_late_and_repeated_records_over_restarts(spark, lake_small, scratch, batches_per_span):
    obs = spark.read.parquet(f"{lake_small}/observations.parquet")
    parts = [obs.where("dt >= 1720000000"), obs.where("dt < 1720000000 OR dt IS NULL"), obs.limit(200)]
    whole = parts[0]
    for i, part in enumerate(parts):
        _write_records(spark, part, f"{scratch}/feed", start=i * 10**9)
        records = S.record_feed(spark, f"{scratch}/feed", FEED, max_files=2)
        S.drain(stream_hourly_scores(records, f"{scratch}/hourly", f"{scratch}/ck", "wx_live", DRAIN, batches_per_span=batches_per_span))
        whole = whole.union(part) if i else part
        assert_same_rows(read_hourly(spark, f"{scratch}/hourly"), hourly_scores(to_gold(whole)).toPandas(), rel=0, abs_=0)
    assert os.path.isdir(f"{scratch}/hourly/merged".replace("file:", "")) == (batches_per_span == 2)


def test_an_unfinished_batch_is_not_read(spark, lake_small, scratch):
    obs = spark.read.parquet(f"{lake_small}/observations.parquet")
    _write_records(spark, obs, f"{scratch}/feed")
    S.drain(stream_hourly_scores(S.record_feed(spark, f"{scratch}/feed", FEED), f"{scratch}/hourly", f"{scratch}/ck", None, DRAIN))
    before = read_hourly(spark, f"{scratch}/hourly").toPandas()
    cut_off = f"{scratch}/hourly/changed/span=0/batch=1"
    read_hourly(spark, f"{scratch}/hourly").withColumn("n", F.lit(0).cast("long")).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(cut_off)
    assert_same_rows(read_hourly(spark, f"{scratch}/hourly"), before, rel=0, abs_=0)


def _land(store, site, name, lines, age=0):
    path = f"{store}/landing/{site}/{name}"
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt") as fh:
        fh.writelines(f"{line}\n" for line in lines)
    os.utime(path, (1_700_000_000 - age, 1_700_000_000 - age))


def test_each_landed_object_is_refined_once(spark, scratch):
    store = scratch.replace("file:", "") + "/store"
    line = '{"_airbyte_data":{"dt":%d}}'  # made up for the test

    def refine():
        S.drain(stream_refine(spark, store, f"{scratch}/refined", f"{scratch}/ck", DRAIN, max_files=1))
        rows = spark.read.schema(LANDED_SCHEMA).parquet(f"{scratch}/refined").collect()
        return sorted((r.path, r.site, r.dt or 0) for r in rows)

    _land(store, "ñandú", "a.jsonl.gz", [line % 1, line % 1, " ", "{bad"])
    _land(store, "south", "b.jsonl.gz", [])
    _land(store, "south", "c.jsonl.gz.tmp", [line % 9])
    first = [("landing/ñandú/a.jsonl.gz", "ñandú", n) for n in (0, 1, 1)]
    assert refine() == first == refine()
    # Objects that land meanwhile count even if they are years older than those read before.
    _land(store, "south", "a.jsonl.gz", [line % 2], age=10**8)
    _land(store, "south", "c.jsonl.gz", [line % 3])
    assert refine() == sorted(first + [("landing/south/a.jsonl.gz", "south", 2), ("landing/south/c.jsonl.gz", "south", 3)])


def _files(root):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns
            for d, _, names in os.walk(root.replace("file:", "")) for f in names if f.endswith(".parquet")}


def test_only_changed_sites_are_rewritten(spark, lake_small, scratch):
    obs = spark.read.parquet(f"{lake_small}/observations.parquet").select(*OBSERVATION_COLUMNS)
    stream, out = f"{scratch}/stream", f"{scratch}/gold"

    def arrive(rows):
        S.enrich(rows).write.mode("append").partitionBy("site").parquet(stream)

    def refresh():
        return refresh_unified_gold(spark, f"{lake_small}/observations.parquet", stream, out, f"{scratch}/seen")

    refresh()
    files = _files(out)
    refresh()
    assert _files(out) == files  # also without a stream table
    busy = obs.groupBy("site").count().orderBy(F.desc("count"), "site").first().site
    late = obs.where(F.col("site") == busy).limit(5)
    lost = late.withColumn("site", F.lit(None).cast("string"))
    for rows, changed in ((late, {busy}), (lost, {None}), (late.union(lost), {busy, None})):
        arrive(rows)
        before = _files(out)
        gold = refresh()
        same = {f for f, at in _files(out).items() if before.get(f) == at}
        folders = {"__HIVE_DEFAULT_PARTITION__" if s is None else s for s in changed}
        assert {f for f in before if f.split("site=")[1].split("/")[0] not in folders} <= same
        assert not any(f.split("site=")[1].split("/")[0] in folders for f in same)
        assert_same_rows(gold, unify(obs, spark.read.parquet(stream)).toPandas(), rel=0, abs_=0)
    files = _files(out)
    refresh()
    assert _files(out) == files


def test_a_refresh_that_was_cut_off_is_repeated(spark, lake_small, scratch, monkeypatch):
    from sunwind.plans import incremental

    obs = spark.read.parquet(f"{lake_small}/observations.parquet").select(*OBSERVATION_COLUMNS)
    args = (spark, f"{lake_small}/observations.parquet", f"{scratch}/stream", f"{scratch}/gold", f"{scratch}/seen")
    refresh_unified_gold(*args)
    S.enrich(obs.limit(50)).write.partitionBy("site").parquet(f"{scratch}/stream")

    def half(df, path, by):
        keep = df.select("site").distinct().orderBy("site").limit(1)
        kept_write(df.join(keep, "site", "left_semi"), path, by)
        raise RuntimeError("cut off")

    kept_write = incremental.replace_partitions
    monkeypatch.setattr(incremental, "replace_partitions", half)
    with pytest.raises(RuntimeError):
        refresh_unified_gold(*args)
    monkeypatch.undo()
    want = unify(obs, spark.read.parquet(f"{scratch}/stream")).toPandas()
    assert_same_rows(refresh_unified_gold(*args), want, rel=0, abs_=0)


def test_new_files_are_looked_up_by_few_tasks(spark, scratch):
    store = scratch.replace("file:", "") + "/store"
    for i in range(40):
        _land(store, "a", f"{i}.jsonl.gz", ['{"_airbyte_data":{"dt":%d}}' % i])  # made up for the test
    query = S.drain(stream_refine(spark, store, f"{scratch}/refined", f"{scratch}/ck", DRAIN))
    assert spark.read.schema(LANDED_SCHEMA).parquet(f"{scratch}/refined").count() == 40
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(i) for job in tracker.getJobIdsForGroup(str(query.runId)) for i in tracker.getJobInfo(job).stageIds]
    assert stages and max(stage.numTasks for stage in stages) <= 4 * spark.sparkContext.defaultParallelism
