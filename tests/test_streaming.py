"""Streaming jobs: drain with availableNow, compare with batch, restart, add files."""

import datetime as dt
import os
from collections import Counter
from unittest.mock import MagicMock, patch

from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sunwind.operators.gold import to_gold
from sunwind.operators.messages import decode_messages, to_records
from sunwind.schemas import GOLD_SCHEMA, OBSERVATION_COLUMNS, OBSERVATION_SCHEMA, PROCESSED_SCHEMA, RECORD_SCHEMA
from sunwind.sinks.topic import publish
from sunwind.sources.files import scan_optional, scan_stream_output
from sunwind.streaming import jobs as S
from sunwind.testing import assert_same_rows

DRAIN = {"availableNow": True}
FEED = StructType(RECORD_SCHEMA.fields + [StructField("msg_id", LongType())])


def _write_records(spark, obs, folder, topic="wx_live", start=0):
    recs = to_records(obs).select(
        "key", "value", F.lit(topic).alias("topic"), F.lit(0).alias("partition"),
        (F.monotonically_increasing_id() + start).alias("offset"),
        F.lit(dt.datetime(2024, 1, 1)).cast("timestamp").alias("timestamp"),
        (F.monotonically_increasing_id() + start).alias("msg_id"),
    )
    recs.repartition(3).write.mode("append").parquet(folder)


def test_ingest_enrich_restart_and_new_files(spark, lake_small, scratch):
    obs = spark.read.parquet(f"{lake_small}/observations.parquet")
    first, second = obs.where("dt < 1720000000 OR dt IS NULL"), obs.where("dt >= 1720000000")
    feed, raw, proc = f"{scratch}/feed", f"{scratch}/raw", f"{scratch}/proc"
    _write_records(spark, first, feed)
    _write_records(spark, obs.limit(4), feed, topic="other", start=10_000_000)

    def ingest():
        S.drain(S.stream_ingest(S.record_feed(spark, feed, FEED), raw, f"{scratch}/c1", "wx_live", DRAIN))

    def enrich():
        S.drain(S.stream_enrich(spark, raw, proc, f"{scratch}/c2", DRAIN))

    ingest()
    enrich()
    n_first = first.count()
    assert scan_optional(spark, raw, OBSERVATION_SCHEMA).count() == n_first
    ingest()
    enrich()
    assert scan_optional(spark, raw, OBSERVATION_SCHEMA).count() == n_first
    _write_records(spark, second, feed, start=5_000_000)
    ingest()
    enrich()
    raw_rows = scan_optional(spark, raw, OBSERVATION_SCHEMA)
    assert_same_rows(raw_rows, obs.select(*OBSERVATION_COLUMNS).toPandas(), rel=0, abs_=0)
    processed = scan_stream_output(spark, proc, PROCESSED_SCHEMA)
    want = to_gold(obs).select(*PROCESSED_SCHEMA.fieldNames())
    assert_same_rows(processed, want.toPandas(), rel=0, abs_=0)


def test_stream_gold_equals_batch_gold(spark, lake_small, scratch):
    obs = spark.read.parquet(f"{lake_small}/observations.parquet")
    feed = f"{scratch}/feed"
    _write_records(spark, obs, feed)
    S.drain(S.stream_gold(S.record_feed(spark, feed, FEED, max_files=1), f"{scratch}/gold",
                          f"{scratch}/ck", "wx_live", DRAIN))
    got = scan_stream_output(spark, f"{scratch}/gold", GOLD_SCHEMA)
    assert_same_rows(got, to_gold(obs).toPandas(), rel=0, abs_=0)


def test_partitioned_streams_write_few_files_per_site(spark, lake_small, scratch):
    obs = spark.read.parquet(f"{lake_small}/observations.parquet")
    obs.repartition(12).write.parquet(f"{scratch}/raw")
    S.drain(S.stream_enrich(spark, f"{scratch}/raw", f"{scratch}/proc", f"{scratch}/ck", DRAIN))
    files = Counter(os.path.dirname(f) for f in spark.read.parquet(f"{scratch}/proc").inputFiles())
    assert max(files.values()) <= 4
    assert scan_stream_output(spark, f"{scratch}/proc", PROCESSED_SCHEMA).count() == obs.count()


def test_topic_options():
    session, rows = MagicMock(), MagicMock()
    reader = session.readStream.format.return_value
    reader.option.return_value = reader
    S.subscribe(session, "host:1", "wx", "latest", maxOffsetsPerTrigger="5")
    session.readStream.format.assert_called_with("kafka")
    assert dict(c.args for c in reader.option.call_args_list) == {
        "kafka.bootstrap.servers": "host:1", "subscribe": "wx", "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "5"}
    writer = rows.write.format.return_value
    writer.option.return_value = writer
    with patch("sunwind.sinks.topic.to_records", return_value=rows):
        publish(rows, "host:1", "wx")
    assert dict(c.args for c in writer.option.call_args_list) == {"kafka.bootstrap.servers": "host:1", "topic": "wx"}
    writer.save.assert_called_once()


def test_stream_dedupe_keeps_one_per_key(spark, lake_small, scratch):
    obs = spark.read.parquet(f"{lake_small}/observations.parquet")
    feed = f"{scratch}/feed"
    _write_records(spark, obs, feed)
    _write_records(spark, obs.limit(50), feed, start=1_000_000)  # redeliveries
    query = S.stream_dedupe(S.record_feed(spark, feed, FEED, max_files=1), f"{scratch}/out",
                            f"{scratch}/ck", "wx_live", DRAIN)
    S.drain(query)
    out = spark.read.parquet(f"{scratch}/out")
    keys = obs.where("dt IS NOT NULL").select("site", "dt").distinct().count()
    assert out.count() == keys
    assert out.select("site", "dt").distinct().count() == keys
    assert out.columns == ["msg_id"] + OBSERVATION_COLUMNS


def test_decoded_stream_matches_batch_decode(spark, lake, scratch):
    msgs = spark.read.parquet(f"{lake}/topic_messages.parquet")
    recs = msgs.select(
        F.col("msg_key").alias("key"), "value", "topic", F.col("topic_partition").alias("partition"),
        F.col("msg_offset").alias("offset"), F.col("published_at").alias("timestamp"), "msg_id",
    )
    recs.write.parquet(f"{scratch}/feed")
    S.drain(S.stream_ingest(S.record_feed(spark, f"{scratch}/feed", FEED), f"{scratch}/raw",
                            f"{scratch}/ck", "wx_live", DRAIN))
    want = decode_messages(msgs.where("topic = 'wx_live'"), keep=())
    assert_same_rows(spark.read.parquet(f"{scratch}/raw").select(*OBSERVATION_COLUMNS), want.toPandas(),
                     rel=0, abs_=0)
