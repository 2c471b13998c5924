"""Streaming jobs of the live path.

Every job is a stateless append except ``stream_dedupe``.  Each keeps its
progress in its own checkpoint; file sinks commit every micro-batch in
their ``_spark_metadata`` log, so a restart neither loses nor repeats rows,
and readers of the sink's root see committed files only.  Jobs return the
running ``StreamingQuery``; by default they run back-to-back micro-batches
until stopped, and ``trigger`` takes any ``DataStreamWriter.trigger``
keyword (``{"availableNow": True}`` drains what is there and stops).

The record stream is any streaming DataFrame with the Kafka source's
columns (``key``, ``value``, ``topic``, ``partition``, ``offset``,
``timestamp``): ``subscribe`` for a broker, or a file-backed feed of the
same columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sunwind.config import DEFAULT_RULES, DEFAULT_ZONE, ScoreRules
from sunwind.functions.calendar import with_calendar
from sunwind.operators.gold import to_gold
from sunwind.operators.messages import decode_messages
from sunwind.schemas import OBSERVATION_COLUMNS, OBSERVATION_SCHEMA, PROCESSED_COLUMNS


def subscribe(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    **options: str,
) -> DataFrame:
    """Records of one Kafka topic, from ``starting_offsets`` when no checkpoint exists yet.

    Needs the Spark Kafka connector on the classpath.  After a restart the
    query resumes from its checkpoint's offsets, not from ``starting_offsets``.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def only_topic(records: DataFrame, topic: str | None) -> DataFrame:
    """Records of ``topic`` (all records when None), for feeds that carry several topics."""
    return records if topic is None else records.where(F.col("topic") == F.lit(topic))


def record_feed(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """A file-backed record stream: new Parquet files of records under ``path``."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _start(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    partition_by: Sequence[str] = (),
    trigger: dict | None = None,
    name: str | None = None,
    files_per_folder: int = 4,
) -> StreamingQuery:
    """Start an append to a Parquet folder.

    With ``partition_by``, a micro-batch writes at most ``files_per_folder``
    files to each folder: its rows are dealt by folder and by a hash, so that
    a busy site is still written by several tasks.
    """
    if partition_by:
        share = F.pmod(F.xxhash64(*stream.columns), F.lit(files_per_folder))
        stream = stream.repartition(*partition_by, share)
    writer = (
        stream.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", path)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if trigger:
        writer = writer.trigger(**trigger)
    if name:
        writer = writer.queryName(name)
    return writer.start()


def decoded(records: DataFrame, topic: str | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Flat observations of a record stream, one per record, redeliveries included."""
    return decode_messages(only_topic(records, topic), keep=keep)


def stream_ingest(
    records: DataFrame,
    raw_path: str,
    checkpoint: str,
    topic: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Decode every record and append the observations to the raw stream table."""
    return _start(decoded(records, topic).select(*OBSERVATION_COLUMNS), raw_path, checkpoint,
                  trigger=trigger)


def stream_scan_files(
    spark: SparkSession, path: str, schema: StructType = OBSERVATION_SCHEMA,
    max_files: int | None = None,
) -> DataFrame:
    """New Parquet files under ``path`` as a stream, under a declared schema.

    Reading a stream sink's folder follows its commit log, so only committed
    files arrive; files already read are remembered in the reader's checkpoint.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path).select(*schema.fieldNames())


def enrich(raw: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Raw observations plus calendar columns; rows are not filtered, merged or scored."""
    return with_calendar(raw.select(*OBSERVATION_COLUMNS), zone).select(*PROCESSED_COLUMNS)


def stream_enrich(
    spark: SparkSession,
    raw_path: str,
    processed_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    zone: str = DEFAULT_ZONE,
) -> StreamingQuery:
    """Stream new raw files, add calendar columns, append to the site-partitioned processed table."""
    raw = stream_scan_files(spark, raw_path, OBSERVATION_SCHEMA)
    return _start(enrich(raw, zone), processed_path, checkpoint, ("site",), trigger)


def stream_sink_parquet(
    stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append a stream's micro-batches to a Parquet folder, committing each with the checkpoint."""
    return _start(stream, path, checkpoint, trigger=trigger)


def stream_sink_partitioned(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    by: Sequence[str] = ("site",),
    trigger: dict | None = None,
) -> StreamingQuery:
    """``stream_sink_parquet`` with one folder per value of ``by``."""
    return _start(stream, path, checkpoint, by, trigger)


def stream_gold(
    records: DataFrame,
    gold_path: str,
    checkpoint: str,
    topic: str | None = None,
    trigger: dict | None = None,
    rules: ScoreRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Score live records inside the stream with the batch rules; append site-partitioned gold."""
    gold = to_gold(decoded(records, topic), rules=rules)
    return _start(gold, gold_path, checkpoint, ("site",), trigger)


def live_clean(records: DataFrame, topic: str | None = None, id_column: str = "msg_id") -> DataFrame:
    """Decoded records with site and dt, one per (site, dt) for the stream's whole life.

    Streaming de-duplication without a watermark: no reading is ever dropped
    for arriving late, and the operator's state holds one entry per
    (site, dt) seen, partitioned by key across the state store (a RocksDB
    state store keeps it on disk at scale).
    """
    rows = decoded(records, topic, keep=(id_column,))
    complete = rows.where(F.col("site").isNotNull() & F.col("dt").isNotNull())
    return complete.dropDuplicates(["site", "dt"]).select(id_column, *OBSERVATION_COLUMNS)


def stream_dedupe(
    records: DataFrame,
    out_path: str,
    checkpoint: str,
    topic: str | None = None,
    trigger: dict | None = None,
    id_column: str = "msg_id",
) -> StreamingQuery:
    """Append the cleaned live stream (see ``live_clean``) to a Parquet folder."""
    return _start(live_clean(records, topic, id_column), out_path, checkpoint, trigger=trigger)


def drain(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait for a query started with ``availableNow`` (or ``once``) to finish; re-raise its error."""
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not drain in {timeout_s} s")
    err = query.exception()
    if err is not None:
        raise err
    return query
