"""Hourly means that stay up to date while messages stream in.

The stream keeps the sums of every site and hour in its state, without a
watermark, so a reading counts in its own hour however late it comes.  Each
micro-batch writes only the rows that changed.  A row's newest version is the
valid one.  From time to time the valid rows are written together, so readers
never open more than a bounded number of micro-batches:

    <table>/changed/span=<s>/batch=<b>/    rows changed by batch b
    <table>/merged/span=<s>/               all valid rows after the last batch of span s

A micro-batch that is repeated after a failure replaces its own folder, and
readers skip folders whose write did not finish.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sunwind.config import DEFAULT_RULES, ScoreRules
from sunwind.functions.calendar import wall_clock
from sunwind.functions.stats import exact_mean
from sunwind.operators.gold import to_gold
from sunwind.sinks.objects import file_system
from sunwind.streaming.jobs import decoded

HOURLY_SCHEMA = "site STRING, hour_start TIMESTAMP_NTZ, n BIGINT, mean_solar DOUBLE, mean_wind DOUBLE"


def hourly_scores(gold: DataFrame) -> DataFrame:
    """Readings and mean scores per site and UTC clock hour, for a batch or a stream of gold rows.

    Rows without a site or a time are left out, repeats count each time.
    """
    hour_start = wall_clock(F.col("dt") - F.pmod(F.col("dt"), F.lit(3600)))
    timed = gold.where("site IS NOT NULL AND observed_at IS NOT NULL").withColumn("hour_start", hour_start)
    return timed.groupBy("site", "hour_start").agg(
        F.count(F.lit(1)).alias("n"),
        exact_mean(F.col("solar_score")).alias("mean_solar"),
        exact_mean(F.col("wind_score")).alias("mean_wind"),
    )


def _finished(spark: SparkSession, pattern: str) -> list[str]:
    """Folders that match the pattern and were written to the end."""
    glob, files = file_system(spark, f"{pattern}/_SUCCESS")
    return [str(found.getPath().getParent()) for found in files.globStatus(glob) or []]


def _number(folder: str) -> int:
    return int(folder.rsplit("=", 1)[1])


def read_hourly(spark: SparkSession, table: str) -> DataFrame:
    """The valid rows of the hourly table."""
    merged = max(_finished(spark, f"{table}/merged/span=*"), key=_number, default=None)
    span = -1 if merged is None else _number(merged)
    parts = [(merged, -1)] if merged else []
    parts += [(f, _number(f)) for f in _finished(spark, f"{table}/changed/span={span + 1}/batch=*")]
    rows = spark.createDataFrame([], f"{HOURLY_SCHEMA}, batch BIGINT")
    for folder, batch in parts:
        rows = rows.union(spark.read.schema(HOURLY_SCHEMA).parquet(folder).withColumn("batch", F.lit(batch).cast("long")))
    newest = F.max_by(F.struct("n", "mean_solar", "mean_wind"), "batch").alias("newest")
    return rows.groupBy("site", "hour_start").agg(newest).select("site", "hour_start", "newest.*")


def stream_hourly_scores(
    records: DataFrame,
    table: str,
    checkpoint: str,
    topic: str | None = None,
    trigger: dict | None = None,
    rules: ScoreRules = DEFAULT_RULES,
    batches_per_span: int = 50,
) -> StreamingQuery:
    """Keep the hourly table up to date from a stream of records.

    The state holds one entry per site and hour.  ``batches_per_span`` must
    stay the same for the life of the table.
    """

    def update(changed: DataFrame, batch: int) -> None:
        span = batch // batches_per_span
        changed.write.mode("overwrite").parquet(f"{table}/changed/span={span}/batch={batch}")
        if (batch + 1) % batches_per_span == 0:
            read_hourly(changed.sparkSession, table).write.mode("overwrite").parquet(f"{table}/merged/span={span}")

    hourly = hourly_scores(to_gold(decoded(records, topic), rules=rules))
    writer = hourly.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(update)
    return (writer.trigger(**trigger) if trigger else writer).start()
