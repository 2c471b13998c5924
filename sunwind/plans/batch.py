"""The batch jobs: history to refined, refined to gold, batch plus stream to unified gold.

Each job reads its inputs, writes its tables and returns the written rows
as a DataFrame read back from storage, so later steps start from the stored
table rather than recomputing the plan.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunwind.config import DEFAULT_RULES, DEFAULT_ZONE, ScoreRules
from sunwind.operators.gold import to_gold
from sunwind.operators.normalize import dedupe, drop_incomplete, refine_lines, SURVIVOR_ORDER
from sunwind.operators.screening import KEPT, screen
from sunwind.schemas import GOLD_SCHEMA, OBSERVATION_COLUMNS, OBSERVATION_SCHEMA, PROCESSED_SCHEMA
from sunwind.sinks.files import sink_csv, sink_parquet, sink_partitioned
from sunwind.sources.files import scan_optional, scan_parquet, scan_stream_output
from sunwind.sources.history import read_history_lines


def refine(lines: DataFrame) -> DataFrame:
    """History lines (``value``, ``site``) to typed observations, one per non-blank line."""
    return refine_lines(lines, body="value", site="site")


def clean(observations: DataFrame) -> DataFrame:
    """The promised quality control: drop rows without site or dt, then one row per (site, dt)."""
    return dedupe(drop_incomplete(observations), ("site", "dt"), SURVIVOR_ORDER)


@contextmanager
def many_files_a_task(spark: SparkSession) -> Iterator[None]:
    """While it is open, Spark reads hundreds of small files in one task.

    Spark counts each file as 4 MB more than it holds, so a history of small
    copies would take a task, and a refined table a file, for every few of them.
    """
    cost = "spark.sql.files.openCostInBytes"
    before = spark.conf.get(cost)
    spark.conf.set(cost, "64k")
    try:
        yield
    finally:
        spark.conf.set(cost, before)


def refine_history(
    spark: SparkSession, history_root: str, refined_path: str, quality: bool = False
) -> DataFrame:
    """Refine every history file into the refined Parquet table and return it.

    With ``quality`` incomplete rows are dropped and repeated readings
    collapse to one per site and second.
    """
    observations = refine(read_history_lines(spark, history_root))
    if quality:
        observations = clean(observations)
    with many_files_a_task(spark):
        sink_parquet(observations.select(*OBSERVATION_COLUMNS), refined_path)
    return scan_parquet(spark, refined_path, OBSERVATION_SCHEMA)


def screen_observations(spark: SparkSession, refined_path: str, clean_path: str, quarantine_path: str) -> DataFrame:
    """Split the refined table into a clean table and a quarantine table with the reason.

    Returns all rows with their ``status``, read back from both.  The ranked
    rows are kept on the executors' disks between the two writes; what an
    executor loses is computed again.
    """
    screened = screen(scan_parquet(spark, refined_path, OBSERVATION_SCHEMA)).persist(StorageLevel.DISK_ONLY)
    sink_parquet(screened.where(F.col("status") == KEPT).drop("status"), clean_path)
    sink_parquet(screened.where(F.col("status") != KEPT), quarantine_path)
    screened.unpersist()
    clean = scan_parquet(spark, clean_path, OBSERVATION_SCHEMA).withColumn("status", F.lit(KEPT))
    return clean.union(spark.read.parquet(quarantine_path).select(*clean.columns))


def score_gold(
    spark: SparkSession,
    refined_path: str,
    gold_path: str,
    csv_path: str | None = None,
    rules: ScoreRules = DEFAULT_RULES,
    zone: str = DEFAULT_ZONE,
    csv_single_file: bool = False,
) -> DataFrame:
    """Score the refined table into gold: site-partitioned Parquet plus a CSV export.

    The CSV is exported from the written gold table, so scoring runs once.
    The export is written in parallel, one part file per task; with
    ``csv_single_file`` one task writes one file, which suits small tables only.
    """
    gold = to_gold(scan_parquet(spark, refined_path, OBSERVATION_SCHEMA), zone, rules)
    sink_partitioned(gold, gold_path, ("site",))
    written = scan_stream_output(spark, gold_path, GOLD_SCHEMA)
    if csv_path is not None:
        sink_csv(written, csv_path, single_file=csv_single_file)
    return written


def refresh_batch(
    spark: SparkSession,
    history_root: str,
    refined_path: str,
    gold_path: str,
    csv_path: str | None = None,
    rules: ScoreRules = DEFAULT_RULES,
    csv_single_file: bool = False,
) -> DataFrame:
    """The daily refresh: refine history, then score it; scoring starts only after refining succeeded.

    A failure while refining raises before any gold table is touched.
    """
    refine_history(spark, history_root, refined_path)
    return score_gold(spark, refined_path, gold_path, csv_path, rules,
                      csv_single_file=csv_single_file)


def unify(batch: DataFrame, stream: DataFrame, dedupe_readings: bool = False,
          rules: ScoreRules = DEFAULT_RULES) -> DataFrame:
    """Batch and stream rows stacked, with calendar columns and scores derived after the union.

    With ``dedupe_readings`` a reading present on both sides is kept once,
    the batch copy winning (then the first by the survivor order); rows with
    a null site or dt pass unchanged.
    """
    tagged = batch.select(*OBSERVATION_COLUMNS, F.lit(0).alias("_side")).unionByName(
        stream.select(*OBSERVATION_COLUMNS, F.lit(1).alias("_side"))
    )
    if dedupe_readings:
        tagged = dedupe(tagged, ("site", "dt"), SURVIVOR_ORDER, priority="_side")
    return to_gold(tagged.drop("_side"), rules=rules)


def gold_unified(
    spark: SparkSession,
    batch_path: str,
    stream_path: str,
    out_path: str,
    dedupe_readings: bool = False,
    rules: ScoreRules = DEFAULT_RULES,
) -> DataFrame:
    """Merge the refined table and the processed stream into unified gold and return it.

    A missing or empty stream table means no stream rows; any other read
    error fails the job.
    """
    batch = scan_parquet(spark, batch_path, OBSERVATION_SCHEMA)
    stream = scan_optional(spark, stream_path, PROCESSED_SCHEMA)
    sink_partitioned(unify(batch, stream, dedupe_readings, rules), out_path, ("site",))
    return scan_stream_output(spark, out_path, GOLD_SCHEMA)
