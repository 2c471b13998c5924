"""The archiver: copy landed files into history, each under a stamped name.

The plan (which files) is computed with Spark from the landing listing, the
site registry and the history log.  Files are copied in steps of a bounded
number.  A step writes its copies to a staging folder, adds them to the log
and then moves them to their paths.  A run that is cut off leaves at most
one step unfinished: the next run moves the copies that are in the log, and
plans all others anew, so no line is lost or doubled.  One archiver works on
a history at a time.
"""

from __future__ import annotations

import re
import uuid
from datetime import datetime, timezone
from itertools import batched

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sunwind.operators.listing import archive_plan, copy_plan, list_landed_files
from sunwind.plans.batch import refresh_batch
from sunwind.schemas import ARCHIVE_LOG_SCHEMA
from sunwind.sinks.objects import file_system, move_objects, object_lines, stage_objects
from sunwind.sources.files import path_below, scan_optional
from sunwind.sources.history import envelopes_of, source_file

ARCHIVED_COLUMNS = ["site", "source_path", "source_mtime", "archive_name", "archive_path"]
STAGED = "_staged"  # readers skip folders whose name starts with an underscore


def _literal(path: str) -> str:
    """A path for Spark's readers, in which no character stands for others."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", path)


def _copy_step(spark: SparkSession, chosen: list[Row], step: str, log_path: str, landing_root: str,
               history_root: str, stamp: datetime) -> None:
    """Copy, log and place the files of one step."""
    names = spark.createDataFrame(
        [(r["source_path"], f"{r['site']}/{r['archive_name']}") for r in chosen], "source_path STRING, object STRING"
    )
    staging = f"{history_root.rstrip('/')}/{STAGED}/{step}"
    for compressed in (True, False):
        some = names.where(F.col("source_path").endswith(".gz") == compressed)
        stage_objects(object_lines(some, landing_root), staging, compressed)
    when = stamp if stamp.tzinfo else stamp.replace(tzinfo=timezone.utc)
    logged = [
        (r["archive_path"], r["site"], r["archive_name"], r["source_path"], r["source_mtime"], when,
         r.asDict().get("size_bytes"), step)
        for r in chosen
    ]
    spark.createDataFrame(logged, ARCHIVE_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log_path)
    move_objects(spark, staging, history_root, [f"{r['site']}/{r['archive_name']}" for r in chosen])
    folder, files = file_system(spark, staging)
    files.delete(folder, True)


def finish_steps(spark: SparkSession, log_path: str, history_root: str) -> None:
    """Place the copies that a run logged before it was cut off."""
    staged, files = file_system(spark, f"{history_root.rstrip('/')}/{STAGED}")
    if not files.exists(staged):
        return
    for folder in files.listStatus(staged):
        step = folder.getPath().getName()
        done, _ = file_system(spark, f"{folder.getPath()}/_placed")
        if files.exists(done):
            continue
        logged = scan_optional(spark, log_path, ARCHIVE_LOG_SCHEMA).where(F.col("copied_by") == step)
        rows = logged.select("site", "archive_name").collect()
        if rows:
            move_objects(spark, folder.getPath().toString(), history_root,
                         [f"{r['site']}/{r['archive_name']}" for r in rows], again=True)
        files.create(done).close()


def copy_files(
    spark: SparkSession,
    plan: DataFrame,
    log_path: str,
    landing_root: str,
    history_root: str,
    stamp: datetime,
    files_per_step: int = 100_000,
) -> DataFrame:
    """Copy the planned files into history and return their log rows.

    The driver holds the names of one step at a time.
    """
    run = uuid.uuid4().hex
    for number, chosen in enumerate(batched(plan.toLocalIterator(), files_per_step)):
        _copy_step(spark, list(chosen), f"{run}-{number}", log_path, landing_root, history_root, stamp)
    log = scan_optional(spark, log_path, ARCHIVE_LOG_SCHEMA)
    return log.where(F.col("copied_by").startswith(run))


def archive_snapshot(
    spark: SparkSession,
    registry: DataFrame,
    listing: DataFrame,
    log_path: str,
    landing_root: str,
    history_root: str,
    stamp: datetime,
) -> DataFrame:
    """Copy each site's newest file once and return what was copied.

    ``listing`` holds the landing objects (``site``, ``path``,
    ``modified_at`` and optionally ``size_bytes``); ``log_path`` is the
    history log (one row per copy, see ``ARCHIVE_LOG_SCHEMA``), read to skip
    files already held and appended with this run's copies.  The first run
    needs no log and creates it.  Sites without files are no work and no
    error.
    """
    finish_steps(spark, log_path, history_root)
    plan = archive_plan(registry, listing, scan_optional(spark, log_path, ARCHIVE_LOG_SCHEMA), stamp)
    return copy_files(spark, plan, log_path, landing_root, history_root, stamp).select(*ARCHIVED_COLUMNS)


def copied_lines(spark: SparkSession, copies: DataFrame, history_root: str) -> DataFrame:
    """The lines of given history copies that aren't blank, as text and as envelopes.

    ``copies`` has ``site``, ``archive_name`` and ``archive_path`` and lists
    the files of one archiving run, whose names pass through the driver.
    Only those files are read.
    """
    root = history_root.rstrip("/")
    chosen = copies.select("site", "archive_name", "archive_path").collect()
    names = spark.createDataFrame(
        [(f"{r['site']}/{r['archive_name']}", r["site"], r["archive_path"]) for r in chosen],
        "object STRING, site STRING, archive_path STRING",
    )
    below = F.split(path_below(spark, source_file(), root), "/")
    text = spark.read.text([_literal(f"{root}/{r['site']}/{r['archive_name']}") for r in chosen]) if chosen else (
        spark.createDataFrame([], "value STRING, _metadata STRUCT<file_path: STRING>"))
    lines = text.select(F.col("value").alias("body"), F.array_join(F.slice(below, 1, 2), "/").alias("object"))
    return envelopes_of(lines.join(F.broadcast(names), "object"), "body", keep=("archive_path", "site", "body"))


def load_lake(
    spark: SparkSession,
    registry: DataFrame,
    listing: DataFrame,
    log_path: str,
    landing_root: str,
    history_root: str,
    refined_path: str,
    gold_path: str,
    stamp: datetime,
    csv_path: str | None = None,
    files_per_step: int = 100_000,
) -> DataFrame:
    """Fill a lake: archive every listed file that history lacks, refine all history and score it into gold.

    A load that was cut off is simply run again.  It goes on after the last
    finished step.
    """
    finish_steps(spark, log_path, history_root)
    archived = scan_optional(spark, log_path, ARCHIVE_LOG_SCHEMA)
    plan = copy_plan(list_landed_files(registry, listing), archived, stamp)
    copy_files(spark, plan, log_path, landing_root, history_root, stamp, files_per_step)
    return refresh_batch(spark, history_root, refined_path, gold_path, csv_path)
