"""Refining landed files as they arrive.

A file stream remembers which objects it has read, whatever their times, so
each is refined exactly once and none that lands between two runs is missed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sunwind.operators.normalize import refine_lines
from sunwind.sources.files import path_below
from sunwind.sources.history import source_file
from sunwind.streaming.jobs import stream_sink_parquet

LANDED_SCHEMA = (
    "path STRING, dt BIGINT, lat DOUBLE, lon DOUBLE, temp DOUBLE, humidity INT, wind_speed DOUBLE, clouds INT, site STRING"
)
# Longer than any file is old: the stream forgets no file and skips none for its age.
_ANY_AGE = "36500d"
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def landed_lines(spark: SparkSession, landing_root: str, pattern: str = "*.jsonl.gz", max_files: int | None = None) -> DataFrame:
    """Lines of new objects below ``<landing_root>/landing``, with ``path`` and the ``site`` folder that holds them.

    ``pattern`` leaves out objects that are still being written.
    """
    root = landing_root.rstrip("/")
    reader = spark.readStream.option("recursiveFileLookup", True).option("pathGlobFilter", pattern).option("maxFileAge", _ANY_AGE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = path_below(spark, source_file(), root)
    return reader.text(f"{root}/landing").select("value", path.alias("path"), F.get(F.split(path, "/"), F.lit(1)).alias("site"))


def stream_refine(
    spark: SparkSession, landing_root: str, refined_path: str, checkpoint: str, trigger: dict | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Append the observations of every new landed object to a refined table that also names the object.

    Spark looks up the new files of each batch, by default with a task for
    every file.  It reads this setting from the session at each batch, so the
    session's limit is lowered to four tasks a core and stays so.
    """
    most = min(int(spark.conf.get(_LISTING_TASKS)), 4 * spark.sparkContext.defaultParallelism)
    spark.conf.set(_LISTING_TASKS, str(most))
    rows = refine_lines(landed_lines(spark, landing_root, max_files=max_files), keep=("path",))
    return stream_sink_parquet(rows, refined_path, checkpoint, trigger)
