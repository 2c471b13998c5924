"""Parquet, optional stream tables, CSV export trees and file listings."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sunwind.operators.normalize import stack_by_name
from sunwind.schemas import GOLD_SCHEMA, OBSERVATION_SCHEMA, PROCESSED_SCHEMA

# How the gold CSV export writes times and dates.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"


def qualified(spark: SparkSession, path: str) -> str:
    """The absolute form of a path, with its scheme and without ``..``."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.makeQualified(hadoop).toString().rstrip("/")


def path_below(spark: SparkSession, path: Column, root: str) -> Column:
    """What follows ``root`` in the full path of a file below it."""
    base = re.sub("^file:/+", "file:/", qualified(spark, root))
    return F.substr(F.regexp_replace(path, "^file:/+", "file:/"), F.lit(len(base) + 2))


def scan_parquet(spark: SparkSession, path: str, schema: StructType = OBSERVATION_SCHEMA) -> DataFrame:
    """The refined table, columns in their declared order; filters reach the Parquet scan."""
    return spark.read.parquet(path).select(*schema.fieldNames())


def scan_stream_output(
    spark: SparkSession, root: str, schema: StructType = PROCESSED_SCHEMA
) -> DataFrame:
    """Batch read of a site-partitioned stream sink from its root.

    Reading the root honours the sink's commit log, so files of batches that
    never committed are not read; ``site`` comes back from the folder names
    (the default folder as null) and is typed by the declared schema.
    """
    return spark.read.schema(schema).parquet(root).select(*schema.fieldNames())


def _is_missing(err: AnalysisException) -> bool:
    condition = getattr(err, "getCondition", None)
    name = condition() if callable(condition) else None
    return name == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(err)


def scan_optional(
    spark: SparkSession, path: str, schema: StructType = PROCESSED_SCHEMA
) -> DataFrame:
    """The table at ``path``, or zero rows of ``schema`` when the path is missing or empty.

    Only a missing path is forgiven; any other failure (a corrupt file, a
    wrong schema) surfaces when the rows are read.
    """
    try:
        return scan_stream_output(spark, path, schema)
    except AnalysisException as err:
        if _is_missing(err):
            return spark.createDataFrame([], schema)
        raise


def _csv_reader(spark: SparkSession, schema: StructType):
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("dateFormat", DATE_FORMAT)
        .option("mode", "FAILFAST")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.csv")
        .option("encoding", "UTF-8")
    )


def scan_csv_tree(spark: SparkSession, root: str, schema: StructType = GOLD_SCHEMA) -> DataFrame:
    """Every data row of every ``*.csv`` file below ``root``, typed by ``schema``.

    All files must share one header layout; see ``concat_exports`` for
    files whose headers differ.
    """
    return _csv_reader(spark, schema).csv(root)


def csv_headers(spark: SparkSession, root: str) -> DataFrame:
    """Each CSV file below ``root`` with its header line."""
    # Only the first split of each file holds its header; within one task a
    # split is read in order, so its smallest row id is the header line.
    lines = (
        spark.read.option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.csv")
        .text(root)
        .where(F.col("_metadata.file_block_start") == 0)
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.monotonically_increasing_id().alias("i"),
            "value",
        )
    )
    first = F.min(F.struct(F.col("i"), F.col("value")))
    return lines.groupBy("file").agg(first.getField("value").alias("header"))


def concat_exports(
    spark: SparkSession, files_by_header: dict[str, Sequence[str]], schema: StructType = GOLD_SCHEMA
) -> DataFrame:
    """Stack CSV files whose headers differ, aligning columns by header name.

    ``files_by_header`` maps each header layout (the comma-separated names)
    to the files that use it.  Each layout is read in one scan with its own
    schema, then the scans are stacked by name; a column a layout lacks is
    null on its rows.  Columns outside ``schema`` are dropped.
    """
    wanted = {f.name: f for f in schema.fields}
    parts = []
    for header, files in files_by_header.items():
        names = [n.strip() for n in header.split(",")]
        layout = StructType(
            [wanted[n] if n in wanted else StructField(n, StringType()) for n in names]
        )
        part = (
            _csv_reader(spark, layout)
            .option("recursiveFileLookup", False)
            .csv(list(files))
        )
        for name in wanted:
            if name not in names:
                part = part.withColumn(name, F.lit(None).cast(wanted[name].dataType))
        parts.append(part.select(*wanted))
    if not parts:
        return spark.createDataFrame([], schema)
    return stack_by_name(parts)


def group_by_header(spark: SparkSession, root: str) -> dict[str, list[str]]:
    """Header layout to file list, for the CSV files below ``root``.

    One small row per file reaches the driver (the file name and its header).
    """
    out: dict[str, list[str]] = {}
    for row in csv_headers(spark, root).collect():
        out.setdefault(row["header"], []).append(row["file"])
    return out


def list_files(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Files below ``root`` with ``path``, ``modified_at`` and ``size_bytes``, content not read."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(root).select(
        F.col("path"), F.col("modificationTime").alias("modified_at"),
        F.col("length").alias("size_bytes"),
    )
