"""Unified gold brought up to date by rewriting only the sites that changed.

The processed stream table only grows, so a site has new rows exactly when it
has more rows than at the last refresh.  Those counts are kept in a small
table beside gold.  They are written after gold: a refresh that is cut off
finds the same sites again and rewrites them whole, from the batch and stream
tables, so nothing is lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from sunwind.config import DEFAULT_RULES, ScoreRules
from sunwind.plans.batch import gold_unified, unify
from sunwind.schemas import GOLD_SCHEMA, OBSERVATION_COLUMNS, OBSERVATION_SCHEMA, PROCESSED_SCHEMA
from sunwind.session import run_folder
from sunwind.sinks.files import replace_partitions
from sunwind.sources.files import scan_optional, scan_parquet, scan_stream_output

SEEN_SCHEMA = StructType([StructField("site", StringType()), StructField("rows", LongType())])


def _stored_site() -> Column:
    """The site as folder names keep it: an empty text comes back as null."""
    return F.nullif(F.col("site"), F.lit(""))


def changed_sites(stream: DataFrame, seen: DataFrame) -> DataFrame:
    """``site`` and ``rows`` of each site with more stream rows than were seen before; null is a site too."""
    now = stream.groupBy(_stored_site().alias("site")).agg(F.count(F.lit(1)).alias("rows"))
    before = seen.groupBy(F.col("site").alias("_site")).agg(F.max("rows").alias("_rows"))
    joined = now.join(before, F.col("site").eqNullSafe(F.col("_site")), "left")
    return joined.where(F.col("rows") > F.coalesce("_rows", F.lit(0))).select("site", "rows")


def _of_sites(rows: DataFrame, sites: DataFrame, with_null: bool) -> DataFrame:
    """Rows of the given sites.  The join is on ``site`` itself, so Spark opens only their folders."""
    rows = rows.select(*OBSERVATION_COLUMNS)
    some = rows.join(sites.where("site IS NOT NULL"), "site", "left_semi").select(*OBSERVATION_COLUMNS)
    return some.union(rows.where(_stored_site().isNull())) if with_null else some


def refresh_unified_gold(
    spark: SparkSession,
    batch_path: str,
    stream_path: str,
    out_path: str,
    seen_path: str,
    rules: ScoreRules = DEFAULT_RULES,
) -> DataFrame:
    """Bring unified gold up to date with the stream and return it.

    The first refresh builds the whole table.  Later ones replace the folders
    of sites with new stream rows and leave all other files as they are.
    ``seen_path`` holds the counts; give a new one after the batch table has
    changed, and everything is built anew.
    """
    seen = scan_optional(spark, seen_path, SEEN_SCHEMA)
    first = seen.isEmpty()
    stream = scan_optional(spark, stream_path, PROCESSED_SCHEMA)
    # The counts are written down first: rows that arrive meanwhile are new to the next refresh.
    noted = run_folder(spark, "changed_sites")
    changed_sites(stream, seen).write.parquet(noted)
    changed = spark.read.schema(SEEN_SCHEMA).parquet(noted)
    if first:
        gold_unified(spark, batch_path, stream_path, out_path, rules=rules)
        changed = changed.union(spark.createDataFrame([(None, 0)], SEEN_SCHEMA))  # also marks a build without stream rows
    elif not changed.isEmpty():
        with_null = not changed.where("site IS NULL").isEmpty()
        batch = _of_sites(scan_parquet(spark, batch_path, OBSERVATION_SCHEMA), changed, with_null)
        replace_partitions(unify(batch, _of_sites(stream, changed, with_null), rules=rules), out_path, ("site",))
    if first or not changed.isEmpty():
        changed.write.mode("append").parquet(seen_path)
    return scan_stream_output(spark, out_path, GOLD_SCHEMA)
