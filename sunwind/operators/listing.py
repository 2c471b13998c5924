"""Landing listings: which files each site has, which is newest, which history lacks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunwind.functions.naming import archive_name


def is_marker(path) -> F.Column:
    """Folder markers: object keys ending with ``/``."""
    return path.endswith("/")


def ancestor_prefixes(path) -> F.Column:
    """Every folder prefix of a key, each ending with ``/`` (``a/``, ``a/b/`` for ``a/b/c``)."""
    parts = F.split(path, "/")
    return F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(parts) - 1, F.lit(1))),
        lambda i: F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/")),
    )


def list_landed_files(registry: DataFrame, listing: DataFrame) -> DataFrame:
    """Objects under each registry site's ``landing_prefix``, folder markers skipped.

    Each key is expanded to its few folder prefixes and equi-joined with the
    registry's prefixes (a fixed, small table that Spark broadcasts from its
    measured size).  Should prefixes nest, the longest one names the site.
    Extra listing columns (such as ``size_bytes``) are kept.
    """
    objects = listing.where(~is_marker(F.col("path")))
    extra = [c for c in objects.columns if c not in ("site", "path", "modified_at")]
    candidates = objects.select(
        "path", "modified_at", *extra, F.explode(ancestor_prefixes(F.col("path"))).alias("_prefix")
    )
    prefixes = registry.select(F.col("site"), F.col("landing_prefix").alias("_prefix"))
    matched = candidates.join(prefixes, on="_prefix", how="inner")
    best = matched.groupBy("path").agg(
        F.max(
            F.struct(
                F.length("_prefix").alias("_len"),
                F.col("site"),
                F.col("modified_at"),
                *[F.col(c) for c in extra],
            )
        ).alias("_m")
    )
    return best.select(
        F.col("_m.site").alias("site"), "path", F.col("_m.modified_at").alias("modified_at"),
        *[F.col(f"_m.{c}").alias(c) for c in extra],
    )


def latest_file(files: DataFrame) -> DataFrame:
    """Each site's newest object by ``modified_at``; ties to the smallest path (byte order).

    One aggregate per site: the minimum of (negated time, path).  It
    combines map-side, so a site with most of the files costs no more than
    any other.
    """
    extra = [c for c in files.columns if c not in ("site", "path", "modified_at")]
    pick = F.min(
        F.struct(
            (-F.unix_micros(F.col("modified_at"))).alias("_neg"),
            F.col("path"),
            F.col("modified_at"),
            *[F.col(c) for c in extra],
        )
    )
    return files.groupBy("site").agg(pick.alias("_p")).select(
        "site", F.col("_p.path").alias("path"), F.col("_p.modified_at").alias("modified_at"),
        *[F.col(f"_p.{c}").alias(c) for c in extra],
    )


def archived_match(files: DataFrame, archived: DataFrame, how: str) -> DataFrame:
    """Semi or anti join of objects with history copies of the same path and modification second.

    Repeated copies need no de-duplication first: they cannot change a semi
    or anti join.
    """
    copies = archived.select(
        F.col("source_path").alias("_src"), F.col("source_mtime").alias("_mtime")
    )
    cond = (F.col("path") == F.col("_src")) & (
        F.unix_seconds(F.col("modified_at")) == F.col("_mtime")
    )
    return files.join(copies, cond, how)


def unarchived_files(listing: DataFrame, archived: DataFrame) -> DataFrame:
    """Landing objects (markers excluded) that history does not hold at their current time."""
    objects = listing.where(~is_marker(F.col("path")))
    return archived_match(objects, archived, "left_anti").select("site", "path", "modified_at")


def archive_names(listing: DataFrame, stamp: datetime) -> DataFrame:
    """The history name of every landing object (markers excluded) under the run stamp."""
    return listing.where(~is_marker(F.col("path"))).select(
        "path", archive_name(F.col("path"), stamp).alias("archive_name")
    )


def copy_plan(files: DataFrame, archived: DataFrame, stamp: datetime) -> DataFrame:
    """Which of the files history lacks at their current time, with the names their copies get."""
    todo = archived_match(files, archived, "left_anti")
    name = archive_name(F.col("path"), stamp)
    return todo.select(
        "site",
        F.col("path").alias("source_path"),
        F.unix_seconds(F.col("modified_at")).alias("source_mtime"),
        name.alias("archive_name"),
        F.concat(F.lit("history/"), F.col("site"), F.lit("/"), name).alias("archive_path"),
        *[c for c in todo.columns if c not in ("site", "path", "modified_at")],
    )


def archive_plan(
    registry: DataFrame, listing: DataFrame, archived: DataFrame, stamp: datetime
) -> DataFrame:
    """What one archiving run copies: each site's newest object unless history already holds it."""
    return copy_plan(latest_file(list_landed_files(registry, listing)), archived, stamp)
