"""What the corpus operators share: words, stored tables and bounded training samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sunwind.session import run_folder

#: A word: a longest run of characters that are not ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the cluster's shared folder and read it back.

    This cuts lineage: a lost executor costs a new read, not a new computation.
    """
    folder = run_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def checksum_class(key: Column, classes: int) -> Column:
    """crc32 of the key's text, modulo ``classes``: a fixed split of rows into folds."""
    return F.crc32(key.cast("string").cast("binary")) % classes


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` of the rows, chosen by a hash of ``key``; all of them when there are fewer.

    The same rows are chosen on every run, however the table is partitioned.
    """
    share = most / max(1, rows.select(key).count())
    if share >= 1:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 30)) < int(share * (1 << 30)))


def beside(small: DataFrame, rows: int = 500_000) -> DataFrame:
    """A stored table of a few plain columns, marked for broadcast if it has at most ``rows`` rows.

    It is then joined without moving the other side's texts; a larger one is
    joined by a shuffle.
    """
    return F.broadcast(small) if small.limit(rows + 1).count() <= rows else small


def numbered(rows: DataFrame, group: Sequence[str], order: Sequence[str], name: str) -> DataFrame:
    """Rows with ``position``, from 0 without gaps in each ``group``, by ``order`` (nulls first).

    The rows are written sorted over all tasks, one range to a file.  A row's
    place in its file and small sums over the files then give its position,
    so a group with most of the rows needs no task of its own.  Rows equal in
    all of ``order`` may land in different files.
    """
    folder = run_folder(rows.sparkSession, name)
    keys = [*group, *order, "_row"]
    spread = rows.withColumn("_row", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys)
    spread.drop("_row").write.option("compression", "zstd").parquet(folder)
    file = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("int")
    placed = rows.sparkSession.read.schema(rows.schema).parquet(folder).select("*", file.alias("_file"), F.col("_metadata.row_index").alias("_place"))
    parts = placed.groupBy(*group, "_file").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_count"))
    before = Window.partitionBy(*group).orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    shifts = parts.select(
        *[F.col(c).alias(f"_{c}") for c in group], F.col("_file").alias("_part"),
        (F.coalesce(F.sum("_count").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
    )
    same = F.col("_file") == F.col("_part")
    for c in group:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return placed.join(beside(stored(shifts, f"{name}-shifts")), same).select(*rows.columns, (F.col("_place") + F.col("_shift")).alias("position"))
