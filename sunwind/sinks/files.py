"""Table writers.  Every writer replaces its target unless it says it appends."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sunwind.sources.files import DATE_FORMAT, TIMESTAMP_FORMAT, qualified


def refuse_self_overwrite(df: DataFrame, path: str) -> None:
    """Raise before writing when ``df`` reads from ``path``, from below it or from a folder above it.

    Overwriting a table that the same plan is reading deletes its files
    before they are read.  The check compares the plan's own input folders,
    which are as many as the read calls named, not its files.
    """
    spark = df.sparkSession
    target = qualified(spark, path)
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        if leaf.getClass().getSimpleName() != "LogicalRelation":
            continue
        relation = leaf.relation()
        if relation.getClass().getSimpleName() != "HadoopFsRelation":
            continue
        roots = relation.location().rootPaths()
        for j in range(roots.size()):
            source = qualified(spark, roots.apply(j).toString())
            if f"{source}/".startswith(f"{target}/") or f"{target}/".startswith(f"{source}/"):
                raise ValueError(f"refusing to overwrite {path}: the rows being written are read from {source}")


def sink_parquet(df: DataFrame, path: str) -> None:
    """Replace the Parquet table at ``path`` (Snappy)."""
    refuse_self_overwrite(df, path)
    df.write.mode("overwrite").option("compression", "snappy").parquet(path)


def sink_partitioned(df: DataFrame, path: str, by: tuple[str, ...] = ("site",)) -> None:
    """Replace the whole table at ``path`` with one folder per value of ``by``.

    The overwrite is static: folders of values absent from the new rows are
    removed as well.  Rows are rebalanced on the partition columns first:
    adaptive execution gives each task few folders, splits a site that holds
    a large share of the rows over several tasks and merges small ones, so
    files stay large without one task writing a hot site alone.
    """
    refuse_self_overwrite(df, path)
    (
        df.hint("rebalance", *by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*by)
        .parquet(path)
    )


def replace_partitions(df: DataFrame, path: str, by: tuple[str, ...] = ("site",)) -> None:
    """Replace the folders of the values that ``df`` holds and leave all others as they are."""
    (
        df.hint("rebalance", *by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .parquet(path)
    )


def sink_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Replace the CSV export at ``path``: a header row, UTF-8, null as an empty field.

    All tasks write part files.  With ``single_file`` all rows go to one file, written by one task after
    the upstream stages ran in parallel (a shuffle into one partition, not a
    ``coalesce`` that would pull the whole computation into that task).
    """
    refuse_self_overwrite(df, path)
    out = df.repartition(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("dateFormat", DATE_FORMAT)
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
