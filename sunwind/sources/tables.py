"""Tables of a lake folder, one Parquet table per name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(lake_dir: str, name: str) -> str:
    return f"{lake_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, lake_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of the lake folder ``lake_dir``."""
    return spark.read.parquet(table_path(lake_dir, name))
