"""How many (site, dt) readings two sources share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_overlap(batch: DataFrame, stream: DataFrame) -> DataFrame:
    """Per site: distinct (site, dt) keys of ``batch``, of ``stream``, and of both.

    Both sides are tagged and stacked, then aggregated twice (per key, then
    per site); there is no join, and each aggregation combines map-side.
    """

    def keys(df: DataFrame, b: int, s: int) -> DataFrame:
        return (
            df.where(F.col("site").isNotNull() & F.col("dt").isNotNull())
            .select("site", "dt", F.lit(b).alias("in_batch"), F.lit(s).alias("in_stream"))
        )

    per_key = (
        keys(batch, 1, 0)
        .unionByName(keys(stream, 0, 1))
        .groupBy("site", "dt")
        .agg(F.max("in_batch").alias("b"), F.max("in_stream").alias("s"))
    )
    return per_key.groupBy("site").agg(
        F.sum("b").cast("long").alias("batch_keys"),
        F.sum("s").cast("long").alias("stream_keys"),
        F.sum(F.col("b") * F.col("s")).cast("long").alias("shared_keys"),
    )
