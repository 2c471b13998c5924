"""Each reading beside the nearest one in time of another source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

COMPARED = ["temp", "humidity", "wind_speed", "clouds"]


def nearest_reading(times: DataFrame, readings: DataFrame, span: int = 86_400) -> DataFrame:
    """The reading (``near``) of the same site closest to each distinct ``site`` and ``dt`` of ``times``.

    Of two equally near the earlier one is taken; ``near`` is null where the
    site has no reading.  ``readings`` holds one row per site and second.

    Time is cut into spans, so a busy site is spread over many tasks.  The
    nearest reading may lie in another span: a small table carries the last
    reading before each span and the first after it.
    """
    row = F.struct("dt", *COMPARED)
    held = readings.where("site IS NOT NULL AND dt IS NOT NULL").select("site", "dt", row.alias("_row"))
    asked = times.where("site IS NOT NULL AND dt IS NOT NULL").select("site", "dt").distinct()
    both = held.withColumn("_asks", F.lit(False)).unionByName(asked.withColumn("_asks", F.lit(True)), allowMissingColumns=True)
    both = both.withColumn("_span", F.floor(F.col("dt") / span))
    ends = both.groupBy("site", "_span").agg(
        F.min_by("_row", F.when(~F.col("_asks"), F.col("dt"))).alias("_first"),
        F.max_by("_row", F.when(~F.col("_asks"), F.col("dt"))).alias("_last"),
    )
    earlier = Window.partitionBy("site").orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("site").orderBy(F.desc("_span")).rowsBetween(Window.unboundedPreceding, -1)
    around = ends.select(
        "site", "_span", F.last("_last", True).over(earlier).alias("_before"), F.last("_first", True).over(later).alias("_after")
    )
    up_to_here = Window.partitionBy("site", "_span").orderBy("dt").rangeBetween(Window.unboundedPreceding, 0)
    from_here = Window.partitionBy("site", "_span").orderBy(F.desc("dt")).rangeBetween(Window.unboundedPreceding, 0)
    placed = both.join(around, ["site", "_span"]).withColumns({
        "_before": F.coalesce(F.last("_row", True).over(up_to_here), "_before"),
        "_after": F.coalesce(F.last("_row", True).over(from_here), "_after"),
    })
    closer = F.col("_after.dt") - F.col("dt") < F.col("dt") - F.col("_before.dt")
    near = F.when(F.col("_before").isNull() | closer, F.col("_after")).otherwise(F.col("_before"))
    return placed.where("_asks").select("site", "dt", near.alias("near"))


def compare_readings(rows: DataFrame, readings: DataFrame, key: str = "msg_id") -> DataFrame:
    """Every row with a site and a time beside its site's nearest reading: how far apart, and by how much they differ."""
    timed = rows.where("site IS NOT NULL AND dt IS NOT NULL")
    joined = timed.join(nearest_reading(timed, readings), ["site", "dt"], "left")
    return joined.select(
        key, "site", "dt", F.col("near.dt").alias("batch_dt"), F.abs(F.col("dt") - F.col("near.dt")).alias("gap_seconds"),
        *[(F.col(c) - F.col(f"near.{c}")).alias(f"{c}_diff") for c in COMPARED],
    )
