"""How well each registered site reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sunwind.functions.calendar import wall_clock


def site_coverage(observations: DataFrame, registry: DataFrame) -> DataFrame:
    """Per registry site: readings, days covered, incomplete rows, first and last day.

    Readings are aggregated per site and day first (combined map-side), then
    per site, and joined to the registry last, so a site that never reports
    still appears with zero readings.  Readings of sites missing from the
    registry are not listed.
    """
    day = F.to_date(wall_clock(F.col("dt")))
    per_day = (
        observations.withColumn("_day", day)
        .groupBy("site", "_day")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.count(F.when(F.col("dt").isNull(), F.lit(1))).alias("_no_time"),
        )
    )
    per_site = per_day.groupBy("site").agg(
        F.sum("_n").alias("readings"),
        F.count("_day").alias("days"),
        F.sum("_no_time").alias("readings_without_time"),
        F.min("_day").alias("first_day"),
        F.max("_day").alias("last_day"),
    )
    joined = registry.select("site", "zone").join(per_site, on="site", how="left")
    return joined.select(
        "site",
        "zone",
        F.coalesce(F.col("readings"), F.lit(0)).cast("long").alias("readings"),
        F.coalesce(F.col("days"), F.lit(0)).cast("long").alias("days"),
        F.coalesce(F.col("readings_without_time"), F.lit(0)).cast("long").alias("readings_without_time"),
        "first_day",
        "last_day",
    )


def reporting_gaps(observations: DataFrame, longest: int = 86_400) -> DataFrame:
    """Periods of more than ``longest`` seconds without a reading of a site, those that still last included.

    Time is cut into spans of that length.  No such gap fits into one span, so
    the first and last reading of each span tell all gaps, and a site with
    most of the readings is as small a job as any other.  A site's gap still
    lasts when the newest reading of all sites is that much newer than its own.
    """
    timed = observations.where(F.col("dt").isNotNull())
    spans = timed.groupBy("site", F.floor(F.col("dt") / longest).alias("_span")).agg(
        F.min("dt").alias("_first"), F.max("dt").alias("_last")
    )
    newest = timed.agg(F.max("dt")).scalar()
    following = F.lead("_first").over(Window.partitionBy("site").orderBy("_span"))
    gaps = spans.withColumns({"_next": following, "_newest": newest})
    seconds = F.coalesce("_next", "_newest") - F.col("_last")
    return gaps.where(seconds > longest).select(
        "site", wall_clock(F.col("_last")).alias("gap_start"), wall_clock(F.col("_next")).alias("gap_end"),
        seconds.alias("gap_seconds"),
    )
