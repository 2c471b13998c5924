"""Regular hourly series from irregular readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sunwind.functions.calendar import wall_clock

MEASUREMENTS = ["temp", "humidity", "wind_speed", "clouds"]
# Hours of a silent period that a task writes in one go.
_RUN = 4096


def hourly_series(readings: DataFrame, longest_gap: int = 6) -> DataFrame:
    """One row per site and UTC hour from its first reading to its last, with hourly means.

    ``readings`` need a site and a time.  Where an hour has no value of a
    measurement, it lies on the straight line between the nearest hours that
    have one, if these are at most ``longest_gap`` hours apart, and is null
    otherwise.

    Readings are combined to hours before anything is ordered, so the windows
    hold one row per hour of a site, however many readings it sends.  All
    hours up to a site's next reading share their neighbours, which is why
    silent hours are only written out at the end.
    """
    means = [F.avg(c).alias(c) for c in MEASUREMENTS]
    hours = readings.groupBy("site", F.floor(F.col("dt") / 3600).alias("_hour")).agg(F.count(F.lit(1)).alias("readings"), *means)
    order = Window.partitionBy("site").orderBy("_hour")
    until = order.rowsBetween(Window.unboundedPreceding, 0)
    # Later hours are those before in reverse order: such a frame grows row by row, one that shrinks is read anew for each row.
    after = Window.partitionBy("site").orderBy(F.desc("_hour")).rowsBetween(Window.unboundedPreceding, -1)
    ends = {"_next": F.lead("_hour").over(order)}
    for c in MEASUREMENTS:
        point = F.when(F.col(c).isNotNull(), F.struct("_hour", F.col(c).alias("value")))
        ends[f"_{c}_before"] = F.last(point, ignorenulls=True).over(until)
        ends[f"_{c}_after"] = F.last(point, ignorenulls=True).over(after)
    last = F.coalesce(F.col("_next") - 1, F.col("_hour"))
    runs = hours.withColumns(ends).select("*", last.alias("_last"), F.explode(F.sequence("_hour", last, F.lit(_RUN).cast("long"))).alias("_run"))
    rows = runs.select("*", F.explode(F.sequence("_run", F.least(F.col("_run") + _RUN - 1, "_last"))).alias("_at"))
    return rows.select(
        "site",
        wall_clock(F.col("_at") * 3600, "UTC").alias("hour_start"),
        F.when(F.col("_at") == F.col("_hour"), F.col("readings")).otherwise(F.lit(0)).cast("long").alias("readings"),
        *[_on_line(F.col(f"_{c}_before"), F.col(f"_{c}_after"), F.col("_at"), longest_gap).alias(c) for c in MEASUREMENTS],
    )


def _on_line(before: Column, after: Column, at: Column, longest_gap: int) -> Column:
    apart = after["_hour"] - before["_hour"]
    between = before["value"] + (after["value"] - before["value"]) * (at - before["_hour"]) / apart
    return F.when(at == before["_hour"], before["value"]).when(apart <= longest_gap, between)
