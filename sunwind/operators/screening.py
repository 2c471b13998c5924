"""Quality control of observations: each row gets a status, and none is lost."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sunwind.operators.normalize import SURVIVOR_ORDER
from sunwind.schemas import OBSERVATION_COLUMNS

#: Lowest and highest value that each measurement can take.
POSSIBLE = {
    "temp": (-273.15, None),
    "humidity": (0, 100),
    "clouds": (0, 100),
    "wind_speed": (0.0, None),
    "lat": (-90.0, 90.0),
    "lon": (-180.0, 180.0),
}
INCOMPLETE, IMPOSSIBLE, KEPT, REPEATED = "incomplete", "impossible", "kept", "repeated"
# Copies of one row that a task writes in one go.
_RUN = 4096


def is_impossible(limits: dict[str, tuple[float | None, float | None]] = POSSIBLE) -> Column:
    """True when a measurement lies outside its limits, or is NaN or infinite; a null one is possible."""
    faults = []
    for name, (low, high) in limits.items():
        value = F.col(name)
        fault = F.isnan(value.cast("double")) | (F.abs(value.cast("double")) == float("inf"))
        fault = fault if low is None else fault | (value < F.lit(low))
        faults.append(F.coalesce(fault if high is None else fault | (value > F.lit(high)), F.lit(False)))
    return reduce(Column.__or__, faults)


def screen(observations: DataFrame, limits: dict[str, tuple[float | None, float | None]] = POSSIBLE) -> DataFrame:
    """Every observation with its ``status``, the first that applies.

    ``incomplete`` lacks site or time, ``impossible`` holds a value outside
    ``limits``, ``kept`` is the first reading of its site and second (by
    ``SURVIVOR_ORDER``, nulls last), and ``repeated`` are all others.

    Equal rows are counted before they are ranked and written out again
    afterwards, so a reading that was delivered millions of times is one row
    in the ranking.
    """
    counted = observations.groupBy(*OBSERVATION_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    fault = F.when(F.col("site").isNull() | F.col("dt").isNull(), INCOMPLETE).when(is_impossible(limits), IMPOSSIBLE)
    faulty = counted.withColumn("_fault", fault)
    # Rows with a fault don't compete; their order columns spread them over the tasks.
    alone = F.when(F.col("_fault").isNotNull(), F.xxhash64(*SURVIVOR_ORDER))
    order = Window.partitionBy("site", "dt", "_alone").orderBy(*[F.col(c).asc_nulls_last() for c in SURVIVOR_ORDER])
    first = F.col("_fault").isNull() & (F.row_number().over(order) == 1)
    ranked = faulty.withColumn("_alone", alone).withColumn("_first", first)
    # One copy of the first row is kept.  Copies are dealt in runs, so that none of many comes from one array.
    runs = ranked.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_copies") - 1, F.lit(_RUN).cast("long"))).alias("_run"))
    last = F.least(F.col("_run") + _RUN, F.col("_copies")) - 1
    rows = runs.select("*", F.explode(F.sequence(F.col("_run"), last)).alias("_copy"))
    status = F.coalesce("_fault", F.when(F.col("_first") & (F.col("_copy") == 0), KEPT).otherwise(REPEATED))
    return rows.select(*OBSERVATION_COLUMNS, status.alias("status"))
