"""Epoch seconds to wall-clock calendar columns in an explicit zone.

The session time zone never enters: the epoch is added to a zone-less
timestamp (the UTC wall clock) and, for any other zone, shifted with
``convert_timezone``, which follows that zone's daylight-saving rules and
accepts a zone per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunwind.config import DEFAULT_ZONE

# Epoch seconds that stay within the timestamp range (years 1 to 9999).
_MIN_EPOCH = -62135596800
_MAX_EPOCH = 253402300799
_UTC_NAMES = {"UTC", "Etc/UTC", "Z", "GMT", "Etc/GMT", "UCT", "Etc/UCT"}


def _zone_column(zone: str | Column) -> Column | None:
    if isinstance(zone, str):
        return None if zone in _UTC_NAMES else F.lit(zone)
    return zone


def wall_clock(dt: Column, zone: str | Column = DEFAULT_ZONE) -> Column:
    """TIMESTAMP_NTZ wall-clock time in ``zone`` at ``dt`` epoch seconds."""
    utc = F.when(
        dt.between(_MIN_EPOCH, _MAX_EPOCH),
        F.timestamp_add("SECOND", dt, F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")),
    )
    zone_col = _zone_column(zone)
    if zone_col is None:
        return utc
    return F.convert_timezone(F.lit("UTC"), zone_col, utc)


def calendar_of(observed_at: Column) -> dict[str, Column]:
    """Date, hour and month of a wall-clock time; all null when it is null."""
    return {
        "day": F.to_date(observed_at),
        "hour": F.hour(observed_at),
        "month": F.month(observed_at),
    }


def with_calendar(df: DataFrame, zone: str | Column = DEFAULT_ZONE, dt: str = "dt") -> DataFrame:
    """Add or replace ``observed_at``, ``day``, ``hour`` and ``month``."""
    observed_at = wall_clock(F.col(dt), zone)
    return df.withColumn("observed_at", observed_at).withColumns(
        calendar_of(F.col("observed_at"))
    )
