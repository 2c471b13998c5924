"""Names of files copied into history."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# UTC stamp put in front of an archived file's base name.
STAMP_FORMAT = "%Y%m%dT%H%M%SZ"


def stamp_text(stamp: datetime) -> str:
    """The run stamp as ``yyyyMMddTHHmmssZ`` in UTC; a naive stamp is taken as UTC."""
    if stamp.tzinfo is None:
        stamp = stamp.replace(tzinfo=timezone.utc)
    return stamp.astimezone(timezone.utc).strftime(STAMP_FORMAT)


def base_name(path: Column) -> Column:
    """Text after the last ``/`` of a path, unchanged."""
    return F.substring_index(path, "/", -1)


def archive_name(path: Column, stamp: datetime) -> Column:
    """History name of a landed file: the UTC stamp, an underscore, then its base name."""
    return F.concat(F.lit(stamp_text(stamp) + "_"), base_name(path))
