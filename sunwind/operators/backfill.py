"""Corrections: readings that were sent again replace the stored ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunwind.operators.messages import decode_messages
from sunwind.schemas import OBSERVATION_COLUMNS


def newest_readings(messages: DataFrame) -> DataFrame:
    """The reading published last for each site and second; of several at once, that with the highest ``msg_id``."""
    sent = decode_messages(messages, keep=("published_at", "msg_id")).where("site IS NOT NULL AND dt IS NOT NULL")
    last = F.max_by(F.struct(*OBSERVATION_COLUMNS), F.struct("published_at", "msg_id")).alias("_row")
    return sent.groupBy("site", "dt").agg(last).select("_row.*")


def replace_readings(observations: DataFrame, resent: DataFrame) -> DataFrame:
    """Observations with each resent reading in place of all that share its site and second; new ones are added."""
    rest = observations.select(*OBSERVATION_COLUMNS).join(resent.select("site", "dt"), ["site", "dt"], "left_anti")
    return rest.select(*OBSERVATION_COLUMNS).union(resent.select(*OBSERVATION_COLUMNS))
