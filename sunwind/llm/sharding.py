"""Shards that stay put: jump consistent hashing by a stable key.

A key's shard follows from the key and the number of shards alone, without a
table of ranges.  With one more shard, only the rows that belong into the new
one move, one part in as many as there are shards now.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunwind.llm.common import numbered


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each key.  A key jumps ahead over growing numbers of shards until it would leave them."""
    state = keys.astype(np.uint64)
    shard, ahead = np.zeros(len(state), np.int64), np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        shard[moving] = ahead[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        ahead[moving] = (shard[moving] + 1) * (2.0**31 / ((state[moving] >> np.uint64(33)) + np.uint64(1)).astype(float))
        moving = moving[ahead[moving] < shards]
    return shard.astype(np.int32)


def shard_of(key: Column, shards: int) -> Column:
    """The shard, from 0, that a key of any plain type belongs to; null is a key like any other."""
    if shards < 1:
        raise ValueError("there must be at least one shard")

    @F.pandas_udf("int")
    def place(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashes.to_numpy(), shards))

    return place(F.xxhash64(key))


def assign_shards(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """Add ``shard``, ``slot`` (the row's place in it, from 0 without gaps) and ``grown_shard``, its shard if there were one more.

    Slots follow the hash of the key, and rows of one key keep together.
    Repeated rows are all kept; an empty table stays empty.  Columns named
    like the new ones are replaced.
    """
    new = ("shard", "slot", "grown_shard", "_hash")
    kept = [c for c in rows.columns if c not in new]
    placed = rows.select(
        *kept, shard_of(F.col(key), shards).alias("shard"), shard_of(F.col(key), shards + 1).alias("grown_shard"), F.xxhash64(key).alias("_hash")
    )
    return numbered(placed, ["shard"], ["_hash", key], "shards").select(*kept, "shard", F.col("position").alias("slot"), "grown_shard")


def write_shards(rows: DataFrame, folder: str, key: str, shards: int) -> None:
    """Write the rows into a new folder, as one folder ``shard=<n>`` of Parquet files per shard; all tasks share in each."""
    placed = rows.withColumn("shard", shard_of(F.col(key), shards))
    placed.repartitionByRange("shard", F.xxhash64(key), F.monotonically_increasing_id()).write.partitionBy("shard").parquet(folder)
