"""Shards by jump consistent hashing: no ring table, and growth moves only what it must."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.frames import numbered


def jump(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard in ``[0, shards)`` of each 64-bit key.

    With one shard more, a key keeps its shard or moves to the new one.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    state = keys.astype(np.uint64)
    shard = np.full(len(state), -1, dtype=np.int64)
    ahead = np.zeros(len(state), dtype=np.int64)
    while len(going := np.flatnonzero(ahead < shards)):
        shard[going] = ahead[going]
        state[going] = state[going] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[going] >> np.uint64(33)).astype(np.float64) + 1
        ahead[going] = ((shard[going] + 1) * (float(1 << 31) / draw)).astype(np.int64)
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a key column. Equal keys share a shard; a null is a key like any other."""
    @F.pandas_udf("int")
    def place(keys: pd.Series) -> pd.Series:
        return pd.Series(jump(keys.to_numpy(), shards))

    return place(F.xxhash64(key))


def sharded(rows: DataFrame, key: str = "doc_id", shards: int = 40) -> DataFrame:
    """``rows`` with ``shard``, ``grown_shard`` (with one shard more) and ``slot``.

    ``slot`` counts the rows of a shard from 0 without gaps, so a shard can be read by position.
    """
    placed = (rows.withColumn("shard", shard_of(F.col(key), shards))
              .withColumn("grown_shard", shard_of(F.col(key), shards + 1)))
    return numbered(placed, "shard", [F.col(key)], "slot")


def write_shards(rows: DataFrame, path: str, key: str = "doc_id", shards: int = 40) -> None:
    """Write ``rows`` under ``path`` with one folder per shard; shards can be split over files."""
    (rows.withColumn("shard", shard_of(F.col(key), shards)).repartition("shard", key)
     .write.partitionBy("shard").parquet(path))
