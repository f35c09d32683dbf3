"""What is left of rows that were upserted in turn."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def any_null(keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])


def replay_upserts(batches: DataFrame, keys: Sequence[str], batch_col: str = "file_date") -> DataFrame:
    """Rows left after upserting each batch of ``batches`` in ``batch_col`` order.

    For a key with no NULL part, every row of the latest batch holding that key survives and
    older rows are gone; rows with a NULL key part never match, so all of them survive.  One
    window over the key: a single shuffle, with partial sorting per task.
    """
    latest = F.max(batch_col).over(Window.partitionBy(*keys))
    return (batches.withColumn("_latest", latest)
            .where(any_null(keys) | (F.col(batch_col) == F.col("_latest")))
            .drop("_latest"))
