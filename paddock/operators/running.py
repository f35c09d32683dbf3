"""Running totals inside groups, with large groups split into blocks of their ordering key.

``sum().over(Window.partitionBy(g).orderBy(k))`` puts a whole group in one task.  Here rows are
cut into blocks of ``block`` consecutive key values; each (group, block) sums its own rows in
order, and the totals of the group's earlier blocks (one row per block) are added on.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, by: list[str], order: list[str], value: str, out: str,
                  block: int = 64) -> DataFrame:
    """``out`` = the sum of ``value`` over the rows of the same ``by`` group up to and
    including this one, in ``order``; ``order[0]`` must be an integer key (a NULL key sorts
    last).  Rows must be unique in (``by``, ``order``)."""
    key = F.col(order[0])
    blk = F.when(key.isNull(), F.lit(None)).otherwise(F.floor(key / F.lit(block))).cast("bigint")
    tagged = df.withColumn("_blk", blk)
    ordering = [F.col(c).asc_nulls_last() for c in order]
    inside = Window.partitionBy(*by, "_blk").orderBy(*ordering) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = tagged.withColumn("_in", F.sum(value).over(inside))
    # One row per (group, block): the sum of the group's earlier blocks.
    sums = tagged.groupBy(*by, "_blk").agg(F.sum(value).alias("_s"))
    earlier = Window.partitionBy(*by).orderBy(F.col("_blk").asc_nulls_last()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*[F.col(c).alias(f"_o_{c}") for c in by],
                          F.col("_blk").alias("_o_blk"), F.sum("_s").over(earlier).alias("_off"))
    cond = reduce(lambda a, b: a & b,
                  [local[c].eqNullSafe(offsets[f"_o_{c}"]) for c in by]
                  + [local["_blk"].eqNullSafe(offsets["_o_blk"])])
    joined = local.join(offsets, cond).drop("_o_blk", *[f"_o_{c}" for c in by])
    # As a SQL running sum: NULL values are skipped, and the total is NULL until a value shows.
    total = F.when(F.col("_off").isNull() & F.col("_in").isNull(), F.lit(None)) \
        .otherwise(F.coalesce(F.col("_off"), F.lit(0)) + F.coalesce(F.col("_in"), F.lit(0)))
    return joined.withColumn(out, total).drop("_blk", "_in", "_off")


def earlier_least(df: DataFrame, by: str, block: str, order: list, value: str, out: str) -> DataFrame:
    """``out`` = the least ``value`` of the rows before this one in the same ``by`` group, which is
    sorted by ``block`` and then by ``order``; null if there are none.

    Each (group, block) is looked at on its own, and the least values of the group's earlier blocks
    (one row per block) are compared at the end.
    """
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    inside = before.partitionBy(by, block).orderBy(*order)
    blocks = df.groupBy(by, block).agg(F.min(value).alias("_least"))
    earlier = blocks.select(by, block, F.min("_least").over(before.partitionBy(by).orderBy(block))
                            .alias("_earlier"))
    return (df.withColumn("_inside", F.min(value).over(inside)).join(earlier, [by, block])
            .withColumn(out, F.least("_inside", "_earlier")).drop("_inside", "_earlier"))
