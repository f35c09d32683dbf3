"""Small helpers shared by the corpus operators: stored steps, numbering and salted look-ups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.session import workspace

#: How many ways a key of a look-up is spread, so that a key holding a third of all rows
#: is many tasks.
SALTS = 32
#: A look-up table of so many bytes at most, written as JSON, is sent to every executor.
SENT_BYTES = 1 << 24


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and continue from the files.

    Cuts the lineage, survives lost executors, and tells Spark the real size of the step, so
    that a later join is broadcast only when the table is known to be small.
    """
    path = workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def salted_lookup(left: DataFrame, right: DataFrame, on: str, spread: str) -> DataFrame:
    """Left join of ``right`` (one row per key) to ``left``, where a key may hold much of ``left``.

    A small ``right``, whose size is measured first, is sent to where the rows of ``left`` are. The
    rows of a larger one are repeated once per salt and those of ``left`` salted by the column
    ``spread``, so a hot key is many tasks. ``right`` is read twice: store it first if it is dear.
    """
    sent = right.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    if sent <= SENT_BYTES:
        return left.join(F.broadcast(right), on, "left")
    salt = "_salt"
    left = left.withColumn(salt, F.pmod(F.xxhash64(spread), F.lit(SALTS)).cast("int"))
    right = right.withColumn(salt, F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return left.join(right.hint("merge"), [on, salt], "left").drop(salt)


def numbered(df: DataFrame, key: str, order: list[Column], name: str) -> DataFrame:
    """``df`` with a column ``name``: 0, 1, 2, ... within each ``key``, without gaps.

    Rows are numbered within blocks (the partitions that ``df`` arrives in) and the blocks are
    put one after another, so a key of any size is many tasks.
    """
    blocks = stored(df.withColumn("_block", F.spark_partition_id()), "blocks")
    within = Window.partitionBy(key, "_block").orderBy(*order)
    before = Window.partitionBy("_key").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (blocks.groupBy(F.col(key).alias("_key"), F.col("_block").alias("_of")).count()
               .select("_key", "_of", F.coalesce(F.sum("count").over(before), F.lit(0))
                       .alias("_before")))
    ranked = blocks.withColumn("_within", F.row_number().over(within) - 1)
    same = F.col(key).eqNullSafe(F.col("_key")) & (F.col("_block") == F.col("_of"))
    return (ranked.join(offsets, same)
            .withColumn(name, (F.col("_before") + F.col("_within")).cast("long"))
            .drop("_block", "_within", "_key", "_of", "_before"))


def weighed_lookup(left: DataFrame, right: DataFrame, on: str, weight: str) -> DataFrame:
    """Left join of ``right``, one row per key, whose ``weight`` counts the rows of ``left`` with it.

    Keys that hold a thousandth of all rows or more, of which there are a thousand at most, are
    broadcast, so that a hot key stays where its rows are; all others are joined by shuffle. Both
    tables are read twice: store them first if they are dear.
    """
    heavy = F.col(weight) * 1000 >= F.lit(right.agg(F.sum(weight)).first()[0] or 0)
    hot = right.where(heavy)
    rest = left.join(F.broadcast(hot.select(on)), on, "left_anti").join(right.where(~heavy), on, "left")
    return left.join(F.broadcast(hot), on).unionByName(rest)
