"""Ranking with ties: within groups, across a whole table, and top-k cuts.

``rank`` semantics throughout: 1 plus the number of rows with a strictly higher score, so ties
share a rank and the next rank skips.  A NULL score ranks after every number.

A rank is usually written ``rank().over(Window.partitionBy(g).orderBy(...))``, which puts every
row of a group in one task; with no group at all, every row of the table.  :func:`rank_split`
instead ranks the distinct scores with their numbers of rows, in blocks of neighbouring scores,
and joins the rank back.  A hot group is many tasks, and so are its ties.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.session import materialize

def rank_within(df: DataFrame, by: list[str], score: str, out: str = "rank") -> DataFrame:
    """Rank rows inside each ``by`` group, highest ``score`` first (one shuffle on ``by``).

    For inputs whose groups are bounded, such as the seasons one batch touches."""
    w = Window.partitionBy(*by).orderBy(F.col(score).desc_nulls_last())
    return df.withColumn(out, F.rank().over(w).cast("int"))


def rank_split(df: DataFrame, score: str, out: str = "rank", by: list[str] | None = None) -> DataFrame:
    """Rank rows by ``score`` descending inside each ``by`` group (the whole table when
    ``by`` is empty) without putting a group, a tie, or the table into one task.

    The distinct scores of every group are sorted into ranges.  A score's rank is one more than
    the rows of its group in higher ranges and at higher scores of its own range.
    """
    by = list(by or [])
    df = materialize(df)
    keys = [*by, score]
    high_first = F.col(score).desc_nulls_last()
    scores = materialize(
        df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
        .repartitionByRange(*by, high_first).withColumn("_range", F.spark_partition_id()))
    before = lambda *order: Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    # One row per group and range.
    ranges = scores.groupBy(*by, "_range").agg(F.sum("_rows").alias("_size"))
    higher = before("_range").partitionBy(*by) if by else before("_range")
    ranges = ranges.select(*[F.col(c).alias(f"_r_{c}") for c in by], F.col("_range").alias("_r"),
                           F.coalesce(F.sum("_size").over(higher), F.lit(0)).alias("_higher"))
    inside = F.sum("_rows").over(before(high_first).partitionBy(*by, "_range"))
    same_range = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_r_{c}")) for c in by],
                        F.col("_range") == F.col("_r"))
    ranks = (scores.withColumn("_inside", F.coalesce(inside, F.lit(0))).join(ranges, same_range)
             .select(*[F.col(c).alias(f"_s_{c}") for c in keys],
                     (F.col("_higher") + F.col("_inside") + 1).cast("int").alias("_rank")))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_s_{c}")) for c in keys])
    return df.join(ranks, same).select(*df.columns, F.col("_rank").alias(out))


def rank_global(df: DataFrame, score: str, out: str = "rank") -> DataFrame:
    """Rank every row of ``df`` by ``score`` descending, without a single-task window."""
    return rank_split(df, score, out)


def top_k_threshold(df: DataFrame, score: str, k: int) -> Column:
    """The k-th highest ``score`` as a scalar subquery column.

    ``rank <= k`` holds exactly for rows whose score is at least this value, ties included, so
    a top-k cut needs a distributed top-k (bounded by ``k``) and no full ranking.
    """
    kth = df.where(F.col(score).isNotNull()).orderBy(F.col(score).desc()).limit(k) \
        .agg(F.min(score).alias("_kth"))
    return kth.scalar()


def top_k_with_ties(df: DataFrame, score: str, k: int) -> DataFrame:
    """Rows whose rank by ``score`` (descending) is at most ``k``; ties can give more rows.

    Rows with a NULL score are never members."""
    return df.where(F.col(score) >= top_k_threshold(df, score, k))
