"""Split ranks equal plain window ranks, with ties, NULL scores, NULL groups and a hot group."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from paddock.operators import rank as ranking


def _rows(n: int, seed: int):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        # made-up scores: one hot group holds most rows, few distinct values give many ties
        group = 0 if rnd.random() < 0.6 else rnd.choice([1, 2, 3, None])
        score = None if rnd.random() < 0.05 else float(rnd.randint(0, 40)) / 2
        out.append((i, group, score))
    return out


@pytest.mark.parametrize("grouped", [False, True])
def test_split_rank_equals_window_rank(spark, grouped):
    df = spark.createDataFrame(_rows(3000, 7), "id long, g int, score double")
    by = ["g"] if grouped else []
    got = ranking.rank_split(df, "score", "r", by=by)
    w = Window.partitionBy(*by).orderBy(F.col("score").desc_nulls_last()) if by else \
        Window.orderBy(F.col("score").desc_nulls_last())
    want = df.withColumn("r", F.rank().over(w).cast("int"))
    assert sorted(got.select("id", "r").collect()) == sorted(want.select("id", "r").collect())


def test_top_k_with_ties_keeps_the_whole_tie(spark):
    df = spark.createDataFrame([(1, 9.0), (2, 8.0), (3, 8.0), (4, 7.0), (5, None)], "id int, s double")
    assert sorted(r.id for r in ranking.top_k_with_ties(df, "s", 2).collect()) == [1, 2, 3]


def test_a_group_of_equal_scores_and_small_results(spark):
    rows = [(i, 1, 0.0 if i % 10 else float(i)) for i in range(1, 2001)]
    df = spark.createDataFrame(rows, "id long, g int, score double")
    got = {r.id: r.r for r in ranking.rank_split(df, "score", "r", by=["g"]).collect()}
    assert got[2000] == 1 and got[10] == 200 and got[1] == got[1999] == 201
    assert ranking.rank_split(df.limit(0), "score", "r").count() == 0
