"""Block-split running totals equal a plain window running total."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from paddock.operators.running import running_total


def test_running_total_equals_window(spark):
    rnd = random.Random(3)
    # made-up rows: one hot group with many keys, a NULL group, a NULL key
    rows = [(g, k, float(rnd.randint(0, 25))) for g in ("hot", "a", None) for k in range(300)
            if g == "hot" or k < 40]
    rows.append(("a", None, 4.0))
    df = spark.createDataFrame(rows, "g string, k int, v double")
    got = running_total(df, ["g"], ["k"], "v", "cum", block=16)
    w = Window.partitionBy("g").orderBy(F.col("k").asc_nulls_last()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.withColumn("cum", F.sum("v").over(w))
    def key(r):
        return (r.g or "", -1 if r.k is None else r.k)

    assert sorted(got.collect(), key=key) == sorted(want.collect(), key=key)
