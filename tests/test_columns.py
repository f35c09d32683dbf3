"""Column expressions on small invented rows, including the odd cases the feeds send."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from paddock.functions.columns import (
    join_name,
    null_if_token,
    number_or_null,
    position_score,
    race_start,
    truncate_to_int,
)


def test_race_start_accepts_only_exact_times(spark):
    # made-up race days and start times, including the malformed ones feeds send
    rows = [
        ("2025-03-02", "15:00:00", dt.datetime(2025, 3, 2, 15, 0, 0)),
        ("2025-03-02", "23:59:59", dt.datetime(2025, 3, 2, 23, 59, 59)),
        ("2025-03-02", "24:30:00", None),
        ("2025-03-02", "13:5", None),
        ("2025-03-02", "14h00", None),
        ("2025-03-02", "T15:00:00", None),
        ("2025-03-02", "", None),
        ("2025-03-02", "\\N", None),
        ("2025-03-02", None, None),
    ]
    df = spark.createDataFrame(rows, "d string, t string, want timestamp") \
        .withColumn("d", F.col("d").cast("date"))
    got = df.select(race_start("d", "t").alias("got"), "want").collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_race_start_ignores_session_zone(spark):
    df = spark.createDataFrame([("2025-03-02", "15:00:00")], "d string, t string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        epoch = df.select(F.unix_timestamp(race_start(F.col("d").cast("date"), "t"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert epoch == int(dt.datetime(2025, 3, 2, 15, tzinfo=dt.timezone.utc).timestamp())


def test_null_tokens_and_numbers(spark):
    df = spark.createDataFrame([("\\N",), ("",), ("12",), ("x1",), (" 7",), (None,)], "v string")
    got = df.select(null_if_token("v").alias("s"), number_or_null("v", "int").alias("n")).collect()
    assert [r.s for r in got] == [None, None, "12", "x1", " 7", None]
    assert [r.n for r in got] == [None, None, 12, None, 7, None]


def test_name_is_null_when_a_part_is_null(spark):
    # made-up names for the test
    df = spark.createDataFrame([("Ana", "Ruiz"), (None, "Ruiz"), ("Ana", " Ruiz")], "f string, s string")
    assert [r[0] for r in df.select(join_name("f", "s")).collect()] == ["Ana Ruiz", None, "Ana  Ruiz"]


def test_points_cut_toward_zero_and_scores(spark):
    df = spark.createDataFrame([(4.5, 1), (0.5, 10), (-1.5, 3), (None, None)], "p double, pos int")
    got = df.select(truncate_to_int("p").alias("p"), position_score("pos").alias("s")).collect()
    assert [r.p for r in got] == [4, 0, -1, None]
    assert [r.s for r in got] == [10, 1, 8, None]
