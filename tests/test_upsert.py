"""Keyed upserts and merges on small invented rows: the per-batch jobs, their replay over many
batches in one pass, and re-running a batch."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paddock.operators.tables import StoredTable
from paddock.operators.upsert import merge_columns, replay_column_merge, replay_upserts, upsert_rows
from tests.support import normalized

SCHEMA = StructType.fromJson({"type": "struct", "fields": [
    {"name": n, "type": t, "nullable": True, "metadata": {}}
    for n, t in (("race_id", "long"), ("driver_id", "long"), ("lap", "integer"), ("ms", "integer"),
                 ("file_date", "string"))]})
KEYS = ("race_id", "driver_id", "lap")

# Rows below are made up for the test.
BATCHES = [
    # first batch: a repeated key with two values, a NULL driver, ordinary rows
    (1, 1, 1, 100, "b1"), (1, 1, 2, 101, "b1"), (1, None, 1, 90, "b1"),
    (250, 2, 1, 120, "b1"), (1, 3, 1, 80, "b1"), (1, 3, 1, 81, "b1"),
    # second batch: a correction, a new key, the NULL driver row again
    (1, 1, 2, 99, "b2"), (2, 1, 1, 130, "b2"), (1, None, 1, 90, "b2"),
    # third batch: an update to NULL
    (250, 2, 1, None, "b3"),
]


def _table(spark, root, name="laps"):
    return StoredTable(spark, name, f"{root}/{name}", SCHEMA, "race_bucket", bucket_width=100)


def _rows(df):
    return normalized(r.asDict() for r in df.select(*SCHEMA.fieldNames()).collect())


def test_batch_by_batch_equals_replay(spark, scratch_dir):
    df = spark.createDataFrame(BATCHES, SCHEMA)
    table = _table(spark, scratch_dir)
    for b in ("b1", "b2", "b3"):
        upsert_rows(table, df.where(F.col("file_date") == b), KEYS)
    stored = table.read()
    replayed = replay_upserts(df, KEYS)
    assert _rows(stored) == _rows(replayed)
    got = _rows(stored)
    # the correction won, the update to NULL stuck, NULL-driver rows were never matched
    assert got[(1, 1, 2, 99, "b2")] == 1 and (1, 1, 2, 101, "b1") not in got
    assert got[(250, 2, 1, None, "b3")] == 1
    assert got[(1, None, 1, 90, "b1")] == 1 and got[(1, None, 1, 90, "b2")] == 1
    assert got[(1, 3, 1, 80, "b1")] == 1 and got[(1, 3, 1, 81, "b1")] == 1


def test_all_batches_in_one_upsert_equals_one_by_one(spark, scratch_dir):
    df = spark.createDataFrame(BATCHES, SCHEMA)
    one = _table(spark, scratch_dir, "one")
    upsert_rows(one, df.where(F.col("file_date") == "b1"), KEYS)
    upsert_rows(one, df.where(F.col("file_date") > "b1"), KEYS)
    assert _rows(one.read()) == _rows(replay_upserts(df, KEYS))


def test_redo_of_a_batch_changes_nothing(spark, scratch_dir):
    df = spark.createDataFrame(BATCHES, SCHEMA)
    table = _table(spark, scratch_dir)
    for b in ("b1", "b2"):
        upsert_rows(table, df.where(F.col("file_date") == b), KEYS)
    before = _rows(table.read())
    upsert_rows(table, df.where(F.col("file_date") == "b2"), KEYS, redo_batch="b2")
    assert _rows(table.read()) == before


def test_untouched_partitions_are_not_rewritten(spark, scratch_dir):
    df = spark.createDataFrame(BATCHES, SCHEMA)
    table = _table(spark, scratch_dir)
    upsert_rows(table, df.where(F.col("file_date") == "b1"), KEYS)
    import os

    far = os.path.join(table.path, "race_bucket=2")
    stamp = {f: os.path.getmtime(os.path.join(far, f)) for f in os.listdir(far)}
    upsert_rows(table, df.where(F.col("file_date") == "b2"), KEYS)
    assert {f: os.path.getmtime(os.path.join(far, f)) for f in os.listdir(far)} == stamp


def _files(root):
    return {str(f): f.stat().st_mtime_ns for f in Path(root).rglob("*.parquet")}


def test_gathered_upserts_leave_the_stored_files_and_read_the_same(spark, scratch_dir):
    df = spark.createDataFrame(BATCHES, SCHEMA)
    table = replace(_table(spark, scratch_dir), keys=KEYS, gather=True)
    upsert_rows(table, df.where(F.col("file_date") == "b1"), KEYS)
    stored = _files(table.path)
    for b in ("b2", "b3"):
        upsert_rows(table, df.where(F.col("file_date") == b), KEYS)
        assert _files(table.path) == stored
    expected = _rows(replay_upserts(df, KEYS))
    assert _rows(table.read()) == expected
    table.take_in()
    assert _files(table.path) != stored and _rows(table.read()) == expected
    upsert_rows(table, df.where(F.col("file_date") == "b3"), KEYS, redo_batch="b3")
    assert _rows(table.read()) == expected


def test_a_stop_while_gathered_upserts_are_taken_in_loses_nothing(spark, scratch_dir, monkeypatch):
    df = spark.createDataFrame(BATCHES, SCHEMA)
    table = replace(_table(spark, scratch_dir), keys=KEYS, gather=True)
    for b in ("b1", "b2", "b3"):
        upsert_rows(table, df.where(F.col("file_date") == b), KEYS)

    def stop(table):
        raise InterruptedError

    monkeypatch.setattr(StoredTable, "_forget_aside", stop)
    with pytest.raises(InterruptedError):
        table.take_in()
    monkeypatch.undo()
    table.finish_rewrites()
    assert table._loads() == [] and _rows(table.read()) == _rows(replay_upserts(df, KEYS))


def test_a_longer_calendar_makes_no_more_partitions(spark, scratch_dir):
    # Made-up laps of races with ids far apart.
    laps = spark.range(0, 50_000, 50).selectExpr(
        "id race_id", "1L driver_id", "1 lap", "90000 ms", "'b1' file_date")
    table = _table(spark, scratch_dir)
    upsert_rows(table, laps, KEYS)
    assert len(list(Path(table.path).glob("race_bucket=*"))) == 32
    assert table.read().count() == 1000


MERGE_DDL = ("race_year int, team_name string, driver_id bigint, driver_name string, race_id bigint, "
             "position int, points int, calculated_points int, created_date timestamp, "
             "updated_date timestamp")


def test_column_merge_keeps_names_and_stamps_updates(spark, scratch_dir):
    src = "race_year int, team_name string, driver_id bigint, driver_name string, race_id bigint, " \
          "position int, points int, calculated_points int, file_date string"
    # Made-up names and results for the test.
    rows = [
        (2024, "Team A", 1, "Ana Ruiz", 10, 1, 25, 10, "b1"),
        (2024, "Team A", 2, "Bo Li", 10, 2, 18, 9, "b1"),
        # later batch: driver 1 renamed and team renamed, position corrected
        (2024, "Team Z", 1, "Ana Ruiz-Lee", 10, 2, 18, 9, "b2"),
        (2024, "Team A", 3, "Cy Ng", 10, 3, 15, 8, "b2"),
    ]
    df = spark.createDataFrame(rows, src)
    table = StoredTable(spark, "calc", f"{scratch_dir}/calc", StructType.fromDDL(MERGE_DDL),
                        "race_bucket", 100)
    t1 = F.lit("2025-01-01 00:00:00").cast("timestamp")
    t2 = F.lit("2025-01-08 00:00:00").cast("timestamp")
    merge_columns(table, df.where(F.col("file_date") == "b1"), ("driver_id", "race_id"),
                  ("position", "points", "calculated_points"), t1)
    merge_columns(table, df.where(F.col("file_date") == "b2"), ("driver_id", "race_id"),
                  ("position", "points", "calculated_points"), t2)
    # a re-run of the second merge with the same load time changes nothing
    merge_columns(table, df.where(F.col("file_date") == "b2"), ("driver_id", "race_id"),
                  ("position", "points", "calculated_points"), t2)
    got = {r.driver_id: r for r in table.read().collect()}
    assert got[1].driver_name == "Ana Ruiz" and got[1].team_name == "Team A" and got[1].position == 2
    assert got[1].updated_date == dt.datetime(2025, 1, 8)
    assert got[2].updated_date is None and got[3].updated_date is None
    assert got[3].created_date == dt.datetime(2025, 1, 8)
    replayed = replay_column_merge(df, ("driver_id", "race_id"), ("position", "points", "calculated_points"),
                                   ("race_year", "team_name", "driver_name"), t2)
    rep = {r.driver_id: r for r in replayed.collect()}
    for k in (1, 2, 3):
        for c in ("race_year", "team_name", "driver_name", "position", "points", "calculated_points"):
            assert rep[k][c] == got[k][c]
        assert (rep[k].updated_date is None) == (got[k].updated_date is None)


def test_an_empty_snapshot_batch_empties_the_table(spark, sf_dir, scratch_dir):
    from paddock.plans.ingest import load_feed, load_snapshot
    from paddock.plans.layers import Layers
    from paddock.sources.feeds import TableFeeds

    feeds = TableFeeds(spark, sf_dir)
    layers = Layers(spark, scratch_dir)
    load_feed(layers, feeds, "races", feeds.dates()[0])
    assert layers.table("races").read().count() > 0
    load_snapshot(layers, feeds.batch("races", "1900-01-01"), "races")
    assert layers.table("races").read().count() == 0


def test_a_fact_batch_with_no_rows_leaves_the_table(spark, sf_dir, scratch_dir):
    from paddock.plans.ingest import load_facts, load_feed
    from paddock.plans.layers import Layers
    from paddock.sources.feeds import TableFeeds

    feeds = TableFeeds(spark, sf_dir)
    layers = Layers(spark, scratch_dir)
    load_feed(layers, feeds, "results", feeds.dates()[0])
    before = layers.table("results").read().count()
    load_facts(layers, feeds.batch("results", "1900-01-01"), "results")
    assert layers.table("results").read().count() == before
