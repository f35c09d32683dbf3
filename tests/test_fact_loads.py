"""Loads of facts do no more work than the batch and the analysis need."""

from __future__ import annotations

from pyspark.sql.types import StringType, StructField, StructType
from paddock.operators.tables import StoredTable
from paddock.plans.ingest import load_facts, processed_as_of
from paddock.plans.layers import Layers
from paddock.sources.feeds import LAP_TIMES_SCHEMA, TableFeeds


def test_replayed_lap_times_are_sorted_once_and_never_hashed(spark, sf_dir):
    feeds = TableFeeds(spark, sf_dir)
    rows = processed_as_of(feeds, "lap_times", feeds.latest_date())
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1 and "HashAggregate" not in plan


def test_a_first_history_load_shuffles_its_facts_once(spark, scratch_dir, monkeypatch):
    # made-up laps: one sent twice, one corrected a week later
    laps = [(race, 1, 1, 1, "1:30.0", 90000, "2025-01-01") for race in (1, 1, 150, 3300)]
    laps.append((150, 1, 1, 1, "1:29.0", 89000, "2025-01-08"))
    schema = StructType(LAP_TIMES_SCHEMA.fields + [StructField("file_date", StringType(), True)])
    spark.createDataFrame(laps, schema).write.parquet(f"{scratch_dir}/laps")
    plans, prepare = [], StoredTable._prepare

    def noted(table, *args, **named):
        out = prepare(table, *args, **named)
        plans.append(out._jdf.queryExecution().executedPlan().toString())
        return out

    monkeypatch.setattr(StoredTable, "_prepare", noted)
    layers = Layers(spark, scratch_dir)
    load_facts(layers, spark.read.parquet(f"{scratch_dir}/laps"), "lap_times", many_batches=True)
    assert [plan.count("Exchange ") for plan in plans] == [1]
    got = layers.table("lap_times").read()
    assert sorted((r.race_id, r.milliseconds) for r in got.collect()) == [(1, 90000), (150, 89000), (3300, 90000)]
