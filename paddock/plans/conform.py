"""Turn one raw feed into its processed shape: snake-case names, types, null markers, lineage.

Each ``conform_<feed>`` is a pure DataFrame transform from the raw columns (plus ``file_date``)
to the processed columns (plus ``file_date``).  Lineage (``data_source``, ``ingestion_date``) is
added by :func:`with_lineage`, so the same transforms serve batch loads, history rebuilds and
streams.  Repeated rows are removed per batch: ``file_date`` is kept in every key, so a
transform over many batches at once treats each batch on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.columns import join_name, null_if_token, number_or_null, race_start
from paddock.operators.tables import RACE_BUCKET

LINEAGE_COLUMNS = ("data_source", "file_date", "ingestion_date")


def with_lineage(df: DataFrame, data_source: str, load_time: Column | None = None) -> DataFrame:
    """Append ``data_source`` and ``ingestion_date``; ``file_date`` must already be present.

    ``load_time`` defaults to the query's current timestamp; a batch runner passes one fixed
    literal so every table of a batch carries the same load time.
    """
    when = load_time if load_time is not None else F.current_timestamp()
    cols = [c for c in df.columns if c not in LINEAGE_COLUMNS]
    return df.select(
        *cols,
        F.lit(data_source).cast("string").alias("data_source"),
        F.col("file_date").cast("string").alias("file_date"),
        when.cast("timestamp").alias("ingestion_date"),
    )


def _by_race(facts: DataFrame) -> DataFrame:
    """Facts dealt out by race.  The keys that repeats, upserts and most analyses go by all hold the
    race, so that one shuffle serves them all.  Facts dealt out by stored partition stay so."""
    return facts if RACE_BUCKET in facts.columns else facts.repartition("raceId")


def _partition(facts: DataFrame) -> list[str]:
    """The stored partition, where facts were dealt out by it."""
    return [c for c in facts.columns if c == RACE_BUCKET]


def _distinct_rows(df: DataFrame) -> DataFrame:
    # Whole-row duplicates within a batch count once; file_date is part of the row.
    return df.dropDuplicates()


def _distinct_facts(raw: DataFrame, *keys: str) -> DataFrame:
    """Whole-row duplicates of facts count once per batch.

    Nearly all rows differ, so a hash table of them would hold them all. They are sorted instead, by
    their keys first, so that upserts replayed on those keys find them in order."""
    rest = [c for c in raw.columns if c not in keys]
    same = Window.partitionBy(*keys, *rest).orderBy(rest[-1])
    return _by_race(raw).withColumn("_n", F.row_number().over(same)).where("_n = 1").drop("_n")


def conform_circuits(raw: DataFrame) -> DataFrame:
    df = _distinct_rows(raw)
    return df.select(
        F.col("circuitId").alias("circuit_id"),
        null_if_token("circuitRef").alias("circuit_ref"),
        null_if_token("name").alias("name"),
        null_if_token("location").alias("location"),
        null_if_token("country").alias("country"),
        F.col("lat").alias("latitude"),
        F.col("lng").alias("longitude"),
        F.col("alt").alias("altitude"),
        "file_date",
    )


def conform_races(raw: DataFrame) -> DataFrame:
    df = _distinct_rows(raw)
    return df.select(
        F.col("raceId").alias("race_id"),
        F.col("year").alias("race_year"),
        "round",
        F.col("circuitId").alias("circuit_id"),
        "name",
        race_start("date", "time").alias("race_timestamp"),
        "file_date",
    )


def conform_constructors(raw: DataFrame) -> DataFrame:
    df = _distinct_rows(raw)
    return df.select(
        F.col("constructorId").alias("constructor_id"),
        null_if_token("constructorRef").alias("constructor_ref"),
        null_if_token("name").alias("name"),
        null_if_token("nationality").alias("nationality"),
        "file_date",
    )


def conform_drivers(raw: DataFrame) -> DataFrame:
    df = _distinct_rows(raw)
    return df.select(
        F.col("driverId").alias("driver_id"),
        F.col("driverRef").alias("driver_ref"),
        "number",
        "code",
        join_name(F.col("name.forename"), F.col("name.surname")).alias("name"),
        "dob",
        "nationality",
        "file_date",
    )


def first_result_per_race_driver(raw: DataFrame) -> DataFrame:
    """Keep one raw results row per (batch, race, driver): the lowest ``resultId``.

    NULL driver ids form one group per race, as a window partition treats NULLs as equal.
    One shuffle on (file_date, raceId, driverId); no key holds more than a race's repeats.
    """
    keys = ["file_date", "raceId", "driverId", *_partition(raw)]
    w = Window.partitionBy(*keys).orderBy(F.col("resultId").asc())
    return raw.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n")


def conform_results(raw: DataFrame, dedup: bool = True) -> DataFrame:
    df = first_result_per_race_driver(_by_race(raw)) if dedup else raw
    return df.select(
        F.col("resultId").alias("result_id"),
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        F.col("constructorId").alias("constructor_id"),
        F.col("number").try_cast("int").alias("number"),
        F.col("grid").try_cast("int").alias("grid"),
        number_or_null("position", "int").alias("position"),
        null_if_token("positionText", ("\\N",)).alias("position_text"),
        F.col("positionOrder").try_cast("int").alias("position_order"),
        F.col("points").cast("double").alias("points"),
        F.col("laps").try_cast("int").alias("laps"),
        null_if_token("time", ("\\N",)).alias("time"),
        number_or_null("milliseconds", "bigint").alias("milliseconds"),
        number_or_null("fastestLap", "int").alias("fastest_lap"),
        F.col("rank").try_cast("int").alias("rank"),
        null_if_token("fastestLapTime", ("\\N",)).alias("fastest_lap_time"),
        number_or_null("fastestLapSpeed", "double").alias("fastest_lap_speed"),
        "file_date", *_partition(df),
    )


def conform_pit_stops(raw: DataFrame) -> DataFrame:
    df = _distinct_facts(raw, "raceId", "driverId", "stop")
    return df.select(
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        "stop",
        "lap",
        "time",
        "duration",
        "milliseconds",
        "file_date", *_partition(df),
    )


def conform_lap_times(raw: DataFrame) -> DataFrame:
    df = _distinct_facts(raw, "raceId", "driverId", "lap")
    return df.select(
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        "lap",
        "position",
        "time",
        "milliseconds",
        "file_date", *_partition(df),
    )


def conform_qualifying(raw: DataFrame) -> DataFrame:
    df = _distinct_facts(raw, "qualifyId", "raceId")
    return df.select(
        F.col("qualifyId").alias("qualify_id"),
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        F.col("constructorId").alias("constructor_id"),
        "number",
        "position",
        null_if_token("q1").alias("q1"),
        null_if_token("q2").alias("q2"),
        null_if_token("q3").alias("q3"),
        "file_date", *_partition(df),
    )


CONFORM = {
    "circuits": conform_circuits,
    "races": conform_races,
    "constructors": conform_constructors,
    "drivers": conform_drivers,
    "results": conform_results,
    "pit_stops": conform_pit_stops,
    "lap_times": conform_lap_times,
    "qualifying": conform_qualifying,
}

# Merge keys of the processed fact tables.
FACT_KEYS = {
    "results": ("result_id", "race_id"),
    "pit_stops": ("race_id", "driver_id", "stop"),
    "lap_times": ("race_id", "driver_id", "lap"),
    "qualifying": ("qualify_id", "race_id"),
}
