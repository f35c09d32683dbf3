"""Analyses of races lap by lap: gaps, stints, lap records, and how results agree with the laps.

All take processed tables.  Rows without a driver are left out.  Where a lap is stored several times,
its least time counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.running import earlier_least

DRIVER = ["race_id", "driver_id"]


def timed_laps(lap_times: DataFrame) -> DataFrame:
    """One row per race, driver and lap with its time in milliseconds, null if it has none."""
    return (lap_times.where("driver_id is not null").groupBy(*DRIVER, "lap")
            .agg(F.min("milliseconds").alias("milliseconds")))


def lap_gaps(lap_times: DataFrame) -> DataFrame:
    """Every lap of every race: time since the start, place, and gaps in milliseconds.

    ``elapsed_ms`` adds up the driver's laps from the first on; it and the rest are null once a lap is
    missing or has no time.  ``gap_ahead_ms`` is the distance to the next smaller elapsed time.  One
    shuffle by race and driver, one by race and lap; both groups are bounded by the rules of racing.
    """
    lap = F.col("lap") >= 1
    so_far = Window.partitionBy(*DRIVER).orderBy("lap")
    rows = timed_laps(lap_times).withColumn("_whole", F.count(
        F.when(lap, F.col("milliseconds"))).over(so_far) == F.col("lap"))
    rows = rows.withColumn("elapsed_ms", F.when(
        F.col("_whole"), F.sum(F.when(lap, F.col("milliseconds")).cast("long")).over(so_far)))
    there = F.col("elapsed_ms").isNotNull()
    field = Window.partitionBy("race_id", "lap", there)
    order = field.orderBy("elapsed_ms")
    smaller = order.rangeBetween(Window.unboundedPreceding, -1)
    elapsed = F.col("elapsed_ms")
    return rows.select(
        *DRIVER, "lap", "elapsed_ms", F.when(there, F.rank().over(order)).alias("place"),
        (elapsed - F.min(elapsed).over(field)).alias("gap_leader_ms"),
        (elapsed - F.max(elapsed).over(smaller)).alias("gap_ahead_ms"))


def stint_pace(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """The stints of each driver's race between pit stops, with their pace.

    A stop ends a stint on its lap.  ``mean_ms`` and ``trend_ms`` (milliseconds per lap, by least
    squares) leave out the first lap, laps with a stop and laps without a time.
    """
    stops = (pit_stops.where("lap is not null").select(*DRIVER, "lap").distinct()
             .withColumn("_stop", F.lit(1)))
    laps = timed_laps(lap_times).withColumn("_lap", F.lit(1))
    # Stops on laps that were not timed end a stint too, so both go into one sequence.
    events = (laps.unionByName(stops, allowMissingColumns=True).groupBy(*DRIVER, "lap")
              .agg(*[F.max(c).alias(c) for c in ("milliseconds", "_lap", "_stop")]))
    before = Window.partitionBy(*DRIVER).orderBy("lap").rowsBetween(Window.unboundedPreceding, -1)
    staged = events.withColumn("stint", (1 + F.coalesce(F.sum("_stop").over(before), F.lit(0)))
                               .cast("int")).where("_lap = 1")
    pace = F.when(F.col("_stop").isNull() & (F.col("lap") != 1), F.col("milliseconds").cast("double"))
    return staged.groupBy(*DRIVER, "stint").agg(
        F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"),
        F.count(F.lit(1)).alias("laps"), F.avg(pace).alias("mean_ms"),
        F.regr_slope(pace, F.col("lap").cast("double")).alias("trend_ms"))


def lap_record_progress(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """Every lap that beat all earlier races at its circuit, with the record before the race.

    Races follow each other by season, round (null last) and id.  Races without a circuit or season
    are left out.  Seasons are looked at on their own first, so a busy circuit is many tasks.
    """
    laps = timed_laps(lap_times).where("milliseconds is not null")
    best = laps.groupBy("race_id").agg(F.min("milliseconds").alias("milliseconds"))
    known = (races.where("circuit_id is not null and race_year is not null")
             .select("race_id", "circuit_id", "race_year", "round").dropDuplicates(["race_id"]))
    order = [F.col("round").asc_nulls_last(), F.col("race_id")]
    ordered = earlier_least(best.join(known, "race_id"), "circuit_id", "race_year", order,
                            "milliseconds", "previous_ms")
    records = ordered.where("previous_ms is null or milliseconds < previous_ms")
    return laps.join(records, ["race_id", "milliseconds"]).select(
        "circuit_id", "race_id", "race_year", "driver_id", "lap", "milliseconds", "previous_ms")


def latest_results(results: DataFrame) -> DataFrame:
    """One result per race and driver: that of the latest batch, then the lowest ``result_id``."""
    first = Window.partitionBy(*DRIVER).orderBy(F.desc("file_date"), "result_id")
    return (results.where("driver_id is not null").withColumn("_n", F.row_number().over(first))
            .where("_n = 1").drop("_n"))


def milliseconds_of(time: str):
    """A lap time written ``m:ss.fff`` in milliseconds; null in any other form."""
    part = lambda k: F.regexp_extract(time, r"^([0-9]+):([0-9]{2})\.([0-9]{3})$", k).try_cast("long")
    return part(1) * 60_000 + part(2) * 1000 + part(3)


def reconcile_results_laps(results: DataFrame, lap_times: DataFrame) -> DataFrame:
    """Results that disagree with the driver's lap times, one row per race, driver and failed check.

    ``laps``, ``race_time`` and ``fastest_lap`` compare a reported value with the timed one and pass
    where either is missing; ``no_result`` names drivers with laps but without a result.
    """
    laps = timed_laps(lap_times).groupBy(*DRIVER).agg(
        F.count(F.lit(1)).alias("_laps"), F.count("milliseconds").alias("_timed"),
        F.sum(F.col("milliseconds").cast("long")).alias("_sum"),
        F.min("milliseconds").cast("long").alias("_least"))
    reported = latest_results(results).select(
        *DRIVER, F.col("laps").cast("long").alias("laps"), "milliseconds",
        milliseconds_of("fastest_lap_time").alias("fastest"), F.lit(True).alias("_result"))
    both = reported.join(laps, DRIVER, "full_outer")
    has = F.col("_result").isNotNull()
    none = F.lit(None).cast("long")
    counted = F.coalesce("_laps", F.lit(0).cast("long"))
    checks = [("laps", has & (F.col("laps") != counted), F.col("laps"), counted),
              ("race_time", has & (F.col("_laps") == F.col("_timed"))
               & (F.col("milliseconds") != F.col("_sum")), F.col("milliseconds"), F.col("_sum")),
              ("fastest_lap", has & (F.col("fastest") != F.col("_least")), F.col("fastest"),
               F.col("_least")),
              ("no_result", ~has, none, F.col("_laps"))]
    failed = F.array(*[F.when(wrong, F.struct(F.lit(name).alias("check"), a.alias("reported"),
                                              b.alias("timed"))) for name, wrong, a, b in checks])
    return both.select(*DRIVER, F.inline(F.filter(failed, lambda x: x.isNotNull())))


# --------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw feed tables as views named after the feeds).

LAPS_CTES_SQL = r"""
lap_rows AS (
  SELECT raceId AS race_id, driverId AS driver_id, lap, milliseconds
  FROM (SELECT *, max(file_date) OVER (PARTITION BY raceId, driverId, lap) AS latest FROM lap_times)
  WHERE file_date = latest AND driverId IS NOT NULL
),
laps AS (SELECT race_id, driver_id, lap, min(milliseconds) AS ms FROM lap_rows GROUP BY ALL),
stops AS (
  SELECT DISTINCT raceId AS race_id, driverId AS driver_id, lap
  FROM (SELECT *, max(file_date) OVER (PARTITION BY raceId, driverId, stop) AS latest FROM pit_stops)
  WHERE (file_date = latest OR stop IS NULL) AND lap IS NOT NULL
),
last_races AS (
  SELECT DISTINCT raceId AS race_id, circuitId AS circuit_id, year AS race_year, round
  FROM races WHERE file_date = (SELECT max(file_date) FROM races)
),
result_rows AS (
  SELECT *, row_number() OVER (PARTITION BY race_id, driver_id
                               ORDER BY file_date DESC, result_id) AS nth
  FROM (
    SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id,
           constructorId AS constructor_id, grid, TRY_CAST(position AS INTEGER) AS position, laps,
           TRY_CAST(milliseconds AS BIGINT) AS milliseconds, fastestLapTime, file_date,
           max(file_date) OVER (PARTITION BY resultId, raceId) AS latest
    FROM (SELECT *, row_number() OVER (PARTITION BY file_date, raceId, driverId ORDER BY resultId) AS n
          FROM results) WHERE n = 1)
  WHERE file_date = latest AND driver_id IS NOT NULL
)
"""

LAP_GAPS_SQL = f"""
WITH {LAPS_CTES_SQL.strip()},
summed AS (
  SELECT a.race_id, a.driver_id, a.lap,
         CASE WHEN count(b.ms) = a.lap THEN CAST(sum(b.ms) AS BIGINT) END AS elapsed_ms
  FROM laps a LEFT JOIN laps b ON b.race_id = a.race_id AND b.driver_id = a.driver_id
                              AND b.lap BETWEEN 1 AND a.lap
  GROUP BY a.race_id, a.driver_id, a.lap
)
SELECT a.race_id, a.driver_id, a.lap, a.elapsed_ms,
       CASE WHEN a.elapsed_ms IS NOT NULL
            THEN CAST(1 + count(*) FILTER (WHERE b.elapsed_ms < a.elapsed_ms) AS INTEGER) END AS place,
       a.elapsed_ms - min(b.elapsed_ms) AS gap_leader_ms,
       a.elapsed_ms - max(b.elapsed_ms) FILTER (WHERE b.elapsed_ms < a.elapsed_ms) AS gap_ahead_ms
FROM summed a JOIN summed b ON b.race_id = a.race_id AND b.lap = a.lap
GROUP BY a.race_id, a.driver_id, a.lap, a.elapsed_ms
"""

STINT_PACE_SQL = f"""
WITH {LAPS_CTES_SQL.strip()},
staged AS (
  SELECT l.*, (SELECT CAST(1 + count(*) AS INTEGER) FROM stops s WHERE s.race_id = l.race_id
               AND s.driver_id = l.driver_id AND s.lap < l.lap) AS stint,
         CASE WHEN l.lap <> 1 AND NOT EXISTS (
           SELECT 1 FROM stops s WHERE s.race_id = l.race_id AND s.driver_id = l.driver_id
           AND s.lap = l.lap) THEN CAST(l.ms AS DOUBLE) END AS pace
  FROM laps l
)
SELECT race_id, driver_id, stint, min(lap) AS first_lap, max(lap) AS last_lap, count(*) AS laps,
       avg(pace) AS mean_ms,
       CASE WHEN count(pace) > 1 THEN regr_slope(pace, lap) END AS trend_ms
FROM staged GROUP BY race_id, driver_id, stint
"""

LAP_RECORD_PROGRESS_SQL = f"""
WITH {LAPS_CTES_SQL.strip()},
bests AS (
  SELECT race_id, circuit_id, race_year, coalesce(round, 2147483647) AS round, min(ms) AS best
  FROM laps JOIN last_races USING (race_id)
  WHERE circuit_id IS NOT NULL AND race_year IS NOT NULL AND ms IS NOT NULL GROUP BY ALL
),
compared AS (
  SELECT a.*, (SELECT min(b.best) FROM bests b WHERE b.circuit_id = a.circuit_id
               AND (b.race_year, b.round, b.race_id) < (a.race_year, a.round, a.race_id)) AS previous_ms
  FROM bests a
)
SELECT c.circuit_id, c.race_id, c.race_year, l.driver_id, l.lap, l.ms AS milliseconds, c.previous_ms
FROM compared c JOIN laps l ON l.race_id = c.race_id AND l.ms = c.best
WHERE c.previous_ms IS NULL OR c.best < c.previous_ms
"""

RECONCILE_RESULTS_LAPS_SQL = rf"""
WITH {LAPS_CTES_SQL.strip()},
driven AS (
  SELECT race_id, driver_id, count(*) AS laps,
         CASE WHEN count(ms) = count(*) THEN CAST(sum(ms) AS BIGINT) END AS total,
         CAST(min(ms) AS BIGINT) AS least
  FROM laps GROUP BY race_id, driver_id
),
reported AS (
  SELECT race_id, driver_id, laps, milliseconds,
         CASE WHEN regexp_full_match(fastestLapTime, '[0-9]+:[0-9]{{2}}\.[0-9]{{3}}')
              THEN CAST(split_part(fastestLapTime, ':', 1) AS BIGINT) * 60000
                   + CAST(replace(split_part(fastestLapTime, ':', 2), '.', '') AS BIGINT)
         END AS fastest
  FROM result_rows WHERE nth = 1
)
SELECT race_id, driver_id, 'laps' AS "check", r.laps AS reported, coalesce(d.laps, 0) AS timed
FROM reported r LEFT JOIN driven d USING (race_id, driver_id) WHERE r.laps <> coalesce(d.laps, 0)
UNION ALL
SELECT race_id, driver_id, 'race_time', milliseconds, total
FROM reported JOIN driven USING (race_id, driver_id) WHERE milliseconds <> total
UNION ALL
SELECT race_id, driver_id, 'fastest_lap', fastest, least
FROM reported JOIN driven USING (race_id, driver_id) WHERE fastest <> least
UNION ALL
SELECT race_id, driver_id, 'no_result', NULL, laps
FROM driven ANTI JOIN reported USING (race_id, driver_id)
"""
