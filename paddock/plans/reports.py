"""Reporting tables: widened race results, season standings and the scored top-ten table.

Every report has three forms that agree with each other:

* a per-batch job (``update_*``) that reads only the batch's rows and upserts or recomputes the
  stored report, as a weekly load does;
* a history form (``*_as_of``) that computes the report as it stands after a date in one pass
  over all batches, with no per-batch loop;
* for two reports, a rebuild from the current processed tables (``rebuild_*``), free of the
  stale rows that batch merges leave behind.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.columns import is_win, position_score, truncate_to_int
from paddock.operators.rank import rank_split, rank_within
from paddock.operators.upsert import (
    merge_columns,
    replay_column_merge,
    replay_upserts,
    upsert_rows,
)
from paddock.plans.conform import CONFORM
from paddock.plans.ingest import processed_as_of
from paddock.plans.layers import CALCULATED_KEYS, RACE_RESULTS_KEYS, Layers
from paddock.session import materialize

CALCULATED_UPDATES = ("position", "points", "calculated_points")
CALCULATED_KEEPS = ("race_year", "team_name", "driver_name")
TOP_POSITIONS = 10


# --------------------------------------------------------------------------------------------
# Widened race results


def widen_results(results: DataFrame, races: DataFrame, circuits: DataFrame, drivers: DataFrame,
                  constructors: DataFrame, by_batch: bool = True) -> DataFrame:
    """Join results to their race, the race's circuit, driver and team; unmatched rows drop.

    With ``by_batch`` each results row meets the dimension snapshot of its own ``file_date``,
    so one call widens any number of batches.  Otherwise the dimensions are single snapshots
    and only the ids are matched.  Joins are plain equi-joins: the optimizer broadcasts small
    snapshots and falls back to a sort-merge join, with adaptive skew splitting for the
    driver who starts every race, when they are large.
    """
    b = ["file_date"] if by_batch else []
    r = races.select(F.col("race_id"), F.col("race_year"), F.col("name").alias("race_name"),
                     F.col("race_timestamp").alias("race_date"), "circuit_id", *b)
    c = circuits.select("circuit_id", F.col("location").alias("circuit_location"), *b)
    d = drivers.select("driver_id", F.col("name").alias("driver_name"),
                       F.col("number").alias("driver_number"),
                       F.col("nationality").alias("driver_nationality"), *b)
    t = constructors.select("constructor_id", F.col("name").alias("team"), *b)
    j = (results.join(r, ["race_id", *b]).join(c, ["circuit_id", *b])
         .join(d, ["driver_id", *b]).join(t, ["constructor_id", *b]))
    return j.select(
        "race_id", "race_year", "race_name", "race_date", "circuit_location", "driver_name",
        "driver_number", "driver_nationality", "grid", "fastest_lap",
        F.col("time").alias("race_time"), "points", "position", "team", "file_date",
    )


def _dims(feeds, file_date: str, upto: bool):
    read = feeds.batches_upto if upto else feeds.batch
    return {n: CONFORM[n](read(n, file_date)) for n in ("races", "circuits", "drivers", "constructors")}


def batch_results(feeds, file_date: str, upto: bool) -> DataFrame:
    """Processed results rows that batch ``file_date`` wrote (or every batch up to it)."""
    read = feeds.batches_upto if upto else feeds.batch
    return CONFORM["results"](read("results", file_date))


def race_results_sources(feeds, file_date: str) -> DataFrame:
    """Each batch's race_results source, for every batch up to ``file_date``."""
    d = _dims(feeds, file_date, upto=True)
    return widen_results(batch_results(feeds, file_date, True), d["races"], d["circuits"],
                         d["drivers"], d["constructors"])


def race_results_as_of(feeds, file_date: str, load_time: Column | None = None) -> DataFrame:
    """race_results as stored after loading every batch up to ``file_date`` batch by batch.

    Per (driver_name, race_id), the rows of the latest batch whose source held that key;
    rows with a NULL driver name never match, so all of them stay.
    """
    now = load_time if load_time is not None else F.current_timestamp()
    kept = replay_upserts(race_results_sources(feeds, file_date), RACE_RESULTS_KEYS)
    return kept.withColumn("created_date", now.cast("timestamp"))


def _nulls_last(value):
    return (value is None, value)


def update_race_results(layers: Layers, file_date: str, load_time: Column,
                        redo: bool = False) -> tuple[list, list]:
    """Upsert batch ``file_date`` into the stored race_results; returns the seasons it touched
    and, among them, those that may have lost all their rows.

    Reads only the batch's rows of processed results (a filter on ``file_date``) and the
    dimension tables as loaded from this batch.  Touched seasons are those of the batch's rows
    and of the stored rows they replace (a race can change season between snapshots).  Both
    lists hold one value per season and come from one small aggregate.
    """
    results = layers.table("results").read().where(F.col("file_date") == F.lit(file_date))
    dims = [layers.table(n).read() for n in ("races", "circuits", "drivers", "constructors")]
    src = widen_results(results, *dims, by_batch=False) \
        .withColumn("created_date", load_time.cast("timestamp"))
    src = materialize(src)  # the lists below and the upsert read it
    table = layers.table("race_results")
    table.finish_rewrites()
    rows = src.select(F.col("race_year").cast("bigint"), table.partition_value()).distinct().collect()
    new, parts = {r[0] for r in rows}, list({r[1] for r in rows})
    exists, old = table.exists(), set()
    if exists:
        keys = src.select(*RACE_RESULTS_KEYS).where(F.col("driver_name").isNotNull()).distinct()
        replaced = table.read_partitions(parts).join(keys, list(RACE_RESULTS_KEYS), "left_semi")
        old = {r[0] for r in replaced.select(F.col("race_year").cast("bigint")).distinct().collect()}
    # A load that stopped after the upsert no longer finds the rows it replaced: their seasons
    # are noted before the table changes.
    if redo:
        old |= layers.noted_seasons(file_date)
    layers.note_seasons(file_date, old)
    upsert_rows(table, src, RACE_RESULTS_KEYS, redo_batch=file_date if redo else None,
                touched=parts if exists else None, many_batches=False)
    touched = sorted(new | old, key=_nulls_last)
    emptied = sorted(old - new, key=_nulls_last)
    return touched, emptied


def rebuild_race_results(feeds, file_date: str) -> DataFrame:
    """Widened results rebuilt from the processed results after ``file_date`` and the
    dimension snapshots of that batch; every row keeps its own ``file_date``."""
    results = processed_as_of(feeds, "results", file_date)
    d = _dims(feeds, file_date, upto=False)
    return widen_results(results, d["races"], d["circuits"], d["drivers"], d["constructors"],
                         by_batch=False)


# --------------------------------------------------------------------------------------------
# Standings


def standings(rows: DataFrame, entity: str, with_nationality: bool,
              extra_keys: tuple[str, ...] = (), few_seasons: bool = False) -> DataFrame:
    """Season totals per ``entity`` with a rank by points inside the season.

    ``total_points`` sums points, ``wins`` counts first places, ``nationality`` (drivers only)
    is the greatest non-NULL value; ties in points share a rank and wins do not break them.
    ``extra_keys`` (such as a batch date) are grouped and ranked over as well.
    Over a whole history, a season holding a large share of all rows is ranked by many tasks
    (:func:`rank_split`).  ``few_seasons`` says that these are the seasons of one batch: their totals,
    a row per name and season, are ranked season by season.
    """
    aggs = [F.sum("points").alias("total_points"), F.sum(is_win("position")).cast("bigint").alias("wins")]
    if with_nationality:
        aggs.append(F.max("driver_nationality").alias("nationality"))
    totals = rows.groupBy(*extra_keys, "race_year", entity).agg(*aggs)
    rank = rank_within if few_seasons else rank_split
    return rank(totals, score="total_points", by=[*extra_keys, "race_year"])


def driver_standings(race_results: DataFrame, few_seasons: bool = False) -> DataFrame:
    out = standings(race_results, "driver_name", True, few_seasons=few_seasons)
    return out.select("race_year", "driver_name", "total_points", "wins", "nationality", "rank")


def constructor_standings(race_results: DataFrame, few_seasons: bool = False) -> DataFrame:
    out = standings(race_results, "team", False, few_seasons=few_seasons)
    return out.select("race_year", "team", "total_points", "wins", "rank")


def update_season_standings(layers: Layers, seasons: list, maybe_emptied: list = (),
                            names: tuple[str, ...] = ("driver_standings", "constructor_standings"),
                            ) -> None:
    """Recompute both standings for the listed seasons from the stored race_results and
    replace those seasons' partitions; other seasons are not read or written.

    A season left with no rows cannot be emptied by a partition rewrite, so when one of
    ``maybe_emptied`` has no rows left both standings are rebuilt in full instead.
    """
    if not seasons:
        return
    stored = layers.table("race_results").read()
    non_null = [s for s in seasons if s is not None]
    cond = F.col("race_year").isin(non_null) if non_null else F.lit(False)
    if len(non_null) < len(seasons):
        cond = cond | F.col("race_year").isNull()
    rows = stored.where(cond)
    full = False
    if maybe_emptied:
        present = {r[0] for r in rows.select("race_year").distinct().collect()}
        full = bool(set(maybe_emptied) - present)
    source = stored if full else rows

    def write(name: str, build) -> None:
        table = layers.table(name)
        if full:
            table.replace(build(source))
        else:
            table.replace_partitions(build(source, few_seasons=True))

    builds = {"driver_standings": driver_standings, "constructor_standings": constructor_standings}
    with ThreadPoolExecutor(max_workers=2) as pool:
        for done in [pool.submit(write, name, builds[name]) for name in names]:
            done.result()


def batch_scope_standings(sources: DataFrame, entity: str) -> DataFrame:
    """Batch-scoped standings: each batch totals only its own rows,
    and a later batch replaces a season row of the same entity.  ``sources`` holds every
    batch's race_results source with its ``file_date``."""
    per_batch = standings(sources, entity, entity == "driver_name", extra_keys=("file_date",))
    kept = replay_upserts(per_batch, (entity, "race_year"))
    cols = ["race_year", entity, "total_points", "wins"]
    if entity == "driver_name":
        cols.append("nationality")
    return kept.select(*cols, "rank")


BATCH_SCOPE_TABLES = (("driver_name", "driver_standings_batch_scope"),
                      ("team", "constructor_standings_batch_scope"))


def update_batch_scope_standings(layers: Layers, batch_source: DataFrame, file_date: str,
                                 tables: tuple[tuple[str, str], ...] = BATCH_SCOPE_TABLES) -> None:
    """Per-batch job of the batch-scoped standings: total this batch, upsert by season."""
    for entity, name in tables:
        per_batch = standings(batch_source, entity, entity == "driver_name", few_seasons=True)
        upsert_rows(layers.table(name), per_batch.withColumn("file_date", F.lit(file_date)),
                    (entity, "race_year"), many_batches=False)


# --------------------------------------------------------------------------------------------
# Scored top-ten table


def scored_rows(results: DataFrame, races: DataFrame, drivers: DataFrame,
                constructors: DataFrame, by_batch: bool = True,
                carry: tuple[str, ...] = ()) -> DataFrame:
    """Top-ten finishes joined to race, driver and team, scored ``11 - position``.

    ``points`` is the awarded points cut toward zero to an integer.  Circuits are not needed.
    The results row's ``file_date`` and any ``carry`` columns are passed through.
    """
    b = ["file_date"] if by_batch else []
    top = results.where(F.col("position") <= TOP_POSITIONS)
    r = races.select("race_id", "race_year", *b)
    d = drivers.select("driver_id", F.col("name").alias("driver_name"), *b)
    t = constructors.select("constructor_id", F.col("name").alias("team_name"), *b)
    j = top.join(r, ["race_id", *b]).join(d, ["driver_id", *b]).join(t, ["constructor_id", *b])
    return j.select(
        "race_year", "team_name", "driver_id", "driver_name", "race_id", "position",
        truncate_to_int("points").alias("points"),
        position_score("position", TOP_POSITIONS).alias("calculated_points"),
        "file_date", *carry,
    )


def calculated_sources(feeds, file_date: str) -> DataFrame:
    """Each batch's merge source for the scored table, for every batch up to ``file_date``."""
    d = _dims(feeds, file_date, upto=True)
    return scored_rows(batch_results(feeds, file_date, True), d["races"], d["drivers"],
                       d["constructors"])


def calculated_race_results_as_of(feeds, file_date: str, load_time: Column | None = None) -> DataFrame:
    """The scored table after merging every batch up to ``file_date`` in date order."""
    return calculated_from_sources(calculated_sources(feeds, file_date), load_time)


def calculated_from_sources(sources: DataFrame, load_time: Column | None = None) -> DataFrame:
    """The scored table after merging the batches of ``sources`` (see
    :func:`calculated_sources`) in date order."""
    merged = replay_column_merge(sources, CALCULATED_KEYS, CALCULATED_UPDATES, CALCULATED_KEEPS,
                                 load_time)
    return merged.select("race_year", "team_name", "driver_id", "driver_name", "race_id",
                         "position", "points", "calculated_points", "created_date", "updated_date")


def update_calculated_race_results(layers: Layers, file_date: str, load_time: Column) -> DataFrame:
    """Merge batch ``file_date`` into the stored scored table; returns the merge source.

    Creates the typed table if missing.  On a match only position and point columns and
    ``updated_date`` change; new keys are inserted with ``created_date``; nothing is deleted.
    """
    results = layers.table("results").read().where(F.col("file_date") == F.lit(file_date))
    dims = [layers.table(n).read() for n in ("races", "drivers", "constructors")]
    src = scored_rows(results, *dims, by_batch=False)
    table = layers.table("calculated_race_results")
    table.create_if_missing()
    merge_columns(table, src, CALCULATED_KEYS, CALCULATED_UPDATES, load_time)
    return src


def rebuild_calculated_race_results(feeds, file_date: str) -> DataFrame:
    """The scored table rebuilt from the processed results after ``file_date`` and that
    batch's snapshots: current names and years, and no rows that corrections pushed out.

    Among the top-ten rows that join, when several share (driver_id, race_id) the latest
    ``file_date`` wins, then the lowest ``result_id``.
    """
    results = processed_as_of(feeds, "results", file_date)
    d = _dims(feeds, file_date, upto=False)
    scored = scored_rows(results, d["races"], d["drivers"], d["constructors"], by_batch=False,
                         carry=("result_id",))
    w = Window.partitionBy("driver_id", "race_id").orderBy(
        F.col("file_date").desc(), F.col("result_id").asc())
    return (scored.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1)
            .drop("_n", "file_date", "result_id"))


# --------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw feed tables as views named after the feeds).  The CTEs
# state the reports after the last batch; the tests compare the jobs above with them.

LAST_BATCH_SQL = "(SELECT max(file_date) FROM races)"

REPORT_STATE_CTES_SQL = r"""
results_batches AS (
  SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id,
         constructorId AS constructor_id, CAST(number AS INTEGER) AS number,
         CAST(grid AS INTEGER) AS grid, TRY_CAST(position AS INTEGER) AS position,
         NULLIF(positionText, '\N') AS position_text,
         CAST(positionOrder AS INTEGER) AS position_order, points,
         CAST(laps AS INTEGER) AS laps, NULLIF(time, '\N') AS time,
         TRY_CAST(milliseconds AS BIGINT) AS milliseconds,
         TRY_CAST(fastestLap AS INTEGER) AS fastest_lap, CAST(rank AS INTEGER) AS rank,
         NULLIF(fastestLapTime, '\N') AS fastest_lap_time,
         TRY_CAST(fastestLapSpeed AS DOUBLE) AS fastest_lap_speed, file_date
  FROM (SELECT *, row_number() OVER (PARTITION BY file_date, raceId, driverId
                                     ORDER BY resultId) AS n
        FROM results)
  WHERE n = 1
),
races_batches AS (
  SELECT DISTINCT raceId AS race_id, year AS race_year, name AS race_name,
         circuitId AS circuit_id,
         CASE WHEN regexp_full_match(time, '[0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(strftime(date, '%Y-%m-%d') || ' ' || time, '%Y-%m-%d %H:%M:%S')
         END AS race_date,
         file_date
  FROM races
),
circuits_batches AS (
  SELECT DISTINCT circuitId AS circuit_id,
         CASE WHEN location IN ('\N', '') THEN NULL ELSE location END AS circuit_location,
         file_date
  FROM circuits
),
drivers_batches AS (
  SELECT DISTINCT driverId AS driver_id, name.forename || ' ' || name.surname AS driver_name,
         number AS driver_number, nationality AS driver_nationality, file_date
  FROM drivers
),
constructors_batches AS (
  SELECT DISTINCT constructorId AS constructor_id,
         CASE WHEN name IN ('\N', '') THEN NULL ELSE name END AS team, file_date
  FROM constructors
),
race_results_sources AS (
  SELECT r.race_id, ra.race_year, ra.race_name, ra.race_date, c.circuit_location,
         d.driver_name, d.driver_number, d.driver_nationality, r.grid, r.fastest_lap,
         r.time AS race_time, r.points, r.position, t.team, r.file_date
  FROM results_batches r
  JOIN races_batches ra ON ra.race_id = r.race_id AND ra.file_date = r.file_date
  JOIN circuits_batches c ON c.circuit_id = ra.circuit_id AND c.file_date = r.file_date
  JOIN drivers_batches d ON d.driver_id = r.driver_id AND d.file_date = r.file_date
  JOIN constructors_batches t ON t.constructor_id = r.constructor_id AND t.file_date = r.file_date
),
race_results AS (
  SELECT * EXCLUDE (latest)
  FROM (SELECT *, max(file_date) OVER (PARTITION BY driver_name, race_id) AS latest
        FROM race_results_sources)
  WHERE driver_name IS NULL OR file_date = latest
),
calculated_sources AS (
  SELECT ra.race_year, t.team AS team_name, r.driver_id, d.driver_name, r.race_id, r.position,
         CAST(trunc(r.points) AS INTEGER) AS points, 11 - r.position AS calculated_points,
         r.file_date
  FROM results_batches r
  JOIN races_batches ra ON ra.race_id = r.race_id AND ra.file_date = r.file_date
  JOIN drivers_batches d ON d.driver_id = r.driver_id AND d.file_date = r.file_date
  JOIN constructors_batches t ON t.constructor_id = r.constructor_id AND t.file_date = r.file_date
  WHERE r.position <= 10
),
calculated_numbered AS (
  SELECT *,
         row_number() OVER (PARTITION BY driver_id, race_id ORDER BY file_date) AS first_n,
         row_number() OVER (PARTITION BY driver_id, race_id ORDER BY file_date DESC) AS last_n,
         count(*) OVER (PARTITION BY driver_id, race_id) AS batches
  FROM calculated_sources
),
calculated_race_results AS (
  SELECT f.race_year, f.team_name, f.driver_id, f.driver_name, f.race_id, l.position, l.points,
         l.calculated_points, f.batches > 1 AS was_updated
  FROM calculated_numbered f
  JOIN calculated_numbered l
    ON l.driver_id = f.driver_id AND l.race_id = f.race_id AND l.last_n = 1
  WHERE f.first_n = 1
),
driver_standings AS (
  SELECT race_year, driver_name, sum(points) AS total_points,
         CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS wins,
         max(driver_nationality) AS nationality,
         CAST(rank() OVER (PARTITION BY race_year ORDER BY sum(points) DESC NULLS LAST) AS INTEGER) AS rank
  FROM race_results GROUP BY race_year, driver_name
),
constructor_standings AS (
  SELECT race_year, team, sum(points) AS total_points,
         CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS wins,
         CAST(rank() OVER (PARTITION BY race_year ORDER BY sum(points) DESC NULLS LAST) AS INTEGER) AS rank
  FROM race_results GROUP BY race_year, team
)
"""


def with_report_state(select_sql: str) -> str:
    """A reference query over the report state after the last batch."""
    return "WITH " + REPORT_STATE_CTES_SQL.strip() + "\n" + select_sql.strip()


RACE_RESULTS_SQL = with_report_state("SELECT * FROM race_results")
DRIVER_STANDINGS_SQL = with_report_state("SELECT * FROM driver_standings")
CONSTRUCTOR_STANDINGS_SQL = with_report_state("SELECT * FROM constructor_standings")
CALCULATED_RACE_RESULTS_SQL = with_report_state(
    "SELECT * EXCLUDE (was_updated) FROM calculated_race_results")

DRIVER_STANDINGS_BATCH_SCOPE_SQL = with_report_state(r"""
SELECT race_year, driver_name, total_points, wins, nationality, rank
FROM (
  SELECT *, max(file_date) OVER (PARTITION BY driver_name, race_year) AS latest
  FROM (
    SELECT file_date, race_year, driver_name, sum(points) AS total_points,
           CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS wins,
           max(driver_nationality) AS nationality,
           CAST(rank() OVER (PARTITION BY file_date, race_year
                             ORDER BY sum(points) DESC NULLS LAST) AS INTEGER) AS rank
    FROM race_results_sources GROUP BY file_date, race_year, driver_name))
WHERE driver_name IS NULL OR file_date = latest
""")

CONSTRUCTOR_STANDINGS_BATCH_SCOPE_SQL = with_report_state(r"""
SELECT race_year, team, total_points, wins, rank
FROM (
  SELECT *, max(file_date) OVER (PARTITION BY team, race_year) AS latest
  FROM (
    SELECT file_date, race_year, team, sum(points) AS total_points,
           CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS wins,
           CAST(rank() OVER (PARTITION BY file_date, race_year
                             ORDER BY sum(points) DESC NULLS LAST) AS INTEGER) AS rank
    FROM race_results_sources GROUP BY file_date, race_year, team))
WHERE team IS NULL OR file_date = latest
""")

PROCESSED_RESULTS_SQL = with_report_state(r"""
SELECT * EXCLUDE (latest)
FROM (SELECT *, max(file_date) OVER (PARTITION BY result_id, race_id) AS latest
      FROM results_batches)
WHERE file_date = latest
""")

REBUILD_RACE_RESULTS_SQL = with_report_state(r"""
, processed AS (
  SELECT * EXCLUDE (latest)
  FROM (SELECT *, max(file_date) OVER (PARTITION BY result_id, race_id) AS latest
        FROM results_batches)
  WHERE file_date = latest
)
SELECT r.race_id, ra.race_year, ra.race_name, ra.race_date, c.circuit_location, d.driver_name,
       d.driver_number, d.driver_nationality, r.grid, r.fastest_lap, r.time AS race_time,
       r.points, r.position, t.team, r.file_date
FROM processed r
JOIN races_batches ra ON ra.race_id = r.race_id AND ra.file_date = (SELECT max(file_date) FROM races)
JOIN circuits_batches c ON c.circuit_id = ra.circuit_id AND c.file_date = ra.file_date
JOIN drivers_batches d ON d.driver_id = r.driver_id AND d.file_date = ra.file_date
JOIN constructors_batches t ON t.constructor_id = r.constructor_id AND t.file_date = ra.file_date
""")

REBUILD_CALCULATED_RACE_RESULTS_SQL = with_report_state(r"""
, processed AS (
  SELECT * EXCLUDE (latest)
  FROM (SELECT *, max(file_date) OVER (PARTITION BY result_id, race_id) AS latest
        FROM results_batches)
  WHERE file_date = latest
), scored AS (
  SELECT ra.race_year, t.team AS team_name, r.driver_id, d.driver_name, r.race_id, r.position,
         CAST(trunc(r.points) AS INTEGER) AS points, 11 - r.position AS calculated_points,
         row_number() OVER (PARTITION BY r.driver_id, r.race_id
                            ORDER BY r.file_date DESC, r.result_id) AS n
  FROM processed r
  JOIN races_batches ra ON ra.race_id = r.race_id AND ra.file_date = (SELECT max(file_date) FROM races)
  JOIN drivers_batches d ON d.driver_id = r.driver_id AND d.file_date = ra.file_date
  JOIN constructors_batches t ON t.constructor_id = r.constructor_id AND t.file_date = ra.file_date
  WHERE r.position <= 10
)
SELECT * EXCLUDE (n) FROM scored WHERE n = 1
""")
