"""Analyses over the reporting tables: dominance rankings, yearly trends, champions, careers.

Each function takes the report it reads as a DataFrame, so it runs the same over a stored
table, a history replay or a test's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.rank import rank_global, top_k_threshold
from paddock.operators.running import running_total
from paddock.plans import reports
from paddock.session import materialize

DECADE = (2010, 2020)
MIN_DRIVER_ROWS = 50
MIN_TEAM_ROWS = 100


def dominance(scored: DataFrame, entity: str, min_rows: int, rank_col: str,
              total_of: str = "calculated_points", years: tuple[int, int] | None = None) -> DataFrame:
    """Rank ``entity`` groups by mean ``calculated_points`` among groups with enough rows.

    ``total_races`` counts rows (top-ten finishes, not starts), ``total_points`` sums
    ``total_of`` and ``avg_points`` is the mean of ``calculated_points``.  Groups under
    ``min_rows`` are removed before ranking, so they neither take a rank nor shift others.
    ``years`` keeps an inclusive range of seasons first.  A NULL name is one group.
    """
    rows = scored
    if years is not None:
        rows = rows.where(F.col("race_year").between(years[0], years[1]))
    groups = rows.groupBy(entity).agg(
        F.sum(total_of).cast("bigint").alias("total_points"),
        F.count(F.lit(1)).alias("total_races"),
        F.avg(F.col("calculated_points").cast("double")).alias("avg_points"),
    ).where(F.col("total_races") >= F.lit(min_rows))
    ranked = rank_global(groups, "avg_points", rank_col)
    return ranked.select(entity, "total_points", "total_races", "avg_points", rank_col)


def dominant_drivers(scored: DataFrame, min_rows: int = MIN_DRIVER_ROWS,
                     years: tuple[int, int] | None = None) -> DataFrame:
    return dominance(scored, "driver_name", min_rows, "driver_rank", years=years)


def dominant_teams(scored: DataFrame, min_rows: int = MIN_TEAM_ROWS,
                   years: tuple[int, int] | None = None) -> DataFrame:
    """Team rankings total the awarded ``points`` while ranking by mean calculated points."""
    return dominance(scored, "team_name", min_rows, "team_rank", total_of="points", years=years)


def top_trend(scored: DataFrame, entity: str, min_rows: int, k: int) -> DataFrame:
    """Yearly rows, sum and mean of ``calculated_points`` for the all-time top-k ``entity``.

    Members rank at most ``k`` by mean calculated points among groups with at least
    ``min_rows`` rows (ties at the cut are all members); a NULL name is never a member.
    The k-th best mean is found with a distributed top-k, so no full ranking is needed.
    """
    scored = materialize(scored)
    groups = scored.groupBy(entity).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.avg(F.col("calculated_points").cast("double")).alias("_avg"),
    ).where(F.col("_rows") >= F.lit(min_rows))
    members = groups.where(F.col(entity).isNotNull()
                           & (F.col("_avg") >= top_k_threshold(groups, "_avg", k))).select(entity)
    rows = scored.join(members, entity, "left_semi")
    out = rows.groupBy("race_year", entity).agg(
        F.count(F.lit(1)).alias("total_races"),
        F.sum("calculated_points").cast("bigint").alias("total_points"),
        F.avg(F.col("calculated_points").cast("double")).alias("avg_points"),
    )
    return out.select("race_year", entity, "total_races", "total_points", "avg_points") \
        .orderBy(F.col("race_year").asc(), F.col("avg_points").desc())


def top_driver_trend(scored: DataFrame, k: int = 10, min_rows: int = MIN_DRIVER_ROWS) -> DataFrame:
    return top_trend(scored, "driver_name", min_rows, k)


def top_team_trend(scored: DataFrame, k: int = 5, min_rows: int = MIN_TEAM_ROWS) -> DataFrame:
    return top_trend(scored, "team_name", min_rows, k)


def race_classification(race_results: DataFrame, year: int, race_name: str) -> DataFrame:
    """One race's rows by exact season and name, highest points first.  Races of a season
    that share the name are all returned."""
    cols = [c for c in race_results.columns if c != "created_date"]
    return (race_results.where((F.col("race_year") == F.lit(year))
                               & (F.col("race_name") == F.lit(race_name)))
            .select(*cols).orderBy(F.col("points").desc_nulls_last()))


def season_champions(driver_standings: DataFrame, constructor_standings: DataFrame) -> DataFrame:
    """Every standings row ranked first, drivers and teams together; ties keep all rows."""
    d = driver_standings.where(F.col("rank") == 1).select(
        "race_year", F.lit("driver").alias("kind"), F.col("driver_name").alias("name"),
        "total_points", "wins")
    t = constructor_standings.where(F.col("rank") == 1).select(
        "race_year", F.lit("team").alias("kind"), F.col("team").alias("name"),
        "total_points", "wins")
    return d.unionByName(t)


def career_totals(race_results: DataFrame, entity: str, count_name: str) -> DataFrame:
    """Totals per name over all seasons: rows, wins, podiums, points, first and last season."""
    pos = F.col("position")
    return race_results.groupBy(entity).agg(
        F.count(F.lit(1)).alias(count_name),
        F.count_if(pos == 1).alias("wins"),
        F.count_if(pos.between(1, 3)).alias("podiums"),
        F.sum("points").alias("total_points"),
        F.min("race_year").alias("first_year"),
        F.max("race_year").alias("last_year"),
    )


def driver_career_totals(race_results: DataFrame) -> DataFrame:
    return career_totals(race_results, "driver_name", "races")


def team_career_totals(race_results: DataFrame) -> DataFrame:
    return career_totals(race_results, "team", "starts")


def pit_stop_summary(pit_stops: DataFrame) -> DataFrame:
    """Per race and driver: number of stops, total and shortest stop time in milliseconds.

    One aggregation on (race, driver), combined map-side; a race's stops never form a hot key.
    """
    return pit_stops.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("stops"),
        F.sum("milliseconds").cast("bigint").alias("total_ms"),
        F.min("milliseconds").alias("fastest_ms"),
    )


def lap_time_summary(lap_times: DataFrame) -> DataFrame:
    """Per race and driver: laps timed, fastest, slowest, mean and median lap in milliseconds,
    and the spread (population standard deviation).  Grouping includes the race, so the driver
    who starts every race is split over all races; the exact median holds one race's laps of
    one driver at a time, a bounded group."""
    ms = F.col("milliseconds")
    return lap_times.groupBy("race_id", "driver_id").agg(
        F.count(ms).alias("laps"),
        F.min(ms).alias("fastest_ms"),
        F.max(ms).alias("slowest_ms"),
        F.avg(ms.cast("double")).alias("mean_ms"),
        F.median(ms.cast("double")).alias("median_ms"),
        F.stddev_pop(ms.cast("double")).alias("spread_ms"),
    )


def qualifying_vs_finish(qualifying: DataFrame, results: DataFrame) -> DataFrame:
    """Per race and driver: qualifying place, grid slot, finishing place and places gained
    from the grid (``grid - position``; positive means the driver moved up).

    Joins processed qualifying to processed results on (race_id, driver_id); when a driver has
    several qualifying rows for a race, the lowest ``qualify_id`` is used.  Drivers with no
    qualifying row keep a NULL qualifying place; rows with a NULL driver are left out.
    """
    w = Window.partitionBy("race_id", "driver_id").orderBy(F.col("qualify_id").asc())
    q = (qualifying.where(F.col("driver_id").isNotNull())
         .withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1)
         .select("race_id", "driver_id", F.col("position").alias("qualifying_position")))
    r = results.where(F.col("driver_id").isNotNull()).select(
        "race_id", "driver_id", "grid", F.col("position").alias("finish_position"))
    out = r.join(q, ["race_id", "driver_id"], "left")
    return out.select("race_id", "driver_id", "qualifying_position", "grid", "finish_position",
                      (F.col("grid") - F.col("finish_position")).alias("places_gained"))


def points_progression(race_results: DataFrame, races: DataFrame) -> DataFrame:
    """Championship points per driver round by round: the driver's points in each race of a
    season and the running total through that round (rounds in order, then race id; a race
    without a round comes last).  Namesakes combine, as in the standings; ``races`` is one
    snapshot of the processed races table.  The running total splits a long season into
    blocks of rounds, so the driver who starts every race is not one task."""
    per_race = race_results.groupBy("race_year", "driver_name", "race_id") \
        .agg(F.sum("points").alias("points"))
    rounds = races.select("race_id", "round").dropDuplicates(["race_id"])
    rows = per_race.join(rounds, "race_id", "left")
    out = running_total(rows, ["race_year", "driver_name"], ["round", "race_id"], "points",
                        "cumulative_points")
    return out.select("race_year", "driver_name", "race_id", "round", "points",
                      "cumulative_points")


# --------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw feed tables as views named after the feeds), stating the
# analyses over the reports after the last batch.  Tests compare the functions above with it.


def _dominance_sql(entity: str, rank_col: str, total_of: str, min_rows: int,
                   years: tuple[int, int] | None) -> str:
    where = f"WHERE race_year BETWEEN {years[0]} AND {years[1]}" if years else ""
    return reports.with_report_state(f"""
SELECT {entity}, CAST(sum({total_of}) AS BIGINT) AS total_points, count(*) AS total_races,
       avg(calculated_points) AS avg_points,
       CAST(rank() OVER (ORDER BY avg(calculated_points) DESC) AS INTEGER) AS {rank_col}
FROM calculated_race_results {where}
GROUP BY {entity} HAVING count(*) >= {min_rows}
""")


def _trend_sql(entity: str, min_rows: int, k: int) -> str:
    return reports.with_report_state(f"""
, members AS (
  SELECT {entity} FROM (
    SELECT {entity}, rank() OVER (ORDER BY avg(calculated_points) DESC) AS rk
    FROM calculated_race_results GROUP BY {entity} HAVING count(*) >= {min_rows})
  WHERE rk <= {k} AND {entity} IS NOT NULL
)
SELECT race_year, {entity}, count(*) AS total_races,
       CAST(sum(calculated_points) AS BIGINT) AS total_points,
       avg(calculated_points) AS avg_points
FROM calculated_race_results WHERE {entity} IN (SELECT {entity} FROM members)
GROUP BY race_year, {entity}
ORDER BY race_year, avg_points DESC
""")


def _career_sql(entity: str, count_name: str) -> str:
    return reports.with_report_state(f"""
SELECT {entity}, count(*) AS {count_name},
       count(*) FILTER (WHERE position = 1) AS wins,
       count(*) FILTER (WHERE position BETWEEN 1 AND 3) AS podiums,
       sum(points) AS total_points, min(race_year) AS first_year, max(race_year) AS last_year
FROM race_results GROUP BY {entity}
""")


DOMINANT_DRIVERS_SQL = _dominance_sql("driver_name", "driver_rank", "calculated_points", MIN_DRIVER_ROWS, None)
DOMINANT_DRIVERS_DECADE_SQL = _dominance_sql("driver_name", "driver_rank", "calculated_points",
                                             MIN_DRIVER_ROWS, DECADE)
DOMINANT_TEAMS_SQL = _dominance_sql("team_name", "team_rank", "points", MIN_TEAM_ROWS, None)
DOMINANT_TEAMS_DECADE_SQL = _dominance_sql("team_name", "team_rank", "points", MIN_TEAM_ROWS, DECADE)
TOP_DRIVER_TREND_SQL = _trend_sql("driver_name", MIN_DRIVER_ROWS, 10)
TOP_TEAM_TREND_SQL = _trend_sql("team_name", MIN_TEAM_ROWS, 5)
DRIVER_CAREER_TOTALS_SQL = _career_sql("driver_name", "races")
TEAM_CAREER_TOTALS_SQL = _career_sql("team", "starts")

SEASON_CHAMPIONS_SQL = reports.with_report_state("""
SELECT race_year, 'driver' AS kind, driver_name AS name, total_points, wins
FROM driver_standings WHERE rank = 1
UNION ALL
SELECT race_year, 'team' AS kind, team AS name, total_points, wins
FROM constructor_standings WHERE rank = 1
""")

LATEST_RACE_CLASSIFICATION_SQL = reports.with_report_state("""
, latest AS (
  SELECT race_year, race_name FROM race_results
  ORDER BY race_date DESC NULLS LAST, race_id DESC LIMIT 1
)
SELECT r.* FROM race_results r
JOIN latest l ON r.race_year = l.race_year AND r.race_name = l.race_name
ORDER BY r.points DESC NULLS LAST
""")

PIT_STOP_SUMMARY_SQL = f"""
WITH kept AS (SELECT DISTINCT * FROM pit_stops),
latest AS (
  SELECT * FROM (SELECT *, max(file_date) OVER (PARTITION BY raceId, driverId, stop) AS l FROM kept)
  WHERE raceId IS NULL OR driverId IS NULL OR stop IS NULL OR file_date = l
)
SELECT raceId AS race_id, driverId AS driver_id, count(*) AS stops,
       CAST(sum(milliseconds) AS BIGINT) AS total_ms, min(milliseconds) AS fastest_ms
FROM latest GROUP BY raceId, driverId
"""

LAP_TIME_SUMMARY_SQL = f"""
WITH kept AS (SELECT DISTINCT * FROM lap_times),
latest AS (
  SELECT * FROM (SELECT *, max(file_date) OVER (PARTITION BY raceId, driverId, lap) AS l FROM kept)
  WHERE raceId IS NULL OR driverId IS NULL OR lap IS NULL OR file_date = l
)
SELECT raceId AS race_id, driverId AS driver_id, count(milliseconds) AS laps,
       min(milliseconds) AS fastest_ms, max(milliseconds) AS slowest_ms,
       avg(milliseconds) AS mean_ms, median(CAST(milliseconds AS DOUBLE)) AS median_ms,
       stddev_pop(milliseconds) AS spread_ms
FROM latest GROUP BY raceId, driverId
"""

QUALIFYING_VS_FINISH_SQL = reports.with_report_state(r"""
, processed AS (
  SELECT * EXCLUDE (latest)
  FROM (SELECT *, max(file_date) OVER (PARTITION BY result_id, race_id) AS latest
        FROM results_batches)
  WHERE file_date = latest
), quali AS (
  SELECT * FROM (
    SELECT *, max(file_date) OVER (PARTITION BY qualifyId, raceId) AS latest
    FROM (SELECT DISTINCT * FROM qualifying))
  WHERE file_date = latest
), first_quali AS (
  SELECT raceId AS race_id, driverId AS driver_id, position AS qualifying_position
  FROM (SELECT *, row_number() OVER (PARTITION BY raceId, driverId ORDER BY qualifyId) AS n
        FROM quali WHERE driverId IS NOT NULL)
  WHERE n = 1
)
SELECT r.race_id, r.driver_id, q.qualifying_position, r.grid, r.position AS finish_position,
       r.grid - r.position AS places_gained
FROM processed r
LEFT JOIN first_quali q ON q.race_id = r.race_id AND q.driver_id = r.driver_id
WHERE r.driver_id IS NOT NULL
""")

POINTS_PROGRESSION_SQL = reports.with_report_state("""
, per_race AS (
  SELECT race_year, driver_name, race_id, sum(points) AS points
  FROM race_results GROUP BY race_year, driver_name, race_id
), rounds AS (
  SELECT DISTINCT raceId AS race_id, round FROM races
  WHERE file_date = (SELECT max(file_date) FROM races)
)
SELECT p.race_year, p.driver_name, p.race_id, r.round, p.points,
       sum(p.points) OVER (PARTITION BY p.race_year, p.driver_name
                           ORDER BY r.round NULLS LAST, p.race_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_points
FROM per_race p LEFT JOIN rounds r ON r.race_id = p.race_id
""")

RANKING_VIEWS_SQL = " UNION ALL ".join(
    f"SELECT '{view}' AS view_name, {kind}_name AS name, total_points, total_races, avg_points, "
    f"{kind}_rank AS rank FROM ({sql})"
    for view, kind, sql in (
        ("alltime_dominant_driver", "driver", DOMINANT_DRIVERS_SQL),
        ("lastdecade_dominant_driver", "driver", DOMINANT_DRIVERS_DECADE_SQL),
        ("alltime_dominant_team", "team", DOMINANT_TEAMS_SQL),
        ("lastdecade_dominant_team", "team", DOMINANT_TEAMS_DECADE_SQL)))
