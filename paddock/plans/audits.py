"""Load audits and batch validation: repeated keys, counts, unmatched rows, snapshot changes,
late corrections and a quarantine of rule-breaking results rows.

All are grouped aggregates or keyed joins, so each costs at most a shuffle or two on its key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.columns import DIGITS_PATTERN, NULL_MARKER
from paddock.operators.upsert import replay_upserts
from paddock.plans import reports
from paddock.plans.conform import CONFORM, FACT_KEYS
from paddock.plans.ingest import load_feed
from paddock.sources.feeds import FEEDS

# The key the repeated-key audit checks in each raw feed.
AUDIT_KEYS = {
    "circuits": ("circuitId",),
    "races": ("raceId",),
    "constructors": ("constructorId",),
    "drivers": ("driverId",),
    "results": ("resultId",),
    "pit_stops": ("raceId", "driverId", "stop"),
    "lap_times": ("raceId", "driverId", "lap"),
    "qualifying": ("qualifyId",),
}


def repeated_keys(raw_batch: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Key values held by more than one row (NULLs equal NULLs), with their row counts."""
    return (raw_batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1))


def repeated_results(raw_batch: DataFrame) -> DataFrame:
    """Race and driver pairs sent more than once in one results batch."""
    out = repeated_keys(raw_batch, ("raceId", "driverId"))
    return out.select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "rows") \
        .orderBy(F.col("race_id").desc())


def repeated_feed_keys(raw_batch: DataFrame, feed: str) -> DataFrame:
    """Repeated keys of one feed's batch, the key written as text parts joined by ``|``."""
    keys = AUDIT_KEYS[feed]
    parts = [F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys]
    return repeated_keys(raw_batch, keys).select(
        F.lit(feed).alias("feed"), F.concat_ws("|", *parts).alias("key_value"), "rows")


def rows_per(df: DataFrame, key: str) -> DataFrame:
    """Rows per value of ``key``, highest key first."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("rows")).orderBy(F.col(key).desc())


def batch_inventory(raw: DataFrame, feed: str) -> DataFrame:
    """Rows and distinct rows per batch of one feed.  Two aggregations: the first groups whole
    rows (combined map-side, NULLs equal), the second adds up per batch."""
    cols = raw.columns
    per_row = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.groupBy("file_date").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    ).select(F.lit(feed).alias("feed"), "file_date", "rows", "distinct_rows")


def merge_counts(source: DataFrame, target: DataFrame) -> DataFrame:
    """One row: the merge source's row count and the target's, in one aggregation."""
    tagged = source.select(F.lit(1).alias("s"), F.lit(0).alias("t")).unionByName(
        target.select(F.lit(0).alias("s"), F.lit(1).alias("t")))
    return tagged.agg(F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("source_rows"),
                      F.coalesce(F.sum("t"), F.lit(0)).cast("bigint").alias("target_rows"))


def _member(df: DataFrame, ids: DataFrame, df_key: str, id_key: str, flag: str) -> DataFrame:
    """``df`` with a boolean ``flag``: does ``df_key`` occur among ``ids``?  A left join to the
    distinct ids, so the row count of ``df`` is unchanged."""
    known = ids.select(F.col(id_key).alias("_id")).where(F.col("_id").isNotNull()).distinct() \
        .withColumn(flag, F.lit(True))
    return df.join(known, df[df_key] == known["_id"], "left").drop("_id") \
        .withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def validate_results(raw_batch: DataFrame, races: DataFrame, drivers: DataFrame,
                     constructors: DataFrame) -> DataFrame:
    """One row per (raw results row, broken rule) of a batch, before loading it.

    Rules: ``null_driver``, ``unknown_race``, ``unknown_driver`` (a non-NULL id not in the
    drivers snapshot), ``unknown_constructor`` (NULL or unknown), ``bad_position`` (neither the
    null marker nor digits only) and ``repeated`` (not the lowest ``resultId`` of its race and
    driver; of identical rows all but one are repeated).  The snapshots are the raw rows of the
    same batch.
    """
    w = Window.partitionBy("raceId", "driverId").orderBy(F.col("resultId").asc())
    df = raw_batch.withColumn("_n", F.row_number().over(w))
    df = _member(df, races, "raceId", "raceId", "_race")
    df = _member(df, drivers, "driverId", "driverId", "_driver")
    df = _member(df, constructors, "constructorId", "constructorId", "_team")
    pos = F.col("position")
    good_position = (pos == F.lit(NULL_MARKER)) | pos.rlike(DIGITS_PATTERN)
    rules: list[tuple[str, Column]] = [
        ("null_driver", F.col("driverId").isNull()),
        ("unknown_race", ~F.col("_race")),
        ("unknown_driver", F.col("driverId").isNotNull() & ~F.col("_driver")),
        ("unknown_constructor", F.col("constructorId").isNull() | ~F.col("_team")),
        ("bad_position", ~F.coalesce(good_position, F.lit(False))),
        ("repeated", F.col("_n") > 1),
    ]
    broken = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    return df.select(
        F.col("resultId").alias("result_id"), F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"), F.explode(broken).alias("rule"))


def quarantine_and_load(layers, feeds, file_date: str, data_source: str = "") -> None:
    """Validate a results batch, replace its rows in the quarantine table (partitioned by
    batch), then load the batch as usual: quarantined rows are reported, not held back."""
    flagged = validate_results(feeds.batch("results", file_date), feeds.batch("races", file_date),
                               feeds.batch("drivers", file_date),
                               feeds.batch("constructors", file_date))
    layers.table("results_quarantine").replace_partitions(
        flagged.withColumn("file_date", F.lit(file_date)))
    load_feed(layers, feeds, "results", file_date, data_source)


def unmatched_results(results: DataFrame, races: DataFrame, circuits: DataFrame,
                      drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """Processed results rows the reporting joins drop, with the first missing match in the
    order race, circuit, driver, constructor.  Inputs are processed tables of one batch."""
    r = races.select(F.col("race_id").alias("_rid"), F.col("circuit_id").alias("_cid")) \
        .dropDuplicates(["_rid"])
    df = results.join(r, results["race_id"] == r["_rid"], "left")
    df = _member(df, circuits, "_cid", "circuit_id", "_circuit")
    df = _member(df, drivers, "driver_id", "driver_id", "_driver")
    df = _member(df, constructors, "constructor_id", "constructor_id", "_team")
    missing = (F.when(F.col("_rid").isNull(), F.lit("race"))
               .when(~F.col("_circuit"), F.lit("circuit"))
               .when(~F.col("_driver"), F.lit("driver"))
               .when(~F.col("_team"), F.lit("constructor")))
    return df.select("result_id", "race_id", "driver_id", missing.alias("missing")) \
        .where(F.col("missing").isNotNull())


def _as_text(c: Column, type_name: str) -> Column:
    """A value as text: dates ``yyyy-MM-dd``, numbers in plain decimal form."""
    if type_name in ("double", "float"):
        plain = c.cast("decimal(38,12)").cast("string")
        plain = F.regexp_replace(F.regexp_replace(plain, r"0+$", ""), r"\.$", "")
        return F.when(c.isNull(), F.lit(None)).otherwise(plain)
    if type_name == "date":
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def _long_form(snapshot: DataFrame, feed: str) -> DataFrame:
    """One row per (id, column, value as text) of a raw snapshot, exact repeats once."""
    spec = FEEDS[feed]
    id_col = spec.id_column
    pairs = []
    for f in spec.schema.fields:
        if f.name == id_col:
            continue
        if f.name == "name" and feed == "drivers":
            pairs += [("name.forename", F.col("name.forename")), ("name.surname", F.col("name.surname"))]
        else:
            pairs.append((f.name, _as_text(F.col(f.name), f.dataType.simpleString())))
    df = snapshot.drop("file_date").dropDuplicates()
    entries = F.array(*[F.struct(F.lit(n).alias("column"), v.alias("value")) for n, v in pairs])
    return df.select(F.col(id_col).alias("id"), F.inline(entries))


def dimension_changes(old: DataFrame, new: DataFrame, feed: str) -> DataFrame:
    """Per (id, column), values that differ between two snapshots of a dimension feed (NULLs
    equal NULLs, text compared exactly); an id in one snapshot only gives one ``*`` row."""
    id_col = FEEDS[feed].id_column
    a_ids = old.select(F.col(id_col).alias("id")).distinct().withColumn("_a", F.lit(True))
    b_ids = new.select(F.col(id_col).alias("id")).distinct().withColumn("_b", F.lit(True))
    ids = a_ids.join(b_ids, "id", "full_outer")
    one_side = ids.where(F.col("_a").isNull() | F.col("_b").isNull()).select(
        "id", F.lit("*").alias("column"), F.lit(None).cast("string").alias("old_value"),
        F.lit(None).cast("string").alias("new_value"))
    a = _long_form(old, feed).withColumnRenamed("value", "old_value")
    b = _long_form(new, feed).withColumnRenamed("value", "new_value")
    changed = a.join(b, ["id", "column"]).where(~F.col("old_value").eqNullSafe(F.col("new_value")))
    return changed.select("id", "column", "old_value", "new_value").unionByName(one_side)


def late_corrections(raw_results: DataFrame, file_date: str) -> DataFrame:
    """Rows kept from batch ``file_date`` whose (result_id, race_id) was already stored from an
    earlier batch, with points and positions before and after."""
    fd = F.col("file_date")
    before = replay_upserts(CONFORM["results"](raw_results.where(fd < F.lit(file_date))),
                            FACT_KEYS["results"])
    batch = CONFORM["results"](raw_results.where(fd == F.lit(file_date)))
    old = before.select("result_id", "race_id", F.col("file_date").alias("previous_file_date"),
                        F.col("points").alias("points_before"),
                        F.col("position").alias("position_before"))
    new = batch.select("result_id", "race_id", F.col("points").alias("points_after"),
                       F.col("position").alias("position_after"))
    return new.join(old, ["result_id", "race_id"]).select(
        "result_id", "race_id", "previous_file_date", "points_before", "points_after",
        "position_before", "position_after")


# --------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw feed tables as views named after the feeds).  Single-batch
# audits look at the first batch; the late-corrections audit at the last.  Tests compare the
# functions above with these statements.

FIRST_BATCH_SQL = "(SELECT min(file_date) FROM races)"


def _repeated_key_sql(feed: str, keys: tuple[str, ...]) -> str:
    parts = ", ".join(f"COALESCE(CAST({k} AS VARCHAR), '')" for k in keys)
    group = ", ".join(keys)
    return (f"SELECT '{feed}' AS feed, concat_ws('|', {parts}) AS key_value, count(*) AS rows "
            f"FROM {feed} WHERE file_date = {FIRST_BATCH_SQL} GROUP BY {group} HAVING count(*) > 1")


def _inventory_sql(feed: str) -> str:
    return (f"SELECT '{feed}' AS feed, file_date, sum(n) AS rows, count(*) AS distinct_rows "
            f"FROM (SELECT *, count(*) AS n FROM {feed} GROUP BY ALL) GROUP BY file_date")


AUDIT_REPEATED_RESULTS_SQL = f"""
SELECT raceId AS race_id, driverId AS driver_id, count(*) AS rows
FROM results WHERE file_date = {FIRST_BATCH_SQL}
GROUP BY raceId, driverId HAVING count(*) > 1
ORDER BY race_id DESC
"""

AUDIT_REPEATED_KEYS_SQL = "\nUNION ALL\n".join(
    _repeated_key_sql(feed, keys) for feed, keys in AUDIT_KEYS.items())

AUDIT_BATCH_INVENTORY_SQL = "\nUNION ALL\n".join(
    _inventory_sql(feed) for feed in ("circuits", "races", "constructors", "drivers", "results",
                                      "pit_stops", "lap_times", "qualifying"))

AUDIT_ROWS_PER_RACE_SQL = reports.with_report_state(
    "SELECT race_id, count(*) AS rows FROM race_results GROUP BY race_id ORDER BY race_id DESC")

AUDIT_ROWS_PER_SEASON_SQL = reports.with_report_state(
    "SELECT race_year, count(*) AS rows FROM driver_standings GROUP BY race_year "
    "ORDER BY race_year DESC")

AUDIT_MERGE_COUNTS_SQL = reports.with_report_state(f"""
SELECT (SELECT count(*) FROM calculated_sources
        WHERE file_date = {reports.LAST_BATCH_SQL}) AS source_rows,
       (SELECT count(*) FROM calculated_race_results) AS target_rows
""")

VALIDATE_RESULTS_BATCH_SQL = f"""
WITH b AS (
  SELECT *, row_number() OVER (PARTITION BY raceId, driverId ORDER BY resultId) AS n
  FROM results WHERE file_date = {FIRST_BATCH_SQL}
), flagged AS (
  SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, constructorId, position, n,
         EXISTS (SELECT 1 FROM races x WHERE x.file_date = {FIRST_BATCH_SQL} AND x.raceId = b.raceId) AS known_race,
         EXISTS (SELECT 1 FROM drivers x WHERE x.file_date = {FIRST_BATCH_SQL} AND x.driverId = b.driverId) AS known_driver,
         EXISTS (SELECT 1 FROM constructors x WHERE x.file_date = {FIRST_BATCH_SQL}
                 AND x.constructorId = b.constructorId) AS known_team
  FROM b
)
SELECT result_id, race_id, driver_id, 'null_driver' AS rule FROM flagged WHERE driver_id IS NULL
UNION ALL SELECT result_id, race_id, driver_id, 'unknown_race' FROM flagged WHERE NOT known_race
UNION ALL SELECT result_id, race_id, driver_id, 'unknown_driver' FROM flagged
  WHERE driver_id IS NOT NULL AND NOT known_driver
UNION ALL SELECT result_id, race_id, driver_id, 'unknown_constructor' FROM flagged
  WHERE constructorId IS NULL OR NOT known_team
UNION ALL SELECT result_id, race_id, driver_id, 'bad_position' FROM flagged
  WHERE position IS NULL OR NOT (position = '\\N' OR regexp_full_match(position, '[0-9]+'))
UNION ALL SELECT result_id, race_id, driver_id, 'repeated' FROM flagged WHERE n > 1
"""

AUDIT_UNMATCHED_RESULTS_SQL = reports.with_report_state(f"""
, batch AS (SELECT * FROM results_batches WHERE file_date = {FIRST_BATCH_SQL})
SELECT * FROM (
  SELECT r.result_id, r.race_id, r.driver_id,
         CASE WHEN ra.race_id IS NULL THEN 'race'
              WHEN NOT EXISTS (SELECT 1 FROM circuits_batches c
                               WHERE c.file_date = r.file_date AND c.circuit_id = ra.circuit_id) THEN 'circuit'
              WHEN NOT EXISTS (SELECT 1 FROM drivers_batches d
                               WHERE d.file_date = r.file_date AND d.driver_id = r.driver_id) THEN 'driver'
              WHEN NOT EXISTS (SELECT 1 FROM constructors_batches t
                               WHERE t.file_date = r.file_date AND t.constructor_id = r.constructor_id)
                   THEN 'constructor'
         END AS missing
  FROM batch r
  LEFT JOIN races_batches ra ON ra.race_id = r.race_id AND ra.file_date = r.file_date
) WHERE missing IS NOT NULL
""")


def _snapshot_values_sql(feed: str, alias: str) -> str:
    spec = FEEDS[feed]
    parts = []
    for f in spec.schema.fields:
        if f.name == spec.id_column:
            continue
        t = f.dataType.simpleString()
        if f.name == "name" and feed == "drivers":
            parts += [("name.forename", "name.forename"), ("name.surname", "name.surname")]
        elif t == "double":
            parts.append((f.name, f"rtrim(rtrim(CAST(CAST({f.name} AS DECIMAL(38,12)) AS VARCHAR), '0'), '.')"))
        elif t == "date":
            parts.append((f.name, f"strftime({f.name}, '%Y-%m-%d')"))
        elif t == "string":
            parts.append((f.name, f.name))
        else:
            parts.append((f.name, f"CAST({f.name} AS VARCHAR)"))
    return "\nUNION ALL ".join(
        f"SELECT {spec.id_column} AS id, '{c}' AS col, {e} AS val FROM {alias}" for c, e in parts)


def dimension_changes_sql(feed: str) -> str:
    """Reference SQL of :func:`dimension_changes` for ``feed``, first batch against last."""
    id_col = FEEDS[feed].id_column
    return f"""
WITH a AS (SELECT DISTINCT * EXCLUDE (file_date) FROM {feed} WHERE file_date = {FIRST_BATCH_SQL}),
b AS (SELECT DISTINCT * EXCLUDE (file_date) FROM {feed}
      WHERE file_date = {reports.LAST_BATCH_SQL}),
la AS ({_snapshot_values_sql(feed, "a")}),
lb AS ({_snapshot_values_sql(feed, "b")})
SELECT la.id, la.col AS "column", la.val AS old_value, lb.val AS new_value
FROM la JOIN lb ON la.id = lb.id AND la.col = lb.col
WHERE la.val IS DISTINCT FROM lb.val
UNION ALL
SELECT COALESCE(x.id, y.id) AS id, '*' AS "column", NULL AS old_value, NULL AS new_value
FROM (SELECT DISTINCT {id_col} AS id FROM a) x FULL JOIN (SELECT DISTINCT {id_col} AS id FROM b) y
  ON x.id = y.id
WHERE x.id IS NULL OR y.id IS NULL
"""


AUDIT_DIMENSION_CHANGES_SQL = dimension_changes_sql("constructors")
DRIVER_CHANGES_SQL = dimension_changes_sql("drivers")
CIRCUIT_CHANGES_SQL = dimension_changes_sql("circuits")

AUDIT_LATE_CORRECTIONS_SQL = reports.with_report_state(f"""
, before AS (
  SELECT * FROM (SELECT *, max(file_date) OVER (PARTITION BY result_id, race_id) AS latest
                 FROM results_batches WHERE file_date < {reports.LAST_BATCH_SQL})
  WHERE file_date = latest
), batch AS (SELECT * FROM results_batches WHERE file_date = {reports.LAST_BATCH_SQL})
SELECT n.result_id, n.race_id, o.file_date AS previous_file_date, o.points AS points_before,
       n.points AS points_after, o.position AS position_before, n.position AS position_after
FROM batch n JOIN before o ON o.result_id = n.result_id AND o.race_id = n.race_id
""")
