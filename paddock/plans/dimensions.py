"""The history of the snapshot feeds: versions of each row with the dates they were valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.columns import join_name
from paddock.sources.feeds import FEEDS, SNAPSHOT_FEEDS


def versions(snapshots: DataFrame, feed: str) -> DataFrame:
    """The versions of each id in a feed whose every batch is a whole snapshot.

    A version is a run of consecutive snapshots with the same row: the number of a snapshot less the
    row's rank among its own snapshots is the same all through a run.  Adds ``version`` (from 1),
    ``valid_from`` and ``valid_to``, the first snapshot after the version, null for current ones.
    """
    columns = FEEDS[feed].schema.fieldNames()
    number = Window.orderBy("file_date")  # one row per snapshot
    dates = snapshots.select("file_date").distinct().select(
        "file_date", F.row_number().over(number).alias("_at"), F.lead("file_date").over(number).alias("_next"))
    rows = snapshots.select(*columns, "file_date").distinct().join(dates, "file_date")
    run = F.col("_at") - F.row_number().over(Window.partitionBy(*columns).orderBy("_at"))
    runs = rows.withColumn("_run", run).groupBy(*columns, "_run").agg(
        F.min("file_date").alias("valid_from"), F.max_by("_next", "_at").alias("valid_to"))
    nth = F.row_number().over(Window.partitionBy(columns[0]).orderBy("valid_from"))
    return runs.select(*columns, nth.cast("int").alias("version"), "valid_from", "valid_to")


def write_histories(feeds, root: str) -> None:
    """Store the history of every snapshot feed as ``<root>/<feed>_history``."""
    for feed in SNAPSHOT_FEEDS:
        versions(feeds.all(feed), feed).write.mode("overwrite").parquet(f"{root}/{feed}_history")


def dimension_history(spark, root: str) -> DataFrame:
    """All stored histories in one table: the feed, the id, its versions and how it was named."""
    parts = []
    for feed in SNAPSHOT_FEEDS:
        name = join_name("name.forename", "name.surname") if feed == "drivers" else F.col("name")
        parts.append(spark.read.parquet(f"{root}/{feed}_history").select(
            F.lit(feed).alias("feed"), F.col(FEEDS[feed].id_column).alias("id"), "version",
            "valid_from", "valid_to", name.alias("name")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Reference SQL (DuckDB, over the raw feed tables as views): a version starts where the snapshot
# before does not hold the same row.


def _versions_sql(feed: str) -> str:
    columns = ", ".join(FEEDS[feed].schema.fieldNames())
    name = "name.forename || ' ' || name.surname" if feed == "drivers" else "name"
    return f"""
SELECT '{feed}' AS feed, id, CAST(row_number() OVER (PARTITION BY id ORDER BY valid_from) AS INTEGER)
         AS version, valid_from,
       (SELECT min(file_date) FROM {feed} d WHERE d.file_date > valid_last) AS valid_to, name
FROM (
  SELECT {FEEDS[feed].id_column} AS id, min(file_date) AS valid_from, max(file_date) AS valid_last,
         any_value({name}) AS name
  FROM (SELECT *, sum(starts) OVER (PARTITION BY {FEEDS[feed].id_column} ORDER BY file_date) AS run
        FROM (SELECT *, CASE WHEN lag(row({columns}, batch_no)) OVER (PARTITION BY {FEEDS[feed].id_column}
                                      ORDER BY file_date) IS NOT DISTINCT FROM row({columns}, batch_no - 1)
                        THEN 0 ELSE 1 END AS starts
              FROM (SELECT DISTINCT {columns}, file_date, dense_rank() OVER (ORDER BY file_date)
                           AS batch_no
                    FROM {feed})))
  GROUP BY {FEEDS[feed].id_column}, run)"""


DIMENSION_HISTORY_SQL = "\nUNION ALL".join(_versions_sql(feed) for feed in SNAPSHOT_FEEDS)
