"""The processed and presentation layers: where each table lives, its types and partitioning.

A layer is a storage root plus a catalog database located there.  Jobs address tables by path,
so they work the same with or without a metastore; :meth:`Layers.prepare` also creates the two
databases, and :meth:`Layers.register` names the stored tables in them so they can be queried
by name.
"""

from __future__ import annotations

import datetime as _dt
import json
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from paddock.operators.tables import (
    RACE_BUCKET, StoredTable, folder_names, path_exists, read_text, write_text)
from paddock.plans.conform import FACT_KEYS

_LINEAGE = "data_source string, file_date string, ingestion_date timestamp"

PROCESSED_DDL = {
    "circuits": "circuit_id bigint, circuit_ref string, name string, location string, "
                "country string, latitude double, longitude double, altitude int, " + _LINEAGE,
    "races": "race_id bigint, race_year int, round int, circuit_id bigint, name string, "
             "race_timestamp timestamp, " + _LINEAGE,
    "constructors": "constructor_id bigint, constructor_ref string, name string, "
                    "nationality string, " + _LINEAGE,
    "drivers": "driver_id bigint, driver_ref string, number int, code string, name string, "
               "dob date, nationality string, " + _LINEAGE,
    "results": "result_id bigint, race_id bigint, driver_id bigint, constructor_id bigint, "
               "number int, grid int, position int, position_text string, position_order int, "
               "points double, laps int, time string, milliseconds bigint, fastest_lap int, "
               "rank int, fastest_lap_time string, fastest_lap_speed double, " + _LINEAGE,
    "pit_stops": "race_id bigint, driver_id bigint, stop string, lap int, time string, "
                 "duration string, milliseconds int, " + _LINEAGE,
    "lap_times": "race_id bigint, driver_id bigint, lap int, position int, time string, "
                 "milliseconds int, " + _LINEAGE,
    "qualifying": "qualify_id bigint, race_id bigint, driver_id bigint, constructor_id bigint, "
                  "number int, position int, q1 string, q2 string, q3 string, " + _LINEAGE,
}

RACE_RESULTS_COLUMNS = (
    "race_id bigint, race_year int, race_name string, race_date timestamp, "
    "circuit_location string, driver_name string, driver_number int, driver_nationality string, "
    "grid int, fastest_lap int, race_time string, points double, position int, team string, "
    "file_date string"
)
DRIVER_STANDINGS_DDL = ("race_year int, driver_name string, total_points double, wins bigint, "
                        "nationality string, rank int")
CONSTRUCTOR_STANDINGS_DDL = "race_year int, team string, total_points double, wins bigint, rank int"
CALCULATED_COLUMNS = ("race_year int, team_name string, driver_id bigint, driver_name string, "
                      "race_id bigint, position int, points int, calculated_points int")

PRESENTATION_DDL = {
    "race_results": RACE_RESULTS_COLUMNS + ", created_date timestamp",
    "driver_standings": DRIVER_STANDINGS_DDL,
    "constructor_standings": CONSTRUCTOR_STANDINGS_DDL,
    "driver_standings_batch_scope": DRIVER_STANDINGS_DDL,
    "constructor_standings_batch_scope": CONSTRUCTOR_STANDINGS_DDL,
    "calculated_race_results": CALCULATED_COLUMNS + ", created_date timestamp, updated_date timestamp",
    "results_quarantine": "result_id bigint, race_id bigint, driver_id bigint, rule string, "
                          "file_date string",
}

PARTITIONING = {
    "races": "race_year",
    "results": RACE_BUCKET,
    "pit_stops": RACE_BUCKET,
    "lap_times": RACE_BUCKET,
    "qualifying": RACE_BUCKET,
    "race_results": RACE_BUCKET,
    "calculated_race_results": RACE_BUCKET,
    "driver_standings": "race_year",
    "constructor_standings": "race_year",
    "driver_standings_batch_scope": "race_year",
    "constructor_standings_batch_scope": "race_year",
    "results_quarantine": "file_date",
}

RACE_RESULTS_KEYS = ("driver_name", "race_id")
CALCULATED_KEYS = ("driver_id", "race_id")
# Merge keys of the tables that can gather upserts.
UPSERT_KEYS = {**FACT_KEYS, "race_results": RACE_RESULTS_KEYS, "calculated_race_results": CALCULATED_KEYS}

# The four snapshot tables, the four fact tables and the four reports of one history load.
HISTORY_TABLES = (
    "circuits", "races", "constructors", "drivers", "results", "pit_stops", "lap_times",
    "qualifying", "race_results", "driver_standings", "constructor_standings",
    "calculated_race_results",
)


def schema_of(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def load_time_now() -> _dt.datetime:
    """The current UTC time to the microsecond, as a batch's load time: two loads never share one."""
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


class Layers:
    """Table locations under one root: ``<root>/processed/<table>`` and
    ``<root>/presentation/<table>``.

    ``bucket_width`` is the number of consecutive race ids that share a partition of the
    race-keyed tables, about as many as a batch brings new.
    """

    def __init__(self, spark: SparkSession, root: str, bucket_width: int = 100,
                 processed_db: str = "f1_processed", presentation_db: str = "f1_presentation"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.bucket_width = bucket_width
        self.processed_db = processed_db
        self.presentation_db = presentation_db
        self.gather = False

    @contextmanager
    def gathering(self) -> Iterator[None]:
        """Inside, upserts are kept beside the tables, for loads of many batches.  Reads through
        :meth:`table` include them; :meth:`take_in` or :meth:`register` puts them into the tables."""
        self.gather = True
        try:
            yield
        finally:
            self.gather = False

    def take_in(self) -> None:
        """Put all gathered upserts into their tables."""
        tables = [self.table(name) for name in UPSERT_KEYS]
        with ThreadPoolExecutor(max_workers=len(tables)) as pool:
            for done in [pool.submit(table.take_in) for table in tables]:
                done.result()

    @property
    def processed_root(self) -> str:
        return f"{self.root}/processed"

    @property
    def presentation_root(self) -> str:
        return f"{self.root}/presentation"

    def table(self, name: str) -> StoredTable:
        if name in PROCESSED_DDL:
            path, ddl = f"{self.processed_root}/{name}", PROCESSED_DDL[name]
        elif name in PRESENTATION_DDL:
            path, ddl = f"{self.presentation_root}/{name}", PRESENTATION_DDL[name]
        else:
            raise KeyError(f"unknown table {name!r}")
        return StoredTable(self.spark, name, path, schema_of(ddl), PARTITIONING.get(name),
                           self.bucket_width, UPSERT_KEYS.get(name, ()), self.gather and name in UPSERT_KEYS)

    def prepare(self, reset: bool = False) -> None:
        """Create both databases at their locations if missing; with ``reset``, also drop this
        library's tables with all their rows, for a full reload.

        Tables are external (registered over their paths), so their catalog entries are dropped and
        their files overwritten with empty tables.  Progress notes from before no longer count.  The
        databases stay: dropping one can delete its location.
        """
        for db, loc, names in ((self.processed_db, self.processed_root, PROCESSED_DDL),
                               (self.presentation_db, self.presentation_root, PRESENTATION_DDL)):
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{loc}'")
            for name in names if reset else ():
                self.spark.sql(f"DROP TABLE IF EXISTS `{db}`.`{name}`")
                table = self.table(name)
                if table.exists():
                    table.finish_rewrites()
                    table.replace(self.spark.createDataFrame([], table.schema))
        if reset and path_exists(self.spark, f"{self.root}/_progress"):
            write_text(self.spark, f"{self.root}/_progress/reset", load_time_now().isoformat())

    def note(self, name: str, value: str = "") -> None:
        """Keep a small note beside the layers, with the current time."""
        write_text(self.spark, f"{self.root}/_progress/{name}",
                   json.dumps({"time": load_time_now().isoformat(), "value": value}))

    def notes(self, ending: str) -> list[str]:
        """The values of all notes whose names end so, but for those from before the last reset."""
        folder = f"{self.root}/_progress"
        names = folder_names(self.spark, folder)
        since = read_text(self.spark, f"{folder}/reset") if "reset" in names else ""
        found = [json.loads(read_text(self.spark, f"{folder}/{x}")) for x in names if x.endswith(ending)]
        return [x["value"] for x in found if x["time"] > since]

    def _seasons_note(self, file_date: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
            f"{self.root}/_progress/{file_date}.seasons")
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def note_seasons(self, file_date: str, seasons: set) -> None:
        """Keep the seasons of the report rows that a batch is about to replace."""
        path, fs = self._seasons_note(file_date)
        out = fs.create(path, True)
        out.write(bytearray(json.dumps(list(seasons)).encode("ascii")))
        out.close()

    def has_noted_seasons(self, file_date: str) -> bool:
        """Whether the batch was applied before, if only in part."""
        path, fs = self._seasons_note(file_date)
        return bool(fs.exists(path))

    def noted_seasons(self, file_date: str) -> set:
        """The seasons noted when the batch was first applied; none if it never was."""
        path, fs = self._seasons_note(file_date)
        if not fs.exists(path):
            return set()
        source = fs.open(path)
        text = bytes(source.readNBytes(fs.getFileStatus(path).getLen()))
        source.close()
        return set(json.loads(text or b"[]"))

    def register(self, names: tuple[str, ...] = HISTORY_TABLES) -> None:
        """Name the stored tables in the catalog: external tables over their paths, with their
        partition column, and partitions discovered from the folders."""
        self.take_in()
        for name in names:
            t = self.table(name)
            if not t.exists():
                continue
            db = self.processed_db if name in PROCESSED_DDL else self.presentation_db
            full = f"`{db}`.`{name}`"
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in t._storage_schema().fields)
            parts = f" PARTITIONED BY (`{t.partition_by}`)" if t.partition_by else ""
            self.spark.sql(f"DROP TABLE IF EXISTS {full}")
            self.spark.sql(f"CREATE TABLE {full} ({cols}) USING parquet{parts} LOCATION '{t.path}'")
            if t.partition_by is not None:
                self.spark.sql(f"ALTER TABLE {full} RECOVER PARTITIONS")
