"""Stored tables addressed by path: typed reads, full replaces and partition replaces.

Parquet tables here have no transaction log, so the only in-place update Spark offers is to
replace whole partitions.  ``partitionOverwriteMode=dynamic`` replaces exactly the partitions a
write produces and leaves the others alone, which is what an upsert needs.  Reads always pass
the declared schema: partition discovery would otherwise re-infer partition column types.

Race-keyed tables are partitioned by ``race_bucket = race_id div width mod 32`` rather than by race:
one folder per race makes thousands of tiny files, while ranges of ids keep a weekly batch,
whose races have neighbouring ids, inside a few partitions.  The ranges are dealt out to a fixed
number of partitions, so that a longer calendar makes them larger, not more.  The bucket is a storage
detail and never appears in what :meth:`StoredTable.read` returns.

Replacing several partitions is not one step, so a job that is stopped in between could leave some of
them missing.  The new partitions are therefore written beside the table first, with a note of what
they replace, and copied in from there; the next writer finishes a copy that was stopped.

A table that gathers upserts keeps the rows of each beside it, as one small write.  Reads put them in
place of the stored rows with the same keys, and :meth:`StoredTable.take_in` rewrites the table once for
all of them.  Where a batch may have to be applied again from the state before it, that is also when the
rows which it replaced are saved: looking them up batch by batch would read the whole table each time.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from paddock.operators.replay import any_null, replay_upserts

RACE_BUCKET = "race_bucket"
#: Partitions of a race-keyed table.
BUCKETS = 32
#: Bytes of input files for each task that sorts a whole history, so that its rows fit in memory.
HISTORY_PART = 8 << 20


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def largest_file(spark: SparkSession, path: str) -> int:
    """Bytes of the largest file at a path, which may be a file, a folder or a pattern."""
    p, fs = _hadoop_path(spark, path)
    return max((x.getLen() for found in fs.globStatus(p) or () for x in fs.listStatus(found.getPath())),
               default=0)


def input_bytes(df: DataFrame) -> int:
    """Bytes of the files that ``df`` reads."""
    found = [_hadoop_path(df.sparkSession, x) for x in df.inputFiles()]
    return sum(fs.getFileStatus(p).getLen() for p, fs in found)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file; it appears whole or not at all."""
    p, fs = _hadoop_path(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_text(spark: SparkSession, path: str) -> str:
    p, fs = _hadoop_path(spark, path)
    source = fs.open(p)
    text = bytes(source.readAllBytes()).decode("utf-8")
    source.close()
    return text


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder, in order; none if it does not exist."""
    p, fs = _hadoop_path(spark, path)
    return sorted(x.getPath().getName() for x in fs.listStatus(p)) if fs.exists(p) else []


@dataclass
class StoredTable:
    """A Parquet table at ``path`` with a fixed schema and an optional partition column.

    ``partition_by`` names a column of ``schema`` (such as ``race_year``) or ``race_bucket``,
    a helper derived from ``race_id`` with ``bucket_width``.  With ``gather``, upserts on ``keys`` are
    kept beside the table for now.
    """

    spark: SparkSession
    name: str
    path: str
    schema: StructType
    partition_by: str | None = None
    bucket_width: int = 100
    keys: tuple[str, ...] = ()
    gather: bool = False

    # -- layout ---------------------------------------------------------------------------

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def helper_partition(self) -> bool:
        return self.partition_by == RACE_BUCKET

    def partition_value(self, race: str = "race_id") -> Column:
        """The partition column as an expression over the table's own columns."""
        if self.helper_partition:
            block = F.floor(F.col(race) / F.lit(self.bucket_width)).cast("bigint")
            return F.pmod(block, F.lit(BUCKETS)).cast("bigint")
        return F.col(self.partition_by)

    def _storage_schema(self) -> StructType:
        if self.helper_partition:
            return StructType(self.schema.fields + [StructField(RACE_BUCKET, LongType(), True)])
        return self.schema

    # -- reads ----------------------------------------------------------------------------

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """The table in its declared column order; an absent table reads as empty."""
        if not self.exists():
            return self.spark.createDataFrame([], self.schema)
        return self.read_stored().select(*self.columns)

    def read_stored(self) -> DataFrame:
        """The table with its partition column, for jobs that rewrite partitions."""
        columns = self._storage_schema().fieldNames()
        df = self.spark.read.schema(self._storage_schema()).parquet(self.path).select(*columns)
        newer = self._aside()
        if newer is None:
            return df
        kept = df.join(newer.select(*self.keys).distinct(), list(self.keys), "left_anti")
        return kept.select(*columns).unionByName(newer.select(*columns))

    def touched_partitions(self, df: DataFrame) -> list | None:
        """Distinct partition values ``df`` would write; None for a table without partitions.
        One small aggregate: there are no more values than the table has folders."""
        if self.partition_by is None:
            return None
        return [r[0] for r in df.select(self.partition_value().alias("_p")).distinct().collect()]

    def read_partitions(self, values: list | None) -> DataFrame:
        """Stored rows of the listed partitions; the filter prunes folders at planning time."""
        df = self.read_stored()
        if values is None or self.partition_by is None:
            return df
        part = F.col(RACE_BUCKET) if self.helper_partition else F.col(self.partition_by)
        non_null = [v for v in values if v is not None]
        cond = part.isin(non_null) if non_null else F.lit(False)
        if len(non_null) < len(values):
            cond = cond | part.isNull()
        return df.where(cond)

    # -- writes ---------------------------------------------------------------------------

    def deal_out(self, raw: DataFrame) -> DataFrame:
        """Raw facts of a race-keyed table with their partition, dealt out in ranges of partition and race.

        Each task then has whole races of few partitions: one shuffle serves repeats, upserts and files."""
        ranges = [RACE_BUCKET, "raceId"]
        raw = raw.select(self.partition_value("raceId").alias(RACE_BUCKET), "*")
        parts = input_bytes(raw) // HISTORY_PART
        if parts > self.spark.sparkContext.defaultParallelism:
            return raw.repartitionByRange(parts, *ranges)
        return raw.repartitionByRange(*ranges)

    def _prepare(self, df: DataFrame, sort_by: list[str] | None, dealt_out: bool = False) -> DataFrame:
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])
        if self.partition_by is None:
            out = df
        else:
            if self.helper_partition:
                df = df.withColumn(RACE_BUCKET, self.partition_value())
            # Rebalance by partition: adaptive execution splits a hot partition over several
            # tasks and merges small ones, so file sizes stay even at any skew.
            out = df if dealt_out else df.hint("rebalance", self.partition_by)
        if sort_by:
            # Files are written partition by partition: in any other order, Spark would sort again.
            first = [self.partition_by] if self.partition_by else []
            out = out.sortWithinPartitions(*first, *sort_by)
        return out

    def replace(self, df: DataFrame, sort_by: list[str] | None = None, dealt_out: bool = False) -> None:
        """Replace the whole table, dropping partitions absent from ``df``.  ``dealt_out`` says that
        the rows come from :meth:`deal_out`.

        ``df`` must not read this table: a full overwrite deletes the files before the job
        reads them.  Use :meth:`replace_partitions` to rewrite a table from itself.
        """
        writer = self._prepare(df, sort_by, dealt_out).write.mode("overwrite").option(
            "partitionOverwriteMode", "static")
        if self.partition_by is not None:
            writer = writer.partitionBy(self.partition_by)
        writer.parquet(self.path)
        if self._loads():
            self._forget_aside()

    def replace_partitions(self, df: DataFrame, sort_by: list[str] | None = None,
                           values: list | None = None) -> None:
        """Replace the partitions that ``df`` holds rows for; others stay as they are.

        ``values`` lists partitions that ``df`` has all rows of, so that those without any become
        empty.  ``df`` may read this table, if :meth:`finish_rewrites` and :meth:`take_in` ran before it
        was defined.
        """
        if self.partition_by is None or not self.exists():
            return self.replace(df, sort_by)
        self.finish_rewrites()
        self.take_in()
        self._rewrite(df, sort_by, values)

    def _rewrite(self, df: DataFrame, sort_by: list[str] | None, values: list | None,
                 taken_in: bool = False) -> None:
        folder = f"{self._rewrites}/{uuid.uuid4().hex}"
        self._prepare(df, sort_by).write.partitionBy(self.partition_by).parquet(folder)
        full = {x.partition("=")[2] for x in folder_names(self.spark, folder)}
        names = ["__HIVE_DEFAULT_PARTITION__" if v is None else str(v) for v in values or ()]
        plan = {"sort_by": list(sort_by or ()), "empty": [x for x in names if x not in full],
                "taken_in": taken_in}
        write_text(self.spark, f"{folder}/_plan", json.dumps(plan))
        self._copy_in(folder, plan)
        path, fs = _hadoop_path(self.spark, folder)
        fs.delete(path, True)  # made above

    @property
    def _rewrites(self) -> str:
        return f"{self.path.rpartition('/')[0]}/_rewrites/{self.name}"

    def _copy_in(self, folder: str, plan: dict) -> None:
        rows = self.spark.read.schema(self._storage_schema()).parquet(folder)
        (rows.sortWithinPartitions(self.partition_by, *plan["sort_by"]).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(self.partition_by).parquet(self.path))
        inner = StructType([f for f in self._storage_schema() if f.name != self.partition_by])
        for name in plan["empty"]:
            if path_exists(self.spark, f"{self.path}/{self.partition_by}={name}"):
                self.spark.createDataFrame([], inner).write.mode("overwrite").parquet(
                    f"{self.path}/{self.partition_by}={name}")
        if plan.get("taken_in"):
            self._forget_aside()

    # -- gathered upserts -----------------------------------------------------------------

    @property
    def _aside_root(self) -> str:
        return f"{self.path.rpartition('/')[0]}/_gathered/{self.name}"

    def _loads(self) -> list[str]:
        """Folders of the upserts kept beside the table that were written whole."""
        return [f"{self._aside_root}/{x}" for x in folder_names(self.spark, self._aside_root)
                if x.startswith("load=") and path_exists(self.spark, f"{self._aside_root}/{x}/_SUCCESS")]

    def _aside(self) -> DataFrame | None:
        """What is left of the upserts kept beside the table, None without any."""
        rows = self._aside_rows()
        if rows is None:
            return None
        rows = replay_upserts(rows, self.keys, "load").drop("load")
        return rows.withColumn(RACE_BUCKET, self.partition_value()) if self.helper_partition else rows

    def _aside_rows(self) -> DataFrame | None:
        """All rows kept beside the table, numbered by ``load``."""
        loads = self._loads()
        if not loads:
            return None
        return (self.spark.read.schema(StructType([*self.schema.fields, StructField("load", LongType())]))
                .option("basePath", self._aside_root).parquet(*loads))

    def keep_aside(self, df: DataFrame, undo: bool = False) -> None:
        """Upsert ``df``, of one batch, by writing it beside the table.

        Once the upserts kept there outgrow the table, it takes them in, so reads stay cheap.  With
        ``undo``, :meth:`replaced_by` can tell later which rows the batch replaced."""
        if undo and not path_exists(self.spark, f"{self._aside_root}/_undo"):
            write_text(self.spark, f"{self._aside_root}/_undo", "")
        last = max([int(x.rpartition("=")[2]) for x in self._loads()], default=0)
        rows = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])
        rows.write.mode("overwrite").parquet(f"{self._aside_root}/load={last + 1:06d}")
        sizes = [fs.getContentSummary(p).getLength()
                 for p, fs in (_hadoop_path(self.spark, x) for x in (self._aside_root, self.path))]
        if sizes[0] > sizes[1]:
            self.take_in()

    def take_in(self) -> None:
        """Rewrite the partitions that gathered upserts touch, with their rows in place."""
        newer = self._aside()
        if newer is None:
            return
        if path_exists(self.spark, f"{self._aside_root}/_undo"):
            self.finish_rewrites()
            if not self._loads():  # a stopped rewrite had taken them in
                return
            self._save_replaced()
        sort_by = [*(["file_date"] if "file_date" in self.columns else []), *self.keys]
        self._rewrite(self.read_partitions(self.touched_partitions(newer)), sort_by, None, taken_in=True)

    @property
    def _replaced_root(self) -> str:
        return f"{self.path.rpartition('/')[0]}/_replaced/{self.name}"

    def _save_replaced(self) -> None:
        """Save every row that a gathered upsert replaces, stored or gathered, by the date of that upsert."""
        keys = list(self.keys)
        newer = self._aside_rows().where(~any_null(keys))
        stored = self.spark.read.schema(self._storage_schema()).parquet(self.path)
        stored = stored.join(newer.select(*keys).distinct(), keys, "left_semi")
        versions = stored.select(*self.columns, F.lit(0).cast("bigint").alias("load")).unionByName(newer)
        later = Window.partitionBy(*keys).orderBy("load").rangeBetween(1, Window.unboundedFollowing)
        (versions.withColumn("_next", F.min(F.struct("load", "file_date")).over(later))
         .withColumn("replaced_by", F.col("_next.file_date"))
         .where(F.col("replaced_by") != F.col("file_date")).select(*self.columns, "replaced_by")
         .write.partitionBy("replaced_by").parquet(f"{self._replaced_root}/{uuid.uuid4().hex}"))

    def replaced_by(self, file_date: str) -> DataFrame:
        """The rows that batch ``file_date`` replaced, if it was kept beside the table with ``undo``."""
        self.take_in()
        saved = [f"{self._replaced_root}/{x}" for x in folder_names(self.spark, self._replaced_root)
                 if path_exists(self.spark, f"{self._replaced_root}/{x}/_SUCCESS")]
        rows = self.spark.createDataFrame([], self.schema)
        for folder in saved:
            rows = rows.unionByName(
                self.spark.read.schema(StructType([*self.schema.fields, StructField("replaced_by", StringType())]))
                .parquet(folder).where(F.col("replaced_by") == F.lit(file_date)).select(*self.columns))
        return rows.distinct()  # a take-in that was stopped has saved them before

    def _forget_aside(self) -> None:
        self.spark.createDataFrame([], self.schema).write.mode("overwrite").parquet(self._aside_root)

    def finish_rewrites(self) -> None:
        """Finish copying partitions in where a job was stopped while it replaced them."""
        for name in folder_names(self.spark, self._rewrites):
            folder = f"{self._rewrites}/{name}"
            if path_exists(self.spark, f"{folder}/_plan") and not path_exists(self.spark, f"{folder}/_done"):
                self._copy_in(folder, json.loads(read_text(self.spark, f"{folder}/_plan")))
                write_text(self.spark, f"{folder}/_done", "")

    def append(self, df: DataFrame) -> None:
        writer = self._prepare(df, None).write.mode("append")
        if self.partition_by is not None:
            writer = writer.partitionBy(self.partition_by)
        writer.parquet(self.path)

    def create_if_missing(self) -> bool:
        """Create the table empty with its declared types; True if it was created."""
        if self.exists():
            return False
        self.replace(self.spark.createDataFrame([], self.schema))
        return True

    def count(self) -> int:
        return self.read().count()
