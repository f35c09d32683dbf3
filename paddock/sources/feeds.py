"""The eight raw feeds: their declared schemas, file layouts and readers.

A results service delivers each batch as a dated folder, ``<raw root>/<file_date>/``, holding
one file or folder per feed.  Every reader here takes a declared schema, so no job pays for a
schema-inference pass over the data and a field that mixes numbers with the ``\\N`` null marker
stays text until the conform step decides what it means.

Two kinds of raw store are supported:

* :class:`FolderFeeds` reads the dated folders as delivered (CSV, JSON lines, JSON arrays and
  folders of parts).
* :class:`TableFeeds` reads feeds that were already landed as one table per feed holding every
  batch, told apart by a ``file_date`` column.  Filters on ``file_date`` reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from paddock.operators.tables import largest_file, path_exists


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


STRING, LONG, INT, DOUBLE, DATE = StringType(), LongType(), IntegerType(), DoubleType(), DateType()

# Raw column names and types of each feed, as the service sends them.
CIRCUITS_SCHEMA = _schema(
    ("circuitId", LONG), ("circuitRef", STRING), ("name", STRING), ("location", STRING),
    ("country", STRING), ("lat", DOUBLE), ("lng", DOUBLE), ("alt", INT), ("url", STRING),
)
RACES_SCHEMA = _schema(
    ("raceId", LONG), ("year", INT), ("round", INT), ("circuitId", LONG), ("name", STRING),
    ("date", DATE), ("time", STRING), ("url", STRING),
)
CONSTRUCTORS_SCHEMA = _schema(
    ("constructorId", LONG), ("constructorRef", STRING), ("name", STRING),
    ("nationality", STRING), ("url", STRING),
)
DRIVER_NAME_SCHEMA = _schema(("forename", STRING), ("surname", STRING))
DRIVERS_SCHEMA = _schema(
    ("driverId", LONG), ("driverRef", STRING), ("number", INT), ("code", STRING),
    ("name", DRIVER_NAME_SCHEMA), ("dob", DATE), ("nationality", STRING), ("url", STRING),
)
RESULTS_SCHEMA = _schema(
    ("resultId", LONG), ("raceId", LONG), ("driverId", LONG), ("constructorId", LONG),
    ("number", LONG), ("grid", LONG), ("position", STRING), ("positionText", STRING),
    ("positionOrder", LONG), ("points", DOUBLE), ("laps", LONG), ("time", STRING),
    ("milliseconds", STRING), ("fastestLap", STRING), ("rank", LONG),
    ("fastestLapTime", STRING), ("fastestLapSpeed", STRING), ("statusId", LONG),
)
PIT_STOPS_SCHEMA = _schema(
    ("raceId", LONG), ("driverId", LONG), ("stop", STRING), ("lap", INT), ("time", STRING),
    ("duration", STRING), ("milliseconds", INT),
)
LAP_TIMES_SCHEMA = _schema(
    ("raceId", LONG), ("driverId", LONG), ("lap", INT), ("position", INT), ("time", STRING),
    ("milliseconds", INT),
)
QUALIFYING_SCHEMA = _schema(
    ("qualifyId", LONG), ("raceId", LONG), ("driverId", LONG), ("constructorId", LONG),
    ("number", INT), ("position", INT), ("q1", STRING), ("q2", STRING), ("q3", STRING),
)


@dataclass(frozen=True)
class Feed:
    """One raw feed: its name, where it sits in a dated folder, its format and schema.

    ``layout`` is one of ``csv`` (one file with a header), ``csv_parts`` (a folder of
    headerless parts), ``json_lines`` (one object per line), ``json_array`` (one file holding a
    JSON array) or ``json_array_parts`` (a folder of such files).  ``snapshot`` feeds repeat
    the whole dimension in every batch; the others hold new and corrected facts.
    """

    name: str
    entry: str
    layout: str
    schema: StructType
    snapshot: bool

    @property
    def id_column(self) -> str:
        return self.schema.fieldNames()[0]


FEEDS: dict[str, Feed] = {
    f.name: f
    for f in (
        Feed("circuits", "circuits.csv", "csv", CIRCUITS_SCHEMA, True),
        Feed("races", "races.csv", "csv", RACES_SCHEMA, True),
        Feed("constructors", "constructors.json", "json_lines", CONSTRUCTORS_SCHEMA, True),
        Feed("drivers", "drivers.json", "json_lines", DRIVERS_SCHEMA, True),
        Feed("results", "results.json", "json_lines", RESULTS_SCHEMA, False),
        Feed("pit_stops", "pit_stops.json", "json_array", PIT_STOPS_SCHEMA, False),
        Feed("lap_times", "lap_times", "csv_parts", LAP_TIMES_SCHEMA, False),
        Feed("qualifying", "qualifying", "json_array_parts", QUALIFYING_SCHEMA, False),
    )
}
SNAPSHOT_FEEDS = tuple(n for n, f in FEEDS.items() if f.snapshot)
FACT_FEEDS = tuple(n for n, f in FEEDS.items() if not f.snapshot)


# ---------------------------------------------------------------------------------------------
# Readers for single files and folders.  Each is one Spark reader call with a declared schema.


# What an empty unquoted field becomes while a line is parsed, which tells it from a quoted
# empty text; no field holds it.
UNQUOTED_NULL = "\u0000null"


def read_csv_typed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Quoted CSV with a header line; columns bind to ``schema`` by position, not by name.

    Fields are RFC 4180 style: a doubled quote inside quotes is a quote, an empty unquoted field
    is NULL and a quoted empty field is the empty string.  Records are one per line, which keeps
    a large file splittable across tasks.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", UNQUOTED_NULL)
        .option("emptyValue", "")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header, types inferred from the values.

    Inference reads the data twice, so keep it for previews of unfamiliar files; loads use
    :func:`read_csv_typed`.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("escape", '"')
        .csv(path)
    )


def read_csv_parts(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """A folder of headerless CSV part files read as one table; parts split across tasks."""
    return (
        spark.read.schema(schema)
        .option("header", False)
        .option("escape", '"')
        .csv(folder)
    )


def read_json_lines(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """One JSON object per line, with a declared schema (a ``StructType`` or a DDL string).

    Nested objects bind to nested struct fields.  Lines are independent, so a large file is
    split across tasks.
    """
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)


def read_json_inferred(spark: SparkSession, path: str) -> DataFrame:
    """JSON lines with inferred types; a field that mixes numbers and text becomes a string."""
    return spark.read.json(path)


# One task reads a JSON array file up to this size; several share a larger one.
LARGE_ARRAY = 64 << 20
JSON_TEXT = r'"[^"\\\x00-\x1F]*+(?:\\.[^"\\\x00-\x1F]*+)*+"'


def read_json_arrays(spark: SparkSession, path: str, schema: StructType,
                     large: int = LARGE_ARRAY) -> DataFrame:
    """A JSON array file, or a folder of them, one row per element.

    Spark can't split a JSON document that spans lines.  Files larger than ``large`` bytes are
    therefore read as text that ends at each closing brace, which tasks can share.  If that does not
    part the elements (they hold other objects or lists, or a text with such a brace), each file is
    read by one task all the same.
    """
    if largest_file(spark, path) > large:
        pieces = spark.read.option("lineSep", "}").text(path).select("value", "_metadata.file_path")
        if _are_elements(pieces):
            element = F.concat(F.regexp_replace("value", r"^[\s\[,]+", ""), F.lit("}"))
            return (pieces.where(F.col("value").contains("{"))
                    .select(F.from_json(element, schema).alias("_element")).select("_element.*"))
    return spark.read.schema(schema).option("multiLine", True).json(path)


def _are_elements(pieces: DataFrame) -> bool:
    """Whether each file's pieces are the flat objects of one array, and its end."""
    bare = F.regexp_replace("value", JSON_TEXT, "")
    first, later, end = [F.count_if(bare.rlike(form)) for form in (
        r'^\s*\[\s*\{[^{}\[\]"]*\z', r'^\s*,\s*\{[^{}\[\]"]*\z', r"^\s*\]\s*\z")]
    whole = (first == 1) & (end == 1) & (first + later + end == F.count(F.lit(1)))
    return pieces.groupBy("file_path").agg(whole.alias("whole")).where("not whole").isEmpty()


def read_feed_file(spark: SparkSession, feed: Feed, path: str) -> DataFrame:
    """Read one delivered feed entry (file or folder) with the feed's declared schema."""
    if feed.layout == "csv":
        return read_csv_typed(spark, path, feed.schema)
    if feed.layout == "csv_parts":
        return read_csv_parts(spark, path, feed.schema)
    if feed.layout == "json_lines":
        return read_json_lines(spark, path, feed.schema)
    if feed.layout in ("json_array", "json_array_parts"):
        return read_json_arrays(spark, path, feed.schema)
    raise ValueError(f"unknown layout {feed.layout!r} for feed {feed.name}")


def _file_date_column(file_date: str) -> Column:
    return F.lit(file_date).cast(STRING).alias("file_date")


class FolderFeeds:
    """Raw feeds delivered as dated folders: ``<root>/<file_date>/<feed entry>``.

    ``batch(feed, file_date)`` reads only that batch's folder, so a job never sees rows of
    other batches, and stamps ``file_date`` on every row.  A missing folder is an error rather
    than an empty batch, so a mistyped date cannot silently load nothing.  A feed that is missing
    from an existing folder has no rows in that batch.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, feed: str, file_date: str) -> str:
        return f"{self.root}/{file_date}/{FEEDS[feed].entry}"

    def batch(self, feed: str, file_date: str) -> DataFrame:
        spec = FEEDS[feed]
        if not path_exists(self.spark, self.path(feed, file_date)):
            if not path_exists(self.spark, f"{self.root}/{file_date}"):
                raise FileNotFoundError(f"no batch folder {self.root}/{file_date}")
            return self._no_rows(feed)
        df = read_feed_file(self.spark, spec, self.path(feed, file_date))
        return df.select(*spec.schema.fieldNames(), _file_date_column(file_date))

    def delivered(self, file_date: str) -> list[str]:
        """The feeds that a batch's folder holds."""
        return [feed for feed in FEEDS if path_exists(self.spark, self.path(feed, file_date))]

    def _no_rows(self, feed: str) -> DataFrame:
        return self.spark.createDataFrame(
            [], StructType([*FEEDS[feed].schema.fields, StructField("file_date", STRING, True)]))

    def batches_upto(self, feed: str, file_date: str) -> DataFrame:
        """Every batch up to ``file_date`` as one DataFrame, for history loads."""
        dates = [d for d in self.dates() if d <= file_date]
        frames = [self.batch(feed, d) for d in dates]
        if not frames:
            return self._no_rows(feed)
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def dates(self) -> list[str]:
        """Batch folder names under the root, in date order (a listing, not a data scan)."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = p.getFileSystem(conf)
        return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


class TableFeeds:
    """Raw feeds landed as one table per feed, every batch in it, with a ``file_date`` column.

    ``root`` holds ``<feed>.parquet``.  Reads apply the declared schema, so a type drift in the
    landed files fails loudly instead of changing downstream types.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, feed: str) -> str:
        return f"{self.root}/{feed}.parquet"

    def all(self, feed: str) -> DataFrame:
        schema = StructType(FEEDS[feed].schema.fields + [StructField("file_date", STRING, True)])
        return self.spark.read.schema(schema).parquet(self.path(feed))

    def batch(self, feed: str, file_date: str) -> DataFrame:
        return self.all(feed).where(F.col("file_date") == F.lit(file_date))

    def batches_upto(self, feed: str, file_date: str) -> DataFrame:
        return self.all(feed).where(F.col("file_date") <= F.lit(file_date))

    def dates(self, feed: str = "races") -> list[str]:
        """Distinct batch dates of a feed.  The snapshot feeds are sent in every batch, so the
        races feed lists every batch; the result is one small string per batch, looked up
        once per feed."""
        cache = self.__dict__.setdefault("_dates", {})
        if feed not in cache:
            rows = self.all(feed).select("file_date").distinct().collect()
            cache[feed] = sorted(r[0] for r in rows if r[0] is not None)
        return list(cache[feed])

    def latest_date(self) -> str:
        """The most recent batch date across the snapshot feeds."""
        return self.dates()[-1]
