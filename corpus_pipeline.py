"""From raw documents to packed training sequences, in stages that are stored one by one.

Each stage takes ``(spark, docs, folder)``, works on all that the stage before it kept, and returns
the columns of ``documents``; the last one returns where each piece of a document goes. The folder
holds the tables ``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import contamination, jobs, minhash, packing, quality, site_lines
from paddock.llm.frames import stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    model = quality.trained(docs, labels)
    return (quality.scored(docs, model).where(F.col("score") >= quality.THRESHOLD)
            .select(docs.columns))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes the lines that frame the pages of a source out of the texts."""
    return site_lines.without_boilerplate(docs).withColumn(
        "n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    found = minhash.near_duplicates(docs).where("not kept").select(F.col("id").alias("doc_id"))
    return (docs.join(stored(found.distinct(), "near-copies"), "doc_id", "left_anti")
            .select(docs.columns))


def drop_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that contain a benchmark item."""
    benchmark = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    return contamination.without_benchmark(docs, benchmark)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the documents' tokens into training sequences; ``ids`` holds each piece's tokens."""
    return packing.packed(packing.token_pieces(docs, jobs.default_tokenizer()))


STAGES = [
    ("quality", keep_good),
    ("site lines", drop_boilerplate),
    ("near copies", drop_near_copies),
    ("benchmark", drop_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to ``documents``; each one's result is written and read again."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
