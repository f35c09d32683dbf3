"""Ready-to-run corpus jobs, each taking ``(spark, folder)``: the folder holds the tables
``documents``, ``pages``, ``embeddings``, ``benchmark`` and ``labels`` as Parquet."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import (contamination, html_text, minhash, packing, personal_data, quality,
                         sentence_pieces, sharding, site_lines, token_alignment, vectors, warc)
from paddock.session import workspace


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def default_tokenizer() -> str:
    """The word tokenizer in the folder that ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with 80 % of their two-word shingles in common."""
    return (minhash.near_duplicates(_table(spark, folder, "documents"), size=2)
            .withColumnRenamed("id", "doc_id"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of all pages."""
    return html_text.with_text(_table(spark, folder, "pages")).select("page_id", "url", "text")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages as WARC archives and lists the records read back.

    The archives are new, so a damaged part in them is an error and never a page left out.
    """
    pages = _table(spark, folder, "pages").select(
        F.col("page_id").alias("id"), F.col("url").alias("uri"),
        F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    path = workspace(spark, "archives")
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    warc.write_archives(warc.with_revisits(pages), path, now)
    damage = F.raise_error(F.concat(F.lit("Damaged archive "), "file", F.lit(" at byte "),
                                    F.col("position").cast("string")))
    page_id = F.when(F.col("problem").isNotNull(), damage).otherwise(F.expr("nullif(record_id, '')"))
    return (warc.read_archives(spark, path, payloads=False)
            .select(page_id.cast("long").alias("page_id"), "payload_bytes",
                    "payload_digest", "record_type", F.col("refers_to").cast("long")))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 4096 tokens."""
    pieces = packing.token_pieces(_table(spark, folder, "documents"), default_tokenizer())
    return packing.packed(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of each document, for 40 shards and for one more."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"))
    return sharding.sharded(rows, "doc_id", 40).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that frame the pages of their source."""
    return site_lines.without_boilerplate(_table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more."""
    return (vectors.linked_vectors(_table(spark, folder, "embeddings"))
            .withColumnRenamed("id", "vec_id"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents: counts and a digest of the sure spans, and all spans."""
    docs = _table(spark, folder, "documents")
    found = personal_data.personal_data(docs, personal_data.trained(docs))
    place = lambda x: F.concat_ws(":", x["start"].cast("string"), x["end"].cast("string"))

    def listed(spans: Column, kind: str) -> Column:
        return F.transform(spans, lambda x: F.concat(F.lit(f"{kind}:"), place(x)))

    sure = [listed(F.col(k), k) for k in personal_data.KINDS]
    every = [listed(personal_data.spans_of(k), k) for k in personal_data.KINDS]
    return found.select(
        "doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in personal_data.KINDS],
        F.sha2(F.array_join(F.concat(*sure), ","), 256).alias("base_sha256"),
        F.array_join(F.concat(*every), ",").alias("spans"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, and which."""
    return contamination.contaminated(_table(spark, folder, "documents"),
                                      _table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for each document; a quarter of the labels is held out."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = quality.trained(docs, labels.where(~held_out))
    return quality.scored(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as SentencePiece ids and back: the number of ids and digests of both."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    ids = _table(spark, folder, "documents").select(
        "doc_id", sentence_pieces.encode(F.col("text"), path).alias("ids"))
    return ids.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                      F.sha2("ids", 256).alias("ids_sha256"),
                      F.sha2(sentence_pieces.decode(F.col("ids"), path), 256)
                      .alias("decoded_sha256"))


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a SentencePiece tokenizer correspond on each document."""
    files = os.environ["TOKENIZER_DIR"]
    return token_alignment.alignment(
        _table(spark, folder, "documents"), os.path.join(files, "byte_bpe_50k.json"),
        os.path.join(files, "piece_bpe_32k.model"))
