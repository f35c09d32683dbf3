"""Near-duplicate documents by circulant MinHash and exact comparison of shingle sets.

One permutation scatters the shingles and a second one, shifted circularly by 0, 1, 2, ...,
gives every coordinate of a signature. Documents that agree on a whole band of coordinates are
candidates; the exact Jaccard similarity of their full shingle sets decides.

Documents with the same shingle set are one class and are compared once. Within a band's bucket
every class is compared with the bucket's pivot, not with every other class; only classes that
this leaves apart are compared further, so a large group of copies costs as much as its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm import words
from paddock.llm.frames import stored
from paddock.llm.graph import components

BANDS, ROWS = 24, 5
#: Sets on each side of a comparison of many with many.
TILE = 256
#: Numbers held at once while a signature is computed.
_AT_ONCE = 1 << 14


def signature(shingles: np.ndarray, length: int) -> np.ndarray:
    """``length`` circulant MinHash coordinates of a set of shingle hashes."""
    shifts = np.arange(length, dtype=np.uint32)[:, None]
    least = np.full(length, 0xFFFFFFFF, dtype=np.uint32)
    scattered = (words.mix(shingles) >> np.uint64(32)).astype(np.uint32)
    step = max(1, _AT_ONCE // length)
    for k in range(0, len(scattered), step):
        x = scattered[None, k:k + step] + shifts
        x ^= x >> np.uint32(16)
        x *= np.uint32(0x7FEB352D)
        x ^= x >> np.uint32(15)
        x *= np.uint32(0x846CA68B)
        np.minimum(least, x.min(axis=1), out=least)
    return least


def _set_id(shingles: np.ndarray) -> int:
    """A signed 64-bit name of a set."""
    return int(words.mix(words.mix(shingles).sum(keepdims=True, dtype=np.uint64)
                         + np.uint64(len(shingles)))[0].astype(np.int64))


def shingle_classes(docs: DataFrame, id_column: str, text_column: str, size: int) -> DataFrame:
    """Per document: ``id``, ``n_shingles``, ``set_id`` and the signature's ``bands``."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, names, bands = [], [], []
            for text in words.texts_of(batch.column(1)):
                found = words.shingle_set(text, size)
                counts.append(len(found))
                names.append(_set_id(found))
                if len(found):
                    rows = signature(found, BANDS * ROWS).reshape(BANDS, ROWS).astype(np.uint64)
                    key = np.arange(BANDS, dtype=np.uint64)
                    for k in range(ROWS):
                        key = words.mix(key * np.uint64(0xD6E8FEB86659FD93) + rows[:, k])
                    bands.append(key.astype(np.int64))
                else:
                    bands.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(names, pa.int64()),
                 pa.array(bands, pa.list_(pa.int64()))],
                names=["id", "n_shingles", "set_id", "bands"])

    return (docs.select(F.col(id_column).cast("long").alias("id"),
                        F.col(text_column).cast("string").alias("text"))
            .mapInArrow(scan, "id long, n_shingles long, set_id long, bands array<long>"))


def _shingle_sets(texts: DataFrame, size: int) -> DataFrame:
    """Per set of ``texts``: ``set_id`` and its sorted shingle hashes as ``shingles``."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [words.shingle_set(text, size) for text in words.texts_of(batch.column(0))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([_set_id(x) for x in found], pa.int64()),
                 pa.array([x.tobytes() for x in found], pa.binary())],
                names=["set_id", "shingles"])

    return texts.select("text").mapInArrow(scan, "set_id long, shingles binary")


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (columns ``a``, ``b``) of sets whose Jaccard similarity is high enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x = np.frombuffer(x.as_buffer(), dtype=np.uint64)
                y = np.frombuffer(y.as_buffer(), dtype=np.uint64)
                both = np.sort(np.concatenate((x, y)), kind="stable")
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    sized = sets.withColumn("n", F.length("shingles"))
    close = 100 * F.least("na", "nb") >= percent * F.greatest("na", "nb")
    return (pairs.join(sized.toDF("a", "x", "na"), "a").join(sized.toDF("b", "y", "nb"), "b")
            .where(close).select("a", "b", "x", "y").mapInArrow(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose sets of ``size``-word shingles are ``percent`` % alike or more.

    Returns one row per row of ``docs``: ``id``, ``n_shingles`` (size of the set),
    ``component_id`` (the smallest id that links lead to, its own included) and ``kept`` (whether
    that is its own id). Documents without words link with nothing. Rows without an id have no
    ``component_id`` and are kept; rows that share an id count as one document.
    """
    found = stored(shingle_classes(docs, id_column, text_column, size), "shingle-classes")
    classes = stored(found.where("n_shingles > 0 and id is not null").groupBy("set_id")
                     .agg(F.min("id").alias("id"), F.first("bands").alias("bands")), "classes")
    buckets = stored(_shared_buckets(classes), "buckets")
    links = _links(docs.select(F.col(id_column).cast("long").alias("id"),
                               F.col(text_column).cast("string").alias("text")),
                   classes, buckets, size, percent)
    groups = components(links)
    labelled = stored(
        classes.select("set_id", "id").join(groups.withColumnRenamed("node", "set_id"),
                                            "set_id", "left")
        .select("set_id", "id", F.coalesce("label", "set_id").alias("label")), "labelled")
    least = stored(labelled.groupBy("label").agg(F.min("id").alias("component_id")), "least")
    of_set = stored(labelled.join(least, "label").select("set_id", "component_id"), "components")
    own = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return (found.drop("bands").join(of_set, "set_id", "left")
            .select("id", "n_shingles", own.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True))))


def _shared_buckets(classes: DataFrame) -> DataFrame:
    """``bucket``, ``set_id`` of the classes that share a bucket, and the bucket's ``pivot``."""
    spread = classes.select("set_id", F.explode("bands").alias("bucket"))
    order = F.struct(F.xxhash64("set_id", "bucket").alias("h"), "set_id")
    shared = (spread.groupBy("bucket").agg(F.count("*").alias("n"), F.min(order).alias("first"))
              .where("n > 1").select("bucket", F.col("first.set_id").alias("pivot")))
    return spread.join(stored(shared, "shared"), "bucket")


def _links(texts: DataFrame, classes: DataFrame, buckets: DataFrame, size: int,
           percent: int) -> DataFrame:
    """Verified links that connect all classes which shared buckets can connect."""
    wanted = stored(buckets.select("set_id").distinct().join(classes, "set_id").select("id"),
                    "wanted")
    sets = stored(_shingle_sets(texts.join(wanted, "id", "left_semi"), size)
                  .dropDuplicates(["set_id"]), "shingle-sets")
    with_pivot = (buckets.where("set_id != pivot")
                  .select(F.least("set_id", "pivot").alias("a"),
                          F.greatest("set_id", "pivot").alias("b")).distinct())
    links = stored(_similar(with_pivot, sets, percent), "similar")
    return links.union(_rest(buckets, sets, components(links), percent))


def _rest(buckets: DataFrame, sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links that the comparison with pivots left out.

    In a bucket that still holds several groups, the group with most members is its main one.
    The classes outside it are compared with all of the main group and with each other, in tiles
    of bounded size that report links only.
    """
    labels = stored(sets.select("set_id").join(groups.withColumnRenamed("node", "set_id"),
                                               "set_id", "left")
                    .select("set_id", F.coalesce("label", "set_id").alias("label")), "labels")
    parts = stored(buckets.select("bucket", "set_id").join(labels, "set_id")
                   .groupBy("bucket", "label").agg(F.count("*").alias("n")), "parts")
    mains = stored(parts.groupBy("bucket")
                   .agg(F.max(F.struct("n", "label")).alias("top"), F.sum("n").alias("n"),
                        F.count("*").alias("parts"))
                   .where("parts > 1 and n > 2").select("bucket", F.col("top.label").alias("main")),
                   "mains")
    outside = stored(buckets.join(mains, "bucket").select("main", "set_id").distinct()
                     .join(labels, "set_id").where("label != main"), "outside")
    blocks = (outside.groupBy("main").count()
              .select("main", F.ceil(F.col("count") / TILE).alias("blocks")))
    everyone = stored(
        outside.select("main", "set_id", "label").union(
            labels.join(outside.select(F.col("main").alias("label")).distinct(), "label")
            .select(F.col("label").alias("main"), "set_id", "label")), "everyone")
    tiles = everyone.groupBy("main").count().select(
        "main", F.ceil(F.col("count") / TILE).alias("tiles"))
    grid = stored(blocks.join(tiles, "main"), "grid")
    upto = lambda n: F.explode(F.sequence(F.lit(0), F.col(n).cast("int") - 1))
    place = lambda n, seed: F.pmod(F.xxhash64("set_id", F.lit(seed)), F.col(n)).cast("int")
    left = (outside.join(grid, "main")
            .select("main", "set_id", "label", place("blocks", 1).alias("block"),
                    upto("tiles").alias("tile"), F.lit(True).alias("asks")))
    right = (everyone.join(grid, "main")
             .select("main", "set_id", "label", upto("blocks").alias("block"),
                     place("tiles", 2).alias("tile"), F.lit(False).alias("asks")))

    def compare(rows: pa.Table) -> pa.Table:
        asks = rows.column("asks").to_numpy()
        ids, of = rows.column("set_id").to_numpy(), rows.column("label").to_numpy()
        found = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows.column("shingles")]
        size = np.array([len(x) for x in found])
        there = np.flatnonzero(~asks)
        values = np.concatenate([found[k] for k in there] or [np.zeros(0, np.uint64)])
        order = np.argsort(values, kind="stable")
        values, owner = values[order], np.repeat(there, size[there])[order]
        a, b = [], []
        for k in np.flatnonzero(asks):
            start = np.searchsorted(values, found[k], "left")
            count = np.searchsorted(values, found[k], "right") - start
            at = np.arange(count.sum()) + np.repeat(start - np.cumsum(count) + count, count)
            shared = np.bincount(owner[at], minlength=len(ids))
            near = (100 * shared >= percent * (size + size[k] - shared)) & (of != of[k]) & ~asks
            _, first = np.unique(of[near], return_index=True)
            a += [ids[k]] * len(first)
            b += ids[near][first].tolist()
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return (left.union(right).join(sets, "set_id").groupBy("main", "block", "tile")
            .applyInArrow(compare, "a long, b long"))
