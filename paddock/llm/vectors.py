"""Near-duplicate vectors by sorted projection passes.

Every pass sorts all vectors by the signs of their projections on random directions, read as one
long number, so vectors that point the same way come to stand close together. Each vector is
compared with a bounded number of neighbours, and the verified pairs of all passes are united.
Passes with fresh directions follow until they connect almost nothing new, so that large tables and
dense groups get as many as they need.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.frames import stored
from paddock.llm.graph import components

#: Passes in a round, and signs in a sort key.
PASSES, BITS = 8, 48
#: The last round adds at most this share of all connections.
NEW_LINKS = 0.001
#: Neighbours that a vector is compared with in a pass, on either side.
WINDOW = 48
#: Vectors on each side of a comparison within a group.
TILE = 256
#: What a comparison returns: links, and vectors at the edges of partitions.
COLUMNS = ["a", "b", "pass", "key", "id", "v"]


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    scale = np.abs(rows).max(axis=1, keepdims=True)  # before squares leave the range of doubles
    rows = rows / scale
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def _by_size(batch: pa.RecordBatch | pa.Table) -> Iterator[pa.RecordBatch | pa.Table]:
    """The rows of a batch, vectors of equal length together."""
    sizes = np.array([len(x) for x in batch.column("v")])
    for size in np.unique(sizes):
        yield batch.filter(pa.array(sizes == size))


def _keys(vectors: DataFrame, turn: int) -> DataFrame:
    """Each vector once per pass of a round, with the pass's sort ``key``."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = 1 << np.arange(BITS - 1, -1, -1, dtype=np.int64)
        for batch in batches:
            for part in _by_size(batch):
                rows = _matrix(part.column("v"))
                directions = np.random.default_rng((rows.shape[1], turn)).standard_normal(
                    (PASSES, rows.shape[1], BITS))
                for k, direction in enumerate(directions):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(rows), k, np.int32)),
                         pa.array((rows @ direction > 0) @ weights),
                         part.column("id"), part.column("v")], names=["pass", "key", "id", "v"])

    return vectors.select("id", "v").mapInArrow(scan, "pass int, key long, id long, v array<double>")


def _edge(k: int, keys: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
    """Vectors at an edge of a partition, in the columns of ``_neighbours``."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    none = pa.nulls(len(rows), pa.int64())
    return pa.RecordBatch.from_arrays(
        [none, none, pa.array(np.full(len(rows), k, np.int32)), pa.array(keys), pa.array(ids),
         pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()))], names=COLUMNS)


def _neighbours(batches: Iterator[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    """Links ``a``, ``b`` between sorted vectors at most ``WINDOW`` places apart; enough of them to
    connect all that such links connect.

    The other columns hold the first and last vectors of the partition, whose neighbours may be in
    the partitions beside it.
    """
    last: dict[tuple[int, int], tuple[np.ndarray, ...]] = {}
    first, begun = None, Counter()
    for batch in batches:
        for k in np.unique(passes := batch.column("pass").to_numpy()):
            first = k if first is None else first
            for part in _by_size(batch.filter(pa.array(passes == k))):
                rows, ids = _matrix(part.column("v")), part.column("id").to_numpy()
                keys = part.column("key").to_numpy()
                slot = int(k), rows.shape[1]
                if k == first and (room := WINDOW - begun[slot]) > 0:
                    yield _edge(int(k), keys[:room], ids[:room], rows[:room])
                    begun[slot] += len(rows)
                if slot in last:
                    keys, ids, rows = map(np.concatenate, zip(last[slot], (keys, ids, rows),
                                                              strict=True))
                last = {s: x for s, x in last.items() if s[0] == k} | {
                    slot: (keys[-WINDOW:], ids[-WINDOW:], rows[-WINDOW:])}
                found = []
                for d in range(1, min(WINDOW, len(rows) - 1) + 1):
                    near = np.flatnonzero(
                        np.einsum("ij,ij->i", rows[:-d], rows[d:]) >= cosine)
                    found.append(np.stack((near, near + d)))
                a, b = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
                label = np.arange(len(rows))
                while (label[a] != label[b]).any():
                    low = np.minimum(label[a], label[b])
                    np.minimum.at(label, label[a], low)
                    np.minimum.at(label, label[b], low)
                    label = label[label]
                moved = np.flatnonzero(label != np.arange(len(rows)))
                none = [pa.nulls(len(moved), kind) for kind in (
                    pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.float64()))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[moved]), pa.array(ids[label[moved]]), *none], names=COLUMNS)
    for (k, _), edge in last.items():
        yield _edge(k, *edge)


def _round(vectors: DataFrame, turn: int, cosine: float) -> DataFrame:
    """The links that a round of passes finds."""
    order = ["pass", "key", "id"]
    compare = lambda df: df.sortWithinPartitions(*order).mapInArrow(
        lambda x: _neighbours(x, cosine),
        "a long, b long, pass int, key long, id long, v array<double>")
    inner = stored(compare(_keys(vectors, turn).repartitionByRange(*order)), "vector-links")
    edges = inner.where("pass is not null").select(*order, "v").distinct()
    return (inner.where("a is not null").select("a", "b")
            .union(compare(edges.repartition("pass")).where("a is not null").select("a", "b")))


def _groups(vectors: DataFrame, cosine: float) -> DataFrame:
    """``node`` and ``label`` of all linked vectors, from as many rounds as bring new links."""
    links, joined, turn = None, 0, 0
    while True:
        found = _round(vectors, turn, cosine)
        groups = components(found if links is None else links.union(found))
        # Each connection of two groups makes one label less.
        now = groups.agg(F.count("*") - F.countDistinct("label")).first()[0]
        if turn and now - joined <= NEW_LINKS * now:
            return groups
        links, joined, turn = groups.toDF("a", "b"), now, turn + 1


def _partners(members: DataFrame, cosine: float) -> DataFrame:
    """Per vector of a group (column ``label``), how many others of the group are near enough.

    Groups are compared in tiles of bounded size that report counts, not pairs.
    """
    tiles = stored(members.groupBy("label").count()
                   .select("label", F.ceil(F.col("count") / TILE).cast("int").alias("tiles")),
                   "tiles")
    own = F.pmod(F.xxhash64("uid"), F.col("tiles")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    placed = members.join(tiles, "label")
    grid = (placed.select("label", own.alias("i"), every.alias("j"), "uid", "id", "v",
                          F.lit(True).alias("asks"))
            .union(placed.select("label", every.alias("i"), own.alias("j"), "uid", "id", "v",
                                 F.lit(False).alias("asks"))))

    def count(rows: pa.Table) -> pa.Table:
        uids, found = [], []
        for part in _by_size(rows):
            asks = part.column("asks").to_numpy()
            unit, ids = _matrix(part.column("v")), part.column("id").to_numpy()
            near = (unit[asks] @ unit[~asks].T >= cosine) & (ids[asks][:, None] != ids[~asks])
            uids.append(part.column("uid").to_numpy()[asks])
            found.append(near.sum(axis=1))
        return pa.table({"uid": np.concatenate(uids), "n": np.concatenate(found)})

    return (grid.groupBy("label", "i", "j").applyInArrow(count, "uid long, n long")
            .groupBy("uid").agg(F.sum("n").alias("n_links")))


def linked_vectors(vectors: DataFrame, id_column: str = "vec_id",
                   vector_column: str = "embedding", cosine: float = 0.95) -> DataFrame:
    """Groups of vectors whose cosine is ``cosine`` or more.

    Returns one row per row of ``vectors``: ``id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest id that links lead to, its own included) and ``kept`` (whether
    that is its own id). Vectors that are null, empty or zero, or hold a null, a NaN or an
    infinity, link with nothing; neither do rows without an id, which are kept. Rows with equal
    id and vector count as one.
    """
    every = vectors.select(F.col(id_column).cast("long").alias("id"),
                           F.col(vector_column).cast("array<double>").alias("v"))
    every = every.withColumn("uid", F.xxhash64("id", "v"))
    finite = ~F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    sound = stored(every.where(F.col("id").isNotNull() & finite
                               & F.exists("v", lambda x: x != 0)).dropDuplicates(["uid"]), "vectors")
    groups = _groups(sound, cosine)
    least = stored(groups.groupBy("label").agg(F.min("node").alias("component_id")), "least")
    members = stored(sound.join(groups.withColumnRenamed("node", "id"), "id"), "members")
    own = stored(groups.join(least, "label").select(F.col("node").alias("id"), "component_id"),
                 "components")
    return (every.drop("v").join(_partners(members, cosine), "uid", "left").join(own, "id", "left")
            .select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True))))
