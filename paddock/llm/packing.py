"""Packing of documents into training sequences as a cutting-stock problem.

Documents are cut into pieces of the sequence length and a rest. How many pieces there are of each
length is all that the plan needs: a linear program over patterns (which lengths share a sequence)
whose columns a knapsack recursion finds as they are needed. The rounded patterns are then handed
out to the pieces by their rank within their length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm import words
from paddock.llm.frames import numbered, stored
from paddock.llm.tokens import BLOCK, WordTokens

LENGTH, END = 4096, 2
#: Lengths are planned in steps of so many tokens, which bounds the size of the linear program.
STEP = 16
#: The plan may need this share of sequences more than the best mix of patterns.
SLACK = 0.001

_encoders: dict[str, WordTokens] = {}


def token_pieces(docs: DataFrame, tokenizer: str, id_column: str = "doc_id",
                 text_column: str = "text", length: int = LENGTH, end: int = END) -> DataFrame:
    """The documents' token ids in pieces of ``length`` and a rest.

    ``tokenizer`` is the path of a tokenizer file that drops white space, on every machine.
    Returns ``doc_id``, ``start`` (the document's ids before the piece), ``length``,
    ``doc_tokens`` and ``ids`` (unsigned 32-bit, little-endian). Every document ends with the id
    ``end``, so a null or empty text has one piece with that id alone.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _encoders:
            _encoders[tokenizer] = WordTokens(tokenizer)
        for batch in batches:
            keys, rows = batch.column(0), []
            for k, ids in _encoded(batch.column(1), _encoders[tokenizer]):
                ids = np.append(ids.astype("<u4"), np.uint32(end)).astype("<u4")
                rows += [(k, at, min(length, len(ids) - at), len(ids),
                          ids[at:at + length].tobytes()) for at in range(0, len(ids), length)]
                if len(rows) >= 500:
                    yield _piece_batch(keys, rows)
                    rows = []
            yield _piece_batch(keys, rows)

    return (docs.select(F.col(id_column).cast("long").alias("doc_id"),
                        F.col(text_column).cast("string").alias("text"))
            .mapInArrow(scan, "doc_id long, start long, length long, doc_tokens long, ids binary"))


def _piece_batch(keys: pa.Array, rows: list[tuple]) -> pa.RecordBatch:
    of, start, length, tokens, ids = zip(*rows, strict=True) if rows else ([],) * 5
    return pa.RecordBatch.from_arrays(
        [keys.take(pa.array(of, pa.int64())), pa.array(start, pa.int64()),
         pa.array(length, pa.int64()), pa.array(tokens, pa.int64()), pa.array(ids, pa.binary())],
        names=["doc_id", "start", "length", "doc_tokens", "ids"])


def _encoded(column: pa.Array, encoder: WordTokens) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and ids of each text; short texts are encoded together, long ones in blocks."""
    group, size = [], 0

    def together() -> Iterator[tuple[int, np.ndarray]]:
        if group:
            ends = np.cumsum([len(text) for _, text in group])
            ids, stops = encoder.encode(np.concatenate([text for _, text in group]), ends)
            yield from zip([k for k, _ in group], np.split(ids, stops[:-1]), strict=True)

    for k, text in enumerate(words.texts_of(column)):
        if len(text) > BLOCK:
            yield k, np.concatenate([encoder.encode(x, np.array([len(x)]))[0]
                                     for x in words.blocks(text, BLOCK)])
            continue
        group.append((k, text))
        size += len(text)
        if size >= BLOCK:
            yield from together()
            group, size = [], 0
    yield from together()


def best_column(value: np.ndarray, size: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable pattern that fits in ``room``, by the unbounded knapsack recursion."""
    best, last = np.zeros(room + 1), np.full(room + 1, -1)
    fits = np.searchsorted(size, np.arange(room + 1), "right")
    for c in range(1, room + 1):
        best[c] = best[c - 1]
        if fits[c]:
            worth = value[:fits[c]] + best[c - size[:fits[c]]]
            k = int(worth.argmax())
            if worth[k] > best[c]:
                best[c], last[c] = worth[k], k
    column, c = np.zeros(len(size)), room
    while c > 0:
        if last[c] < 0:
            c -= 1
        else:
            column[last[c]] += 1
            c -= size[last[c]]
    return float(best[room]), column


def cutting_patterns(size: np.ndarray, demand: np.ndarray, room: int) -> list[tuple[dict, int]]:
    """Patterns ``{index of a size: pieces}`` and how often to use each.

    ``size`` ascends. The linear program is solved by column generation until no pattern can save
    more than ``SLACK``; counts are rounded down, and what is left is packed best fit first.
    """
    if not len(size):
        return []
    fill = room // size
    basis, inverse = np.diag(fill.astype(float)), np.diag(1.0 / fill)
    used = demand / fill
    while True:
        value, column = best_column(np.maximum(inverse.sum(axis=0), 0), size, room)
        if value <= 1 + SLACK:
            break
        step = inverse @ column
        ratio = np.where(step > 1e-9, used / np.maximum(step, 1e-9), np.inf)
        out = int(ratio.argmin())
        used = np.maximum(used - ratio[out] * step, 0)
        used[out], basis[:, out] = ratio[out], column
        pivot = inverse[out] / step[out]
        inverse -= np.outer(step, pivot)
        inverse[out] = pivot
    whole = np.floor(used + 1e-6).astype(np.int64)
    left = demand - (basis @ whole).astype(np.int64)
    for k in np.flatnonzero(left < 0):  # rounding noise: give up one use of a pattern with k
        while left[k] < 0:
            out = int(np.flatnonzero((basis[k] > 0) & (whole > 0))[0])
            whole[out] -= 1
            left += basis[:, out].astype(np.int64)
    plan = [({int(i): int(basis[i, j]) for i in np.flatnonzero(basis[:, j])}, int(whole[j]))
            for j in np.flatnonzero(whole)]
    return plan + [(x, 1) for x in _best_fit(size, left, room)]


def _best_fit(size: np.ndarray, left: np.ndarray, room: int) -> list[dict]:
    """Patterns for a few pieces: largest first, each into the fullest sequence it fits."""
    space, patterns = np.zeros(0, np.int64), []
    for k in range(len(size) - 1, -1, -1):
        for _ in range(int(left[k])):
            rest = np.where(space >= size[k], space, room + 1)
            at = int(rest.argmin()) if len(rest) else 0
            if not len(rest) or rest[at] > room:
                at, space = len(patterns), np.append(space, room)
                patterns.append({})
            space[at] -= size[k]
            patterns[at][k] = patterns[at].get(k, 0) + 1
    return patterns


def packed(pieces: DataFrame, length: int = LENGTH, step: int = STEP) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in sequences of ``length``.

    ``pieces`` has ``doc_id``, ``start`` and ``length`` (up to ``length``); other columns are kept.
    Offsets in a sequence follow each other without gaps.
    """
    # Only lengths are planned and shuffled; the other columns, saved once, are joined at the end.
    rows = stored(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    sized = F.ceil(F.col("length") / step).cast("int").alias("_size")
    ranked = stored(numbered(rows.select("_row", "length", sized), "_size", [F.col("_row")], "_at"),
                    "ranked-pieces")
    counts = sorted(ranked.groupBy("_size").count().collect())  # one row per length step at most
    size = np.array([x[0] for x in counts], dtype=np.int64)
    demand = np.array([x[1] for x in counts], dtype=np.int64)
    plan = cutting_patterns(size, demand, length // step)
    slots, first = [], 0
    for pattern, times in plan:
        slots += [(k, first, n, n * times) for k, n in pattern.items()]
        first += times
    slots = np.array(sorted(slots), dtype=np.int64).reshape(-1, 4)
    filled = np.concatenate(([0], np.cumsum(slots[:, 3])))
    before = np.concatenate(([0], np.cumsum(demand)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = (before[np.searchsorted(size, batch.column("_size").to_numpy())]
                  + batch.column("_at").to_numpy())
            slot = np.searchsorted(filled, at, "right") - 1
            sequence = slots[slot, 1] + (at - filled[slot]) // slots[slot, 2]
            yield batch.append_column("sequence_id", pa.array(sequence))

    schema = ranked.withColumn("sequence_id", F.lit(0).cast("long")).schema
    placed = ranked.mapInArrow(place, schema)
    before_it = (Window.partitionBy("sequence_id").orderBy(F.desc("_size"), "_at")
                 .rowsBetween(Window.unboundedPreceding, -1))
    places = placed.select("_row", "sequence_id", F.coalesce(F.sum("length").over(before_it), F.lit(0))
                           .alias("offset"))
    return rows.join(stored(places, "piece-places"), "_row").drop("_row")
