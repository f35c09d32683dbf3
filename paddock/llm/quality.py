"""Document quality by a factorisation machine over hashed words and the structure of a text.

The machine weighs every feature and, through low-rank factors, every pair of features. With the
identity ``sum over pairs = (square of the sum - sum of squares) / 2`` a text is scored in time
linear in its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm import words

#: Buckets that words are hashed into, and the rank of the pairwise weights.
BUCKETS, RANK = 1 << 14, 8
#: Labelled documents that a model is fitted on at most.
SAMPLE = 5_000
#: Scores from here on count as good.
THRESHOLD = 0.7

_UPPER, _DIGIT, _SIGN = (np.zeros(256, dtype=bool) for _ in range(3))
_UPPER[0x41:0x5B] = True
_DIGIT[0x30:0x3A] = True
_SIGN[[ord(x) for x in "!#$%&*+/<=>@[\\]^_`{|}~"]] = True


class Model(NamedTuple):
    """Weights of a factorisation machine, and mean and spread of the structure statistics."""

    bias: float
    weight: np.ndarray
    factor: np.ndarray
    mean: np.ndarray
    spread: np.ndarray


def structure(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Statistics of a text's form: length, lines, kinds of characters, repeated words."""
    size, count = max(len(text), 1), max(len(hashes), 1)
    pairs = hashes[1:] * np.uint64(3) + hashes[:-1]
    return np.array([
        np.log1p(len(text)), np.log1p(len(hashes)), len(text) / count,
        np.log1p(np.count_nonzero(text == 0x0A)) - np.log1p(count),
        np.count_nonzero(_UPPER[text]) / size, np.count_nonzero(_DIGIT[text]) / size,
        np.count_nonzero(_SIGN[text]) / size, np.count_nonzero(text >= 0x80) / size,
        len(np.unique(hashes)) / count, len(np.unique(pairs)) / max(len(pairs), 1),
        np.count_nonzero(hashes[1:] == hashes[:-1]) / count])


def features(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the words, their values (of length 1 together), and the statistics."""
    hashes = words.word_hashes(text)
    bucket, count = np.unique((hashes % np.uint64(BUCKETS)).astype(np.int32), return_counts=True)
    value = np.sqrt(count)
    return bucket, value / max(np.sqrt((value**2).sum()), 1e-9), structure(text, hashes)


def score(model: Model, text: np.ndarray) -> float:
    """The chance, from 0 to 1, that a text is good. An empty text has a score too."""
    bucket, value, stats = features(text)
    at = np.concatenate((bucket, np.arange(BUCKETS, BUCKETS + len(stats))))
    x = np.concatenate((value, (stats - model.mean) / model.spread))
    seen = model.factor[at] * x[:, None]
    pairs = ((seen.sum(axis=0)**2) - (seen**2).sum(axis=0)).sum() / 2
    return float(1 / (1 + np.exp(-np.clip(model.bias + model.weight[at] @ x + pairs, -30, 30))))


def fit(rows: list[tuple[np.ndarray, np.ndarray, np.ndarray, int]], passes: int = 6,
        batch: int = 64, rate: float = 0.02, decay: float = 1e-4) -> Model:
    """Fit on ``(bucket, value, statistics, label)`` rows by Adam.

    Without rows, or with one label only, the model gives every text the share of good rows
    (0.5 without rows).
    """
    y = np.array([r[3] for r in rows], dtype=float)
    stats = np.array([r[2] for r in rows] or [features(np.zeros(0, np.uint8))[2]])
    mean, spread = stats.mean(axis=0), np.maximum(stats.std(axis=0), 1e-3)
    size, rng = BUCKETS + stats.shape[1], np.random.default_rng(1)
    share = (y.sum() + 0.5) / (len(y) + 1)
    # Column 0 holds the weights, the others the factors.
    w = np.concatenate((np.zeros((size, 1)), rng.normal(0, 0.02, (size, RANK))), axis=1)
    bias = float(np.log(share / (1 - share)))
    if len(set(y)) < 2:
        return Model(bias, w[:, 0], w[:, 1:] * 0, mean, spread)
    columns = [np.concatenate((r[0], np.arange(BUCKETS, size))) for r in rows]
    values = [np.concatenate((r[1], (r[2] - mean) / spread)) for r in rows]
    first, second, t = np.zeros_like(w), np.zeros_like(w), 0
    for _ in range(passes):
        order = rng.permutation(len(rows))
        for k in range(0, len(rows), batch):
            part, t = order[k:k + batch], t + 1
            at = np.concatenate([columns[i] for i in part])
            x = np.concatenate([values[i] for i in part])[:, None]
            starts = np.concatenate(([0], np.cumsum([len(columns[i]) for i in part])[:-1]))
            of = np.repeat(np.arange(len(part)), np.diff(np.append(starts, len(at))))
            seen = w[at] * x
            total = np.add.reduceat(seen, starts)
            squares = np.add.reduceat(seen[:, 1:]**2, starts).sum(axis=1)
            raw = bias + total[:, 0] + ((total[:, 1:]**2).sum(axis=1) - squares) / 2
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - y[part]) / len(part)
            slope = np.concatenate((x, x * (total[of, 1:] - seen[:, 1:])), axis=1) * error[of, None]
            used, back = np.unique(at, return_inverse=True)
            grad = decay * w[used] + np.stack(
                [np.bincount(back, column, len(used)) for column in slope.T], axis=1)
            first[used] = 0.9 * first[used] + 0.1 * grad
            second[used] = 0.99 * second[used] + 0.01 * grad**2
            w[used] -= rate * (first[used] / (1 - 0.9**t)) / (
                np.sqrt(second[used] / (1 - 0.99**t)) + 1e-8)
            bias -= rate * error.sum()
    return Model(bias, w[:, 0].copy(), w[:, 1:].copy(), mean, spread)


def trained(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """A model of ``labels`` (``doc_id``, ``quality`` 0 or 1) from ``docs`` (``doc_id``, ``text``).

    At most ``sample`` labelled documents are used, the same ones in every run. Labels that are
    null, neither 0 nor 1, or contradict each other are left out.
    """
    chosen = (labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id")
              .agg(F.min("quality").alias("label"), F.max("quality").alias("other"))
              .where("label = other").select("doc_id", F.col("label").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(text) for text in words.texts_of(batch.column(0))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[0] for x in found], pa.list_(pa.int32())),
                 pa.array([x[1] for x in found], pa.list_(pa.float64())),
                 pa.array([x[2] for x in found], pa.list_(pa.float64())), batch.column(1)],
                names=["bucket", "value", "stats", "label"])

    # ``chosen`` has ``sample`` rows of two numbers at most, so it can be sent to every task.
    rows = (docs.select("doc_id", F.col("text").cast("string").alias("text"))
            .join(F.broadcast(chosen), "doc_id").select("text", "label")
            .mapInArrow(scan, "bucket array<int>, value array<double>, stats array<double>, label int")
            .toArrow())
    parts = [rows.column(k) for k in range(4)]
    return fit([(np.array(b.values), np.array(v.values), np.array(s.values), y.as_py())
                for b, v, s, y in zip(*parts, strict=True)])


def scored(docs: DataFrame, model: Model, text_column: str = "text") -> DataFrame:
    """``docs`` with a last column ``score`` from 0 to 1, in place of one they have; a null text is
    scored as an empty one."""
    docs = docs.drop("score")
    schema = docs.withColumn("score", F.lit(0.0)).schema
    sent = docs.sparkSession.sparkContext.broadcast(model)  # its size is fixed by BUCKETS and RANK

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [score(sent.value, text) for text in
                     words.texts_of(batch.column(batch.schema.get_field_index(text_column)))]
            yield batch.append_column("score", pa.array(found, pa.float64()))

    return docs.mapInArrow(scan, schema)
