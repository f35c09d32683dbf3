"""How the tokens of two tokenizers correspond over a corpus.

Equal texts are tokenised and aligned once: the corpus is shuffled by the full text, each different
text carries the number of its copies, and its measures are joined back to all of them. Tokens
correspond where they end at the same byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm import sentence_pieces, words
from paddock.llm.frames import stored, weighed_lookup
from paddock.llm.tokens import ByteTokens

#: Bytes of text tokenised at a time.
BLOCK = 1 << 20

_BLANK = np.array([0x20], dtype=np.uint8)
_loaded: dict[tuple[str, str], Aligner] = {}


class Aligner:
    """Tokenises texts with a byte-level tokenizer (A) and a SentencePiece model (B)."""

    def __init__(self, byte_path: str, piece_path: str) -> None:
        self.a, self.b = ByteTokens(byte_path), sentence_pieces.model_at(piece_path)
        if self.a.size * self.b.size > 1 << 32:
            raise ValueError("the vocabularies are too large for links of 32 bits")
        numbers = [str(k).encode() for k in range(max(self.a.size, self.b.size))]
        width = len(numbers[-1])
        self.digit_count = np.array([len(x) for x in numbers])
        self.digits = np.frombuffer(b"".join(x.ljust(width, b"\0") for x in numbers),
                                    dtype=np.uint8).reshape(-1, width)

    def encoded(self, texts: list[np.ndarray]) -> tuple[np.ndarray, ...]:
        """The ids by A and by B of texts with a blank before each, and where each text's ids end."""
        data, ends = np.concatenate(texts), np.cumsum([len(x) for x in texts])
        if len(texts) > 1:
            return *self.a.encode(data, ends), *self.b.encode(data, ends)
        parts = [np.concatenate([model.encode(x, np.array([len(x)]))[0] for x in cut])
                 for model, cut in ((self.a, self.a.parts(data, BLOCK)),
                                    (self.b, self.b.parts(data, BLOCK)))]
        return parts[0], np.array([len(parts[0])]), parts[1], np.array([len(parts[1])])

    def aligned(self, texts: list[np.ndarray]) -> Iterator[tuple]:
        """The measures, the digest of the groups and the links of each text, as in
        :func:`aligned_texts`."""
        a, stop_a, b, stop_b = self.encoded(texts)
        # All tokens' bytes together are the texts, so their ends can be compared as they are.
        end_a, end_b = np.cumsum(self.a.lengths[a]), np.cumsum(self.b.lengths[b])
        by_a, by_b = np.zeros((2, end_a[-1] + 1), dtype=bool)
        by_a[end_a] = by_b[end_b] = True
        last_a, last_b = np.flatnonzero(by_b[end_a]), np.flatnonzero(by_a[end_b])
        links = (a[last_a] * self.b.size + b[last_b]).astype("<u4")
        # A group's ids by A stand before its ids by B.
        before = np.repeat(np.append(0, last_b[:-1] + 1), np.diff(last_a, prepend=-1))
        of_a = np.zeros(len(a) + len(b), dtype=bool)
        of_a[np.arange(len(a)) + before] = True
        ids = np.empty(len(of_a), dtype=np.int64)
        ids[of_a], ids[~of_a] = a, b
        mark = np.full(len(of_a), ord(","), dtype=np.uint8)
        mark[np.flatnonzero(of_a)[last_a]] = ord("|")
        mark[np.flatnonzero(~of_a)[last_b]] = ord(";")
        listed = np.column_stack((self.digits[ids], mark)).ravel()
        listed = listed[listed > 0].tobytes()
        stops = np.cumsum(self.digit_count[ids] + 1)[stop_a + stop_b - 1]
        groups = np.searchsorted(last_a, stop_a)
        start, first, from_a, from_b = 0, 0, 0, 0
        for stop, last, to_a, to_b in zip(stops.tolist(), groups.tolist(), stop_a.tolist(),
                                          stop_b.tolist(), strict=True):
            yield (to_a - from_a, to_b - from_b, last - first, last - first,
                   hashlib.sha256(listed[start:stop - 1]).hexdigest(), links[first:last].tobytes())
            start, first, from_a, from_b = stop, last, to_a, to_b


def _groups(texts: pa.Array) -> Iterator[list[np.ndarray]]:
    """The texts with a blank before each, in groups of about ``BLOCK`` bytes; a longer text is alone.
    One that a tokenizer would change has no bytes."""
    group, size, mark = [], 0, "\u2581".encode()
    for text in words.texts_of(texts):
        changed = not len(text) or mark[0] in text and mark in text.tobytes()
        text = text[:0] if changed else np.concatenate((_BLANK, text))
        if group and size + len(text) > BLOCK:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def aligner_for(byte_path: str, piece_path: str) -> Aligner:
    """The two tokenizers, read once in each Python process."""
    if (byte_path, piece_path) not in _loaded:
        _loaded[byte_path, piece_path] = Aligner(byte_path, piece_path)
    return _loaded[byte_path, piece_path]


MEASURES = ("n_a", "n_b", "n_groups", "n_links")


def aligned_texts(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Each different text of ``docs`` once, with its alignment.

    Returns ``key`` (the text's SHA-256), ``copies``, the numbers of tokens, groups and links,
    ``groups_sha256`` (a digest of the groups as ``a1,a2|b1;a3|b2,b3``) and ``links`` (each link's
    A id times B's vocabulary plus its B id, unsigned 32-bit). Null and empty texts are left out;
    texts that a tokenizer changes have no tokens.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner_for(byte_path, piece_path)
        types = [pa.int64()] * 4 + [pa.string(), pa.binary()]
        for batch in batches:
            at = 0
            for group in _groups(batch.column(2)):
                found = both.aligned([x for x in group if len(x)]) if any(map(len, group)) else None
                rows = [next(found) if len(x) else (0, 0, 0, 0, "", b"") for x in group]
                part = batch.slice(at, len(group))
                at += len(group)
                columns = [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), *columns],
                    names=["key", "copies", *MEASURES, "groups_sha256", "links"])

    texts = (docs.select(F.col("text").cast("string").alias("text")).where("text != ''")
             .groupBy("text").agg(F.count(F.lit(1)).alias("copies")))
    return texts.select(_key("text"), "copies", "text").mapInArrow(
        scan, "key binary, copies long, n_a long, n_b long, n_groups long, n_links long, "
              "groups_sha256 string, links binary")


def _key(text: str):
    return F.unhex(F.sha2(text, 256)).alias("key")


def link_counts(aligned: DataFrame) -> DataFrame:
    """How many links of the corpus, copies included, join each pair of ids: ``link`` and ``count``.

    The tokens of a link end together, so one's bytes end the other's. A token has few such partners,
    so the number of rows is bounded by the two vocabularies, whatever the corpus.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            links, ends = _flat(batch.column(1))
            found = pa.table({"link": links.astype(np.int64),
                              "count": np.repeat(batch.column(0).to_numpy(), np.diff(ends))})
            total = pa.concat_tables([total, found]) if total else found
            total = (total.group_by("link", use_threads=False).aggregate([("count", "sum")])
                     .rename_columns(["link", "count"]))
        yield from total.to_batches() if total else ()

    return (aligned.select("copies", "links").mapInArrow(scan, "link long, count long")
            .groupBy("link").agg(F.sum("count").alias("count")))


def _flat(links: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The links of a column one after another, and where each row's begin (and the last ends)."""
    ends = np.frombuffer(links.buffers()[1], dtype=np.int32)[links.offset:links.offset + len(links) + 1]
    data = np.frombuffer(links.buffers()[2] or b"", dtype=np.uint8)[ends[0]:ends[-1]]
    return data.view("<u4"), (ends - ends[0]) // 4


def with_link_counts(aligned: DataFrame, counts: DataFrame, size_b: int) -> DataFrame:
    """``aligned`` with ``n_best``, the links whose count is the highest of their B id (ties
    included), and ``count_sum``, the sum of all links' counts, in place of ``links``."""
    table = counts.orderBy("link").toArrow()  # bounded by the vocabularies, see link_counts
    link, count = (table.column(k).to_numpy().astype(np.int64) for k in (0, 1))
    highest = np.zeros(size_b, dtype=np.int64)
    np.maximum.at(highest, link % size_b, count)
    best = count == highest[link % size_b]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links, ends = _flat(batch.column("links"))
            at = np.searchsorted(link, links.astype(np.int64))
            sums = [np.append(0, np.cumsum(x))[ends] for x in (best[at].astype(np.int64), count[at])]
            yield (batch.drop_columns(["links"])
                   .append_column("n_best", pa.array(np.diff(sums[0])))
                   .append_column("count_sum", pa.array(np.diff(sums[1]))))

    return aligned.mapInArrow(scan, aligned.drop("links").withColumn("n_best", F.lit(0).cast("long"))
                              .withColumn("count_sum", F.lit(0).cast("long")).schema)


def alignment(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """The measures of every document of ``docs`` (``doc_id`` and ``text``).

    Returns ``doc_id``, the numbers of tokens by A and B, of groups and links, ``n_best``,
    ``count_sum`` and ``groups_sha256``. Null, empty and changed texts have zeros and an empty digest.
    """
    aligned = stored(aligned_texts(docs, byte_path, piece_path), "aligned-texts")
    size_b = sentence_pieces.model_at(piece_path).size
    measured = stored(with_link_counts(aligned, link_counts(aligned), size_b), "alignment-measures")
    keys = stored(docs.select("doc_id", _key(F.col("text").cast("string"))), "text-keys")
    found = weighed_lookup(keys, measured, "key", "copies")
    return found.select(F.col("doc_id").cast("long").alias("doc_id"),
                        *[F.coalesce(x, F.lit(0).cast("long")).alias(x)
                          for x in (*MEASURES, "n_best", "count_sum")],
                        F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
