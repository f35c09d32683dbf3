"""SentencePiece encoding and decoding of whole columns, by merge rounds over flat arrays.

Byte-pair models merge the pair of neighbouring symbols whose piece has the best rank, the leftmost
first, until no pair is a piece. Here the different words of many texts are merged together: each
round finds every word's best rank and merges all places that have it, then closes the gaps. A cache
keeps the ids of the words merged last.
"""

from __future__ import annotations

import codecs
import heapq
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from paddock.llm import words
from paddock.llm.tokens import IdCache

#: Bytes of text encoded at a time; a task's memory grows with it.
BLOCK = 1 << 18
#: Rows whose results are handed back at a time, so that few of them are held.
ROWS = 512
#: Words of more symbols are merged one pair at a time, whose time grows less with their length.
LONG = 512
_SPACE, _NONE = "▁", np.int64(1 << 40)
_CONTINUES = (np.arange(256) & 0xC0) == 0x80

_models: dict[tuple[type, str], Pieces] = {}


class Pieces:
    """The pieces of a SentencePiece model with byte fallback, as bytes, to decode ids."""

    def __init__(self, path: str) -> None:
        model = SentencePieceProcessor(model_file=path)
        self.size = model.get_piece_size()
        self.begin, self.end = model.bos_id(), model.eos_id()
        names = [model.id_to_piece(k) for k in range(self.size)]
        inner = [k for k in range(self.size) if not (model.is_control(k) or model.is_unknown(k)
                                                     or model.is_byte(k) or model.is_unused(k))]
        bytes_of = [b"" if model.is_control(k) else bytes([int(names[k][3:5], 16)])
                    if model.is_byte(k) else model.decode([k]).encode() if model.is_unknown(k)
                    else names[k].replace(_SPACE, " ").encode() for k in range(self.size)]
        self.of_byte = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.is_byte = np.isin(np.arange(self.size), self.of_byte)
        self.opens = np.isin(np.arange(self.size), [k for k in inner if names[k][0] == _SPACE])
        self.lengths = np.array([len(x) for x in bytes_of], dtype=np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(bytes_of), dtype=np.uint8)

    def decode(self, ids: np.ndarray) -> bytes:
        """The UTF-8 text of ``ids``; a byte that is part of no character becomes U+FFFD."""
        ids = ids.astype(np.int64)
        size = self.lengths[ids]
        total = np.cumsum(size)
        at = np.repeat(self.starts[ids] - total + size, size) + np.arange(total[-1] if len(ids) else 0)
        text = self.bytes[at].tobytes()
        if self.is_byte[ids].any():
            text = text.decode(errors="paddock_each_byte").encode()
        shown = ids[size > 0]
        return text[1:] if len(shown) and self.opens[shown[0]] else text


class PieceModel(Pieces):
    """A byte-pair SentencePiece model with byte fallback, to encode texts too.

    A symbol is a piece's id, or the number of pieces plus a character's code point where the
    character is no piece. Only models that take texts as they are (with one blank put before them)
    are supported; others raise ``ValueError``.
    """

    def __init__(self, path: str) -> None:
        super().__init__(path)
        model = SentencePieceProcessor(model_file=path)
        if model.normalize(" ÁＡ  b ") != "▁▁ÁＡ▁▁b▁":
            raise ValueError(f"{path}: models that change the text are not supported")
        inner = [k for k in range(self.size) if not (model.is_control(k) or model.is_unknown(k)
                                                     or model.is_byte(k) or model.is_unused(k))]
        ids = {model.id_to_piece(k): k for k in inner}
        self.of_char = np.arange(0x110000, dtype=np.int32) + np.int32(self.size)
        for name, k in ids.items():
            if len(name) == 1:
                self.of_char[ord(name)] = k
        scores = np.array([-model.get_score(k) for k in inner])
        ranks = dict(zip(inner, np.unique(scores, return_inverse=True)[1].tolist(), strict=True))
        pairs: dict[int, tuple[int, int]] = {}
        self.meet = np.zeros((256, 256), dtype=bool)
        for name, k in ids.items():
            data = name.replace(_SPACE, " ").encode()
            for at in range(1, len(data)):
                self.meet[data[at - 1], data[at]] = True
            for at in range(1, len(name)):
                left, right = (ids.get(x, self.size + ord(x) if len(x) == 1 else -1)
                               for x in (name[:at], name[at:]))
                if left >= 0 and right >= 0:
                    pairs[left << 21 | right] = (ranks[k], k)
        self._place_pairs(pairs)
        self.cache = IdCache(np.uint16 if self.size < 1 << 16 else np.uint32)
        # Pieces that can merge again at no worse a rank than their own.
        self.hasty = np.zeros(self.size + 0x110000, dtype=bool)
        for pair, (rank, _) in pairs.items():
            for part in (pair >> 21, pair & (1 << 21) - 1):
                self.hasty[part] |= rank <= ranks.get(part, -1)

    @cached_property
    def pairs(self) -> dict[int, tuple[int, int]]:
        """Rank and id of the piece that each pair of symbols makes."""
        there = self.keys >= 0
        found = zip(self.rank[there].tolist(), self.merged[there].tolist(), strict=True)
        return dict(zip(self.keys[there].tolist(), found, strict=True))

    def _place_pairs(self, pairs: dict[int, tuple[int, int]]) -> None:
        """A table of the pairs by a hash of theirs; where two share a place, one moves on."""
        self.shift = np.uint64(62 - max(len(pairs), 1).bit_length())
        places = 1 << 64 - int(self.shift)
        self.keys = np.full(places, -1, dtype=np.int64)
        self.rank, self.merged = np.full(places, _NONE), np.zeros(places, dtype=np.int64)
        keys = np.array(list(pairs), dtype=np.int64)
        for key, at in zip(pairs, self._place(keys).tolist(), strict=True):
            while self.keys[at] >= 0:
                at = (at + 1) % places
            self.keys[at], (self.rank[at], self.merged[at]) = key, pairs[key]

    def _place(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def _lookup(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and id of the piece that each pair makes; a rank of ``_NONE`` where it is none."""
        keys = left << 21 | right
        at = self._place(keys)
        there = self.keys[at]
        lost = np.flatnonzero((there != keys) & (there >= 0))
        while len(lost):
            at[lost] = (at[lost] + 1) % len(self.keys)
            there = self.keys[at[lost]]
            lost = lost[(there != keys[lost]) & (there >= 0)]
        return self.rank[at], self.merged[at]

    def merge(self, symbols: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merges the words whose symbols follow each other in ``symbols``; ``of`` numbers the word
        of each. Returns both after the last merge."""
        done = []
        while len(symbols) > 1:
            rank, piece = self._lookup(symbols[:-1], symbols[1:])
            rank[of[:-1] != of[1:]] = _NONE
            rank, piece = np.append(rank, _NONE), np.append(piece, 0)
            first = np.flatnonzero(np.concatenate(([True], of[1:] != of[:-1])))
            count = np.diff(np.append(first, len(of)))
            best = np.repeat(np.minimum.reduceat(rank, first), count)
            open_ = best < _NONE
            done.append((symbols[~open_], of[~open_]))
            symbols, of, rank, piece, best = (x[open_] for x in (symbols, of, rank, piece, best))
            if not len(symbols):
                break
            # Of places side by side, every second one merges, starting with the leftmost.
            at = np.flatnonzero(rank == best)
            run = np.concatenate(([True], np.diff(at) > 1))
            at = at[(np.arange(len(at)) - np.flatnonzero(run)[np.cumsum(run) - 1]) % 2 == 0]
            at = at[self._in_turn(at, symbols, of, best, piece)]
            symbols[at] = piece[at]
            kept = np.ones(len(symbols), dtype=bool)
            kept[at + 1] = False
            symbols, of = symbols[kept], of[kept]
        done.append((symbols, of))
        symbols, of = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(of, kind="stable")
        return symbols[order], of[order]

    def _in_turn(self, at: np.ndarray, symbols: np.ndarray, of: np.ndarray, best: np.ndarray,
                 piece: np.ndarray) -> np.ndarray:
        """Which of the places ``at`` may merge in this round: a merge whose piece can at once merge
        again, at no worse a rank, makes the places to its right wait."""
        waits = self.hasty[piece[at]]
        some = np.flatnonzero(waits)
        if len(some):
            here, new = at[some], piece[at[some]]
            before, after = np.maximum(here - 1, 0), np.minimum(here + 2, len(symbols) - 1)
            waits[some] = False
            for left, right, near in ((symbols[before], new, before), (new, symbols[after], after)):
                waits[some] |= (self._lookup(left, right)[0] <= best[here]) & (of[near] == of[here])
            beside = np.diff(here) == 2
            beside &= self._lookup(new[:-1], new[1:])[0] <= best[here[1:]]
            waits[some[:-1]] |= beside
            waits[some[1:]] |= beside
        if not waits.any():
            return ~waits
        word = of[at]
        first = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
        earlier = np.cumsum(waits) - waits
        return earlier == np.repeat(earlier[first], np.diff(np.append(first, len(at))))

    def merge_long(self, symbols: list[int]) -> list[int]:
        """Merges one word pair by pair, with the places that can merge in a heap."""
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        heap: list[tuple[int, int, int, int]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right < len(symbols):
                pair = symbols[left] << 21 | symbols[right]
                if pair in self.pairs:
                    heapq.heappush(heap, (self.pairs[pair][0], left, right, pair))

        for k in range(len(symbols) - 1):
            offer(k, k + 1)
        while heap:
            _, left, right, pair = heapq.heappop(heap)
            if symbols[left] < 0 or after[left] != right or symbols[left] << 21 | symbols[right] != pair:
                continue
            symbols[left], symbols[right] = self.pairs[pair][1], -1
            after[left] = after[right]
            if after[left] < len(symbols):
                before[after[left]] = left
            offer(before[left], left)
            offer(left, after[left])
        return [x for x in symbols if x >= 0]

    def encode(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts that stand one after another in ``data``, and where each text's ids end.

        ``data`` is UTF-8 with blanks in place of U+2581, each text with the blank before it.
        """
        new = np.ones(len(data) + 1, dtype=bool)
        new[1:-1] = ~self.meet[data[:-1], data[1:]] & ~_CONTINUES[data[1:]]
        new[ends] = True
        edges = np.flatnonzero(new)
        starts, stops = edges[:-1], edges[1:]

        def encoded(new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            ids, of = self._words(data, starts[new], stops[new])
            return ids, np.bincount(of, minlength=len(new))

        ids, total = self.cache.ids_of(words.hash_spans(data, starts, stops), encoded)
        return ids.astype(np.int64), total[np.searchsorted(starts, ends, "left")]

    def parts(self, text: np.ndarray, size: int) -> Iterator[np.ndarray]:
        """A text in parts of about ``size`` bytes, cut where no piece can lie."""
        start = 0
        while start < len(text):
            end = start + size
            while end < len(text):
                near = text[end - 1:end + size]
                free = np.flatnonzero(~self.meet[near[:-1], near[1:]] & ~_CONTINUES[near[1:]])
                if len(free):
                    end += int(free[0])
                    break
                end += size
            yield text[start:end]
            start = end

    def _words(self, data: np.ndarray, starts: np.ndarray,
               stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words at ``starts``, one word after another, and each id's word."""
        size = stops - starts
        of = np.repeat(np.arange(len(size)), size)
        data = data[np.repeat(starts - np.cumsum(size) + size, size) + np.arange(size.sum())]
        chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), dtype="<u4")
        of = of[~_CONTINUES[data]]
        symbols = self.of_char[np.where(chars == 0x20, ord(_SPACE), chars)].astype(np.int64)
        long = np.bincount(of, minlength=len(size)) > LONG
        short = ~long[of]
        parts = [self.merge(symbols[short], of[short])]
        for k in np.flatnonzero(long):
            found = self.merge_long(symbols[of == k].tolist())
            parts.append((np.array(found, dtype=np.int64), np.full(len(found), k)))
        symbols, of = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.argsort(of, kind="stable")
        return self._with_bytes(symbols[order], of[order])

    def _with_bytes(self, symbols: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Characters that are no piece as the ids of their bytes."""
        odd = symbols >= self.size
        if not odd.any():
            return symbols, of
        data = [chr(c - self.size).encode() for c in symbols[odd].tolist()]
        count = np.ones(len(symbols), dtype=np.int64)
        count[odd] = [len(x) for x in data]
        ids = np.repeat(symbols, count)
        ids[np.repeat(odd, count)] = self.of_byte[np.frombuffer(b"".join(data), dtype=np.uint8)]
        return ids, np.repeat(of, count)


def _each_byte(error: UnicodeError) -> tuple[str, int]:
    return "\ufffd" * (error.end - error.start), error.end


codecs.register_error("paddock_each_byte", _each_byte)


def model_at(path: str, kind: type[Pieces] = PieceModel) -> Pieces:
    """The model in a file, read once in each Python process."""
    if (kind, path) not in _models:
        _models[kind, path] = kind(path)
    return _models[kind, path]


def encoded_texts(model: PieceModel, column: pa.Array) -> Iterator[np.ndarray]:
    """The ids of each text of a column, without begin and end. Short texts are encoded together,
    long ones in blocks; a null or empty text has no ids."""
    blank, group, size = np.array([0x20], dtype=np.uint8), [], 0
    mark = _SPACE.encode()

    def together() -> Iterator[np.ndarray]:
        if group:
            ids, ends = model.encode(np.concatenate(group), np.cumsum([len(x) for x in group]))
            yield from np.split(ids, ends[:-1])

    for text in words.texts_of(column):
        if mark[0] in text and mark in (raw := text.tobytes()):
            text = np.frombuffer(raw.replace(mark, b" "), dtype=np.uint8)
        text = np.concatenate((blank, text)) if len(text) else text
        if len(text) > BLOCK:
            yield from together()
            group, size = [], 0
            yield np.concatenate([model.encode(x, np.array([len(x)]))[0]
                                  for x in model.parts(text, BLOCK)])
            continue
        group.append(text)
        size += len(text)
        if size >= BLOCK:
            yield from together()
            group, size = [], 0
    yield from together()


def in_parts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The rows of ``batches`` in arrays of at most ``ROWS``."""
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            yield batch.slice(start, ROWS)


def encode(text: Column, model_path: str, ends: bool = True) -> Column:
    """A text column as the ids of a SentencePiece model (unsigned 32-bit, little-endian binary).

    ``model_path`` is the model's file on every machine. With ``ends``, the begin and end ids stand
    around each text's ids; a null counts as an empty text.
    """
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = model_at(model_path)
        around = [np.array([x] if ends else [], dtype="<u4") for x in (model.begin, model.end)]
        for batch in in_parts(batches):
            yield pa.array([np.concatenate((around[0], x.astype("<u4"), around[1])).tobytes()
                            for x in encoded_texts(model, batch)], pa.binary())

    return F.arrow_udf(ids, "binary")(F.coalesce(text.cast("string"), F.lit("")))


def decode(ids: Column, model_path: str) -> Column:
    """The text of a column of ids as :func:`encode` gives them; a null has an empty text."""
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = model_at(model_path, Pieces)
        for batch in in_parts(batches):
            yield pa.array([model.decode(np.frombuffer(x, dtype="<u4")).decode()
                            for x in batch.to_pylist()], pa.string())

    return F.arrow_udf(texts, "string")(F.coalesce(ids, F.lit(b"")))

