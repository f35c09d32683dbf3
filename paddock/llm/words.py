"""Words of UTF-8 buffers as 64-bit hashes, computed on whole Arrow batches with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; longer runs are cut at word ends, which bounds the memory.
BLOCK = 1 << 20

_random = np.random.default_rng(20240229)
_BYTE = _random.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}

#: Space, tab, line feed, vertical tab, form feed and carriage return.
BLANK = np.zeros(256, dtype=bool)
BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: Bytes with A-Z as a-z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def mix(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 64-bit numbers that scatters close values."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def texts_of(column: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each text of a string column; a null counts as an empty text."""
    wide = pa.types.is_large_string(column.type)
    ends = np.frombuffer(column.buffers()[1], dtype=np.int64 if wide else np.int32)
    ends = ends[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    for start, end, there in zip(ends[:-1], ends[1:], column.is_valid().to_pylist(), strict=True):
        yield data[start:end] if there else data[:0]


def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, ``size`` of each at least."""
    size = 1 << max(20, int(size - 1).bit_length())
    if size not in _powers:
        table = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            table.append(np.multiply.accumulate(steps))
        _powers.clear()
        _powers[size] = tuple(table)
    return _powers[size]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``data[start:end]``; equal bytes have equal hashes anywhere."""
    power, inverse = _power_table(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[data] * power[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def blocks(data: np.ndarray, size: int = BLOCK) -> Iterator[np.ndarray]:
    """``data`` in pieces of about ``size`` bytes that end at a blank (or at the end)."""
    start = 0
    while start < len(data):
        end = min(len(data), start + size)
        while end < len(data):
            blank = np.flatnonzero(BLANK[data[end:end + size]])
            if len(blank):
                end += int(blank[0])
                break
            end = min(len(data), end + size)
        yield data[start:end]
        start = end


def word_hashes(text: np.ndarray) -> np.ndarray:
    """Hashes of a text's words (runs without blanks, A-Z as a-z), in order."""
    found = []
    for piece in blocks(text):
        edges = np.diff(np.concatenate(([True], BLANK[piece], [True])).astype(np.int8))
        found.append(hash_spans(LOWER[piece], np.flatnonzero(edges == -1),
                                np.flatnonzero(edges == 1)))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def shingle_set(text: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words.

    A text with fewer words has one shingle, all its words; one without words has none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    runs = np.full(count, size, dtype=np.uint64)
    for k in range(size):
        runs = mix(runs * np.uint64(0xD6E8FEB86659FD93) + words[k:k + count])
    return np.unique(runs)
