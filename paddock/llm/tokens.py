"""Token ids of texts with a public tokenizer, word by word from a cache.

For tokenizers that drop white space, the ids of a text are those of its words put together, so a
word that was seen before costs a look-up instead of a run of the tokenizer.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

from paddock.llm import words

#: Bytes of text to encode at a time; a task's memory grows with it.
BLOCK = 1 << 18
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_SIGN = np.zeros(256, dtype=bool)
_SIGN[0x21:0x7F] = ~_LETTER[0x21:0x7F]


#: What stands between new words that are encoded together; itself always one id.
_MARK = b"|"


class IdCache:
    """Ids of the words seen so far, in tables of fixed size: a word has two places it may stand in,
    and the ids of all words lie one after another. A full cache starts again."""

    def __init__(self, kind: type, slots: int = 1 << 20, ids: int = 1 << 22) -> None:
        self.keys = np.zeros(slots, dtype=np.uint64)
        self.starts, self.sizes = np.zeros(slots, dtype=np.int32), np.zeros(slots, dtype=np.int32)
        self.ids, self.used = np.zeros(ids, dtype=kind), 0

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        last = np.uint64(len(self.keys) - 1)
        return (keys & last).astype(np.int64), (keys >> np.uint64(32) & last).astype(np.int64)

    def ids_of(self, keys: np.ndarray, encode: Callable[[np.ndarray], tuple]) -> tuple:
        """Ids of the words with these hashes, one word after another, and where each word begins.

        ``encode`` takes the positions of new words and returns their ids and their numbers of ids.
        """
        one, two = self._places(keys)
        at = np.where(self.keys[one] == keys, one, two)
        starts, sizes = self.starts[at].astype(np.int64), self.sizes[at].astype(np.int64)
        missed = np.flatnonzero((self.keys[at] != keys) | (sizes == 0))
        if len(missed):
            _, first, back = np.unique(keys[missed], return_index=True, return_inverse=True)
            new = missed[first]
            ids, count = encode(new)
            if self.used + len(ids) > len(self.ids):
                fresh = IdCache(self.ids.dtype, len(self.keys), max(len(self.ids), 4 * len(keys), 4 * len(ids)))
                self.__dict__.update(fresh.__dict__)
                return self.ids_of(keys, encode)
            self.ids[self.used:self.used + len(ids)] = ids
            begin = self.used + np.cumsum(count) - count
            self.used += len(ids)
            starts[missed], sizes[missed] = begin[back], count[back]
            one, two = self._places(keys[new])
            # Of words that meet in a place, the one written last stands there in all three arrays.
            at = np.where(self.sizes[one] == 0, one, two)
            self.keys[at], self.starts[at], self.sizes[at] = keys[new], begin, count
        total = np.concatenate(([0], np.cumsum(sizes)))
        return self.ids[np.repeat(starts - total[:-1], sizes) + np.arange(total[-1])], total


class WordTokens:
    """Encodes UTF-8 text with a tokenizer that drops white space, word by word from a cache."""

    def __init__(self, path: str) -> None:
        # Spark runs a task per core; threads of the tokenizer's own would only cost memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [x.content.encode() for x in
                        self.tokenizer.get_added_tokens_decoder().values()]
        self.kind = np.uint16 if self.tokenizer.get_vocab_size() < 1 << 16 else np.uint32
        self.cache = IdCache(self.kind)
        self.mark, = self.tokenizer.encode(_MARK.decode(), add_special_tokens=False).ids

    def encode(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of several texts that stand one after another in ``data``, and where each text's
        ids end. ``ends`` has the texts' own ends."""
        raw = data.tobytes()
        if any(x in raw for x in self.special):
            return self._whole(data, ends)
        starts, stops = _pieces(data, ends)

        def encoded(new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            return self._together([raw[a:b] for a, b in zip(starts[new].tolist(), stops[new].tolist(),
                                                            strict=True)])

        ids, total = self.cache.ids_of(words.hash_spans(words.LOWER[data], starts, stops), encoded)
        return ids, total[np.searchsorted(starts, ends, "left")]

    def _together(self, found: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of different words and how many each has. Texts of many words with a mark after each
        cost less than a text for each word."""
        odd = [k for k, x in enumerate(found) if _MARK in x]
        marked = [b"" if _MARK in x else x for x in found] if odd else found
        texts = [(b" %b " % _MARK).join([*marked[k:k + 50], b""]) for k in range(0, len(found), 50)]
        encoded = [x.ids for x in self.tokenizer.encode_batch_fast(
            [x.decode("utf-8", "replace") for x in texts + [found[k] for k in odd]],
            add_special_tokens=False)]
        joined = np.array(list(chain(*encoded[:len(texts)])), dtype=self.kind)
        marks = np.flatnonzero(joined == self.mark)
        count, ids = np.diff(marks, prepend=-1) - 1, np.delete(joined, marks)
        if odd:
            parts = np.split(ids, np.cumsum(count)[:-1])
            for k, x in zip(odd, encoded[len(texts):], strict=True):
                parts[k], count[k] = np.array(x, dtype=self.kind), len(x)
            ids = np.concatenate(parts)
        return ids, count

    def _whole(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same for texts that contain the name of a special token."""
        texts = [data[a:b].tobytes().decode("utf-8", "replace")
                 for a, b in zip([0, *ends[:-1]], ends, strict=True)]
        found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.array(list(chain(*found)), dtype=self.kind), np.cumsum([len(x) for x in found])


def _pieces(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and stops of the runs without blanks, also cut where a sign follows a letter or
    digit: tokenizers of this kind part them anyway."""
    blank = words.BLANK[data]
    new = np.zeros(len(data), dtype=bool)
    new[1:] = blank[:-1] | (_SIGN[data[1:]] & _LETTER[data[:-1]])
    new[:1] = True
    new[ends[ends < len(data)]] = True
    edges = np.flatnonzero(new | blank)
    stops = np.append(edges[1:], len(data))
    kept = ~blank[edges]
    return edges[kept], stops[kept]


class ByteTokens:
    """Encodes UTF-8 text with a byte-level tokenizer, whose tokens never reach over a blank between
    words, from a cache of words with the blank before them."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.size = self.tokenizer.get_vocab_size()
        visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        hidden = [b for b in range(256) if b not in visible]
        #: The byte that each character of the vocabulary stands for.
        self.byte_of = {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}
        self.bytes = [b""] * self.size
        for token, k in self.tokenizer.get_vocab().items():
            self.bytes[k] = bytes(self.byte_of[c] for c in token if c in self.byte_of)
        self.lengths = np.array([len(x) for x in self.bytes])
        self.cache = IdCache(np.uint32, ids=1 << 23)

    def encode(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of several texts, each with the blank before it, and where each text's ids end."""
        inside = _LETTER | _SIGN
        before, after = np.zeros(len(data) + 1, dtype=bool), np.zeros(len(data) + 1, dtype=bool)
        # Characters of two bytes from U+00C0 on are no white space either.
        two = (data >= 0xC3) & (data < 0xE0)
        before[1:], after[:-1] = inside[data], inside[data] | two
        before[2:] |= two[:-1]
        new = np.zeros(len(data) + 1, dtype=bool)
        new[1:-1] = (data[1:] == 0x20) & before[1:-1] & np.append(after[2:-1], False)
        new[0] = new[ends] = True
        edges = np.flatnonzero(new)
        starts, stops = edges[:-1], edges[1:]
        plain = (data[starts] == 0x20) & after[np.minimum(starts + 1, len(data))] & before[stops]

        def encoded(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            size = stops[found] - starts[found]
            # Words that begin and end as inside a text are encoded as one text.
            joined = plain[found]
            texts = ["".join(text(k) for k in found[joined]), *(text(k) for k in found[~joined])]
            first, *others = (np.array(x.ids, dtype=np.int64) for x in
                              self.tokenizer.encode_batch_fast(texts, add_special_tokens=False))
            count = np.zeros(len(found), dtype=np.int64)
            reached = np.searchsorted(np.cumsum(self.lengths[first]), np.cumsum(size[joined])) + 1
            count[joined] = np.diff(reached, prepend=0)
            count[~joined] = [len(x) for x in others]
            ids = np.zeros(count.sum(), dtype=np.int64)
            of = np.repeat(joined, count)
            ids[of] = first
            ids[~of] = np.concatenate([*others, first[:0]])
            return ids, count

        raw = data.tobytes()
        text = lambda k: raw[starts[k]:stops[k]].decode()
        ids, total = self.cache.ids_of(words.hash_spans(data, starts, stops), encoded)
        return ids, total[np.searchsorted(starts, ends, "left")]

    @staticmethod
    def parts(text: np.ndarray, size: int) -> Iterator[np.ndarray]:
        """A text in parts of ``size`` bytes or more that end where a word may be cut off."""
        raw, start = text.tobytes(), 0
        while start < len(raw):
            end = raw.find(b" ", start + size)
            while end > 0 and not (raw[end - 1:end] + raw[end + 1:end + 2]).isalnum():
                end = raw.find(b" ", end + 1)
            end = end if end > 0 else len(raw)
            yield text[start:end]
            start = end
