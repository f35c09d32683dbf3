"""Token alignment against plain loops over both libraries' own tokens."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from paddock.llm import token_alignment
from paddock.llm.tokens import ByteTokens

TEXTS = ["The cat sat.", "The cat sat.", "The cat sat.", "The dogs' reported situation 2024!", None, "",
         " ", "Größe und  Höhe\n\n漢字 😀", "a▁b", "<s> </s> <|endoftext|>", "   x\t", "naïve " * 90,
         "internationalisation of counterrevolutionaries", "\x00\x07", "The"]


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], x)
            for x in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_groups(text, a_model, b_model, values):
    """Groups of (id, end) pairs by walking both token lists side by side."""
    whole = b" " + text.encode()
    lists = []
    names = [a_model.id_to_token(k) for k in a_model.encode(" " + text, add_special_tokens=False).ids]
    lists.append([(a_model.token_to_id(x), bytes(values[c] for c in x)) for x in names])
    lists.append([(k, bytes([int(b_model.id_to_piece(k)[3:5], 16)]) if b_model.is_byte(k)
                   else b_model.id_to_piece(k).replace("▁", " ").encode())
                  for k in b_model.encode(text)])
    if not text or any(b"".join(data for _, data in x) != whole for x in lists):
        return []
    groups, part, ends = [], ([], []), [0, 0]
    while any(lists):
        side = 0 if ends[0] <= ends[1] and lists[0] else 1
        token, data = lists[side].pop(0)
        part[side].append(token)
        ends[side] += len(data)
        if ends[0] == ends[1]:
            groups.append(part)
            part = ([], [])
    return groups


def test_alignment_equals_plain_loops(spark, paths):
    a_model, b_model = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    a_model.encode_special_tokens = True
    values = token_alignment.aligner_for(*paths).a.byte_of
    groups = [plain_groups(x or "", a_model, b_model, values) for x in TEXTS]
    links = [[(a[-1], b[-1]) for a, b in x] for x in groups]
    counts = Counter(pair for x in links for pair in x)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    docs = spark.createDataFrame([(k, x, 1) for k, x in enumerate(TEXTS)],
                                 "doc_id long, text string, copies int")
    found = {r.doc_id: tuple(r)[1:] for r in token_alignment.alignment(docs, *paths).collect()}
    assert len(found) == len(TEXTS)
    for k, (parts, pairs) in enumerate(zip(groups, links, strict=True)):
        text = ";".join("|".join(",".join(map(str, side)) for side in part) for part in parts)
        assert found[k] == (
            sum(len(a) for a, _ in parts), sum(len(b) for _, b in parts), len(parts), len(pairs),
            sum(counts[x] == highest[x[1]] for x in pairs), sum(counts[x] for x in pairs),
            hashlib.sha256(text.encode()).hexdigest() if parts else ""), TEXTS[k]


def test_byte_level_ids_equal_the_library(paths):
    """Words around every kind of character, so that each may end a word or not."""
    model = Tokenizer.from_file(paths[0])
    model.encode_special_tokens = True
    marks = [chr(k) for k in [*range(0x3100), 0xFEFF, 0x1F600]]
    texts = [f"a{c}b 1{c}2 {c} {c}{c}x .{c}. {c}" for c in marks] + [f"{c} a" for c in marks]
    data = [np.frombuffer(f" {x}".encode(), dtype=np.uint8) for x in texts]
    encoder = ByteTokens(paths[0])
    for _ in range(2):  # from the tokenizer, then from the cache
        ids, ends = encoder.encode(np.concatenate(data), np.cumsum([len(x) for x in data]))
        for text, found in zip(texts, np.split(ids, ends[:-1]), strict=True):
            assert found.tolist() == model.encode(" " + text, add_special_tokens=False).ids, text


def test_long_texts_are_tokenised_in_parts(paths, monkeypatch):
    long = "".join(f"word{k} and  more\n text {k}. Größe é " for k in range(300))
    both = token_alignment.aligner_for(*paths)

    def found():
        groups = token_alignment._groups(pa.array(["a b", long, "c", "d"]))
        return [x for group in groups for x in both.aligned(group)]

    whole = found()
    monkeypatch.setattr(token_alignment, "BLOCK", 100)
    assert len(whole) == 4 and found() == whole


def test_empty_table(spark, paths):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.alignment(docs, *paths).collect() == []
