"""SentencePiece ids and texts against the library's own."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from paddock.llm import jobs, sentence_pieces


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


def odd_texts():
    rng = random.Random(11)
    parts = ["a", "b", "in", "er", " ", "  ", "the", "▁", "\n", "é", "漢", "0", "ing", ".", "😀", "\x07"]
    return ["", " ", " " * 37, "▁a▁▁b", "aaaa" * 20, "ababab aba" * 9, "<s></s><unk>", "\x00", "ﬁ",
            "a" * 700, " " * 700 + "x" + " " * 600, "   return x\n\n\t", "https://a.example/b_c?d=1",
            *("".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(2000)),
            *("".join(rng.choice("abcdeinrstho ") for _ in range(rng.randrange(700)))
              for _ in range(100))]


def test_ids_and_texts_equal_the_library(path, library):
    model, texts = sentence_pieces.model_at(path), odd_texts()
    found = list(sentence_pieces.encoded_texts(model, pa.array(texts)))
    for text, ids, want in zip(texts, found, library.encode(texts), strict=True):
        assert ids.tolist() == want, text[:80]
        assert model.decode(ids).decode() == library.decode(want), text[:80]


def test_long_texts_are_cut_where_no_piece_lies(path, library, monkeypatch):
    monkeypatch.setattr(sentence_pieces, "BLOCK", 50)
    texts = [" ".join(odd_texts()[40:80]), "  " * 200 + "end", "word " * 100]
    found = sentence_pieces.encoded_texts(sentence_pieces.model_at(path), pa.array(texts))
    assert [x.tolist() for x in found] == library.encode(texts)


def test_any_ids_decode_like_the_library(path, library):
    model, rng = sentence_pieces.model_at(path), random.Random(12)
    blank = library.piece_to_id("▁")
    for _ in range(2000):
        ids = [rng.choice([rng.randrange(3, 259), rng.randrange(3, 32000), 0, blank])
               for _ in range(rng.randrange(9))]
        assert model.decode(np.array(ids, dtype=np.int64)).decode() == library.decode(ids), ids


def test_digests_of_documents(spark, path, library, scratch_dir):
    texts = [None, "", "One  two.\n", "▁x", "Größe " * 500]
    rows = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    rows.write.parquet(f"{scratch_dir}/documents.parquet")
    sha = lambda data: hashlib.sha256(data).hexdigest()
    want = {}
    for k, text in enumerate(texts):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        want[k] = (len(ids), sha(np.array(ids, "<u4").tobytes()), sha(library.decode(ids).encode()))
    found = jobs.encoded_documents(spark, scratch_dir).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == want
    none = rows.where("false").select(sentence_pieces.encode(rows.text, path).alias("ids"))
    assert none.collect() == []


def test_results_are_handed_back_in_small_parts():
    texts = pa.array([str(k) for k in range(1300)])
    parts = list(sentence_pieces.in_parts(iter([texts, texts[:0], texts[:3]])))
    assert max(len(x) for x in parts) <= sentence_pieces.ROWS
    assert [x for part in parts for x in part.to_pylist()] == texts.to_pylist() + texts[:3].to_pylist()
