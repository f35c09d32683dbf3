"""Archives, packing and shards: exact round trips."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from paddock.llm import frames, packing, sharding, warc
from paddock.llm.tokens import WordTokens


def archived(spark, rows, path):
    table = spark.createDataFrame(rows, "id long, uri string, payload binary")
    warc.write_archives(warc.with_revisits(table), path, "2024-01-01T00:00:00Z")
    return warc.read_archives(spark, path)


def test_archives_come_back_whole(spark, scratch_dir):
    big = bytes(range(256)) * 70_000  # its length needs the top byte of the member's trailer
    rows = [(1, "http://a", b"x" * 1000), (2, "http://b", b"x" * 1000), (3, None, b"small"),
            (4, "u\r\nv", b"small"), (5, "http://c", None), (6, "http://d", b"WARC/1.1\r\n\r\n" * 200),
            (7, "http://e", big), (None, "http://f", b"y")]
    got = archived(spark, rows, f"{scratch_dir}/warc").collect()
    assert not any(r.problem for r in got)
    by = {r.record_id: r for r in got}
    assert (by["1"].record_type, by["1"].refers_to, by["1"].payload_bytes) == ("revisit", "2", 1000)
    assert {k: by[k].payload for k in "234567"} == {
        str(i): p or b"" for i, _, p in rows[1:7]}
    assert by["1"].payload_digest == by["2"].payload_digest


def test_damaged_archives_lose_only_damaged_records():
    def record(k):
        body = f"payload {k} ".encode() * 50
        head = (f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:record:{k}>\r\n"
                f"WARC-Payload-Digest: sha1:{hashlib.sha1(body).hexdigest()}\r\n"
                f"Content-Length: {len(body)}\r\n\r\n")
        return head.encode() + body + b"\r\n\r\n"

    rng = random.Random(1)
    for packed in (True, False):
        parts = [zlib.compress(record(k), wbits=31) if packed else record(k) for k in range(20)]
        data = bytearray(b"".join(parts))
        ends = np.cumsum([len(p) for p in parts])
        hurt = set()
        for _ in range(3):  # deliberately corrupted bytes
            at = rng.randrange(len(data) - 60)
            data[at:at + 3] = b"\x00\xff\x00"
            hurt |= {int(np.searchsorted(ends, at + d, "right")) for d in range(3)}
        found = list(warc.salvage(bytes(data) + parts[0][:40]))
        ids = {int(h["warc-record-id"][12:-1]) for _, _, h, _ in found if h}
        assert set(range(20)) - hurt <= ids
        at = 0
        for position, length, _, _ in found:
            assert position == at
            at += length
        assert at == len(data) + 40 and any(h is None for _, _, h, _ in found)


def test_a_header_cut_anywhere_leaves_the_next_record_whole():
    # Deliberately cut archives: the first record stops within its header.
    first = (b"WARC/1.1\r\nWARC-Type: revisit\r\nWARC-Record-ID: <urn:record:1>\r\n"
             b"WARC-Refers-To: <urn:record:99>\r\nContent-Length: 0\r\n\r\n")
    second = (b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:record:2>\r\n"
              b"Content-Length: 4\r\n\r\npage\r\n\r\n")
    for cut in range(1, len(first)):
        gap, record = warc.salvage(first[:cut] + second)
        assert gap == (0, cut, None, b"")
        assert (record[:2], record[3]) == ((cut, len(second)), b"page")
        assert record[2]["warc-record-id"] == "<urn:record:2>" and "warc-refers-to" not in record[2]


def test_archive_files_end_by_size(spark, scratch_dir):
    rng = np.random.default_rng(3)
    table = spark.createDataFrame([(k, "u", rng.bytes(5000)) for k in range(40)],
                                  "id long, uri string, payload binary").coalesce(1)
    path = f"{scratch_dir}/sized"
    warc.write_archives(warc.with_revisits(table).coalesce(1), path, "2024-01-01T00:00:00Z", 20_000)
    sizes = [r.length for r in spark.read.format("binaryFile").load(path).collect()]
    assert len(sizes) > 5 and max(sizes) < 26_000
    found = warc.read_archives(spark, path).collect()
    assert sorted(int(r.record_id) for r in found) == list(range(40))


def test_lookups_are_the_same_sent_or_salted(spark, monkeypatch):
    left = spark.createDataFrame([(k % 3 or None, k) for k in range(90)], "key long, row long")
    right = spark.createDataFrame([(1, "a"), (5, "b")], "key long, value string")
    found = []
    for sent in (frames.SENT_BYTES, -1):
        monkeypatch.setattr(frames, "SENT_BYTES", sent)
        found.append(sorted((r.row, r.value) for r in
                            frames.salted_lookup(left, right, "key", "row").collect()))
    assert found[0] == found[1] == [(k, "a" if k % 3 == 1 else None) for k in range(90)]


def test_records_of_other_writers_are_valid():
    body = b"<p>page</p>" * 9
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + body

    def record(k, content, digest):
        head = (f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: {k}\r\n"
                f"WARC-Payload-Digest: sha1:{digest}\r\nContent-Length: {len(content)}\r\n\r\n")
        return head.encode() + content + b"\r\n\r\n"

    sha1 = hashlib.sha1(body)
    good = [record(1, block, base64.b32encode(sha1.digest()).decode()),
            record(2, block, sha1.hexdigest()), record(3, body, sha1.hexdigest().upper())]
    ids = lambda data: [h and h["warc-record-id"] for _, _, h, _ in warc.salvage(data)]
    assert ids(b"".join(good)) == ["1", "2", "3"]
    # A deliberately corrupted record between good ones, in one gzip member.
    hurt = good[1].replace(b"page", b"pagf", 1)
    assert ids(zlib.compress(good[0] + hurt + good[2], wbits=31)) == ["1", None, "3"]
    # The same with a corrupted end of the member.
    assert ids(zlib.compress(b"".join(good), wbits=31)[:-8] + bytes(8)) == ["1", "2", "3", None]


def test_records_with_long_headers_come_back():
    head = f"WARC/1.1\r\nWARC-Target-URI: http://a/{'x' * 70_000}\r\nContent-Length: 2\r\n\r\n"
    for data in (record := head.encode() + b"ab\r\n\r\n", zlib.compress(record, wbits=31)):
        assert [block for _, _, _, block in warc.salvage(data)] == [b"ab"]


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def test_words_from_the_cache_equal_the_tokenizer(tokenizer):
    rng = random.Random(2)
    parts = ["The", "it's", "'s", "don't", "é", "é", "ÉCOLE", "«x.»", "..'s", "12.5", "a_b", "%%%",
             "<|endoftext|>", "<|", " ", "　", "\x1c", " ", "\n", "\t", "İ", "ΑΣ", "😀", "x" * 50, "-", "ﬁ"]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randrange(30)))
             for _ in range(500)]
    plain = [t for t in texts if "<|endoftext|>" not in t]
    encoder = WordTokens(tokenizer)
    for group in (texts, plain, plain):
        raw = [np.frombuffer(t.encode(), np.uint8) for t in group]
        ids, ends = encoder.encode(np.concatenate(raw), np.cumsum([len(x) for x in raw]))
        want = [x.ids for x in encoder.tokenizer.encode_batch(group, add_special_tokens=False)]
        assert [x.tolist() for x in np.split(ids, ends[:-1])] == want


def test_packing_loses_no_token(spark, tokenizer):
    rng = random.Random(3)
    texts = [" ".join(rng.choice(["the", "of", "and"]) for _ in range(int(rng.lognormvariate(5.5, 1.2))))
             for _ in range(700)] + ["", None, "a b " * 300_000] + ["same text"] * 50
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = packing.packed(packing.token_pieces(docs, tokenizer)).collect()
    pieces, sequences = defaultdict(dict), defaultdict(list)
    for r in rows:
        pieces[r.doc_id][r.start] = np.frombuffer(r.ids, "<u4")
        sequences[r.sequence_id].append((r.offset, r.length))
    encoder = WordTokens(tokenizer).tokenizer
    for k in (0, 5, 700, 701, 702, 703):
        want = encoder.encode(texts[k] or "", add_special_tokens=False).ids + [2]
        assert np.concatenate([pieces[k][s] for s in sorted(pieces[k])]).tolist() == want
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 4096
    assert sum(r.length for r in rows) > 0.97 * 4096 * len(sequences)
    assert packing.packed(packing.token_pieces(docs.limit(0), tokenizer)).count() == 0


def test_cutting_plan_meets_the_demand():
    size, demand = np.array([3, 5, 7, 11]), np.array([40, 33, 21, 9])
    plan = packing.cutting_patterns(size, demand, 16)
    made = Counter()
    for pattern, times in plan:
        assert sum(size[k] * n for k, n in pattern.items()) <= 16
        made.update({k: n * times for k, n in pattern.items()})
    assert [made[k] for k in range(4)] == demand.tolist()
    assert sum(times for _, times in plan) <= -(-int(size @ demand) // 16) + 2


def test_shards_grow_into_the_new_one_only(spark):
    keys = np.arange(50_000, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    last = sharding.jump(keys, 1)
    assert not last.any()
    for n in range(2, 30):
        now = sharding.jump(keys, n)
        assert ((now == last) | (now == n - 1)).all()
        assert abs((now == n - 1).mean() - 1 / n) < 0.01
        last = now
    rows = spark.createDataFrame([(k % 900,) for k in range(3000)] + [(None,)] * 5, "doc_id long")
    placed = sharding.sharded(rows, shards=7).collect()
    slots = defaultdict(list)
    for r in placed:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 7)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert sharding.sharded(rows.limit(0)).count() == 0
