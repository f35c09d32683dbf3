"""WARC archives: a writer with one gzip member per record, and a reader that salvages.

The reader checks every record. Where a check fails it looks for the next gzip member or version
line that starts a valid record, goes on from there, and reports the bytes in between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.frames import salted_lookup, stored

#: Payloads from this size on are stored once and revisited by their copies.
LEAST_REVISIT = 1000
#: Bytes after which a writing task starts a new file, as a reading task holds a file in memory.
FILE_BYTES = 1 << 27

_MEMBER, _VERSION, _END = b"\x1f\x8b\x08", b"WARC/1.", b"\r\n\r\n"
_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.")
_VERSION_LINE = re.compile(r"WARC/1\.[0-9]+")
_EMPTY = zlib.compress(b"", 1, wbits=31)
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD = ("file string, position long, length long, problem string, record_id string, "
          "record_type string, target_uri string, refers_to string, payload_digest string, "
          "payload_bytes long, payload binary")


def with_revisits(records: DataFrame, least: int = LEAST_REVISIT) -> DataFrame:
    """Adds ``payload_digest``, ``payload_bytes``, ``record_type`` and ``refers_to``.

    ``records`` has ``id`` (long), ``uri`` and ``payload`` (binary; null counts as empty). Of equal
    payloads of ``least`` bytes or more, the one with the largest id is the response and records
    with other ids revisit it. Smaller payloads are all responses.
    """
    payload = F.coalesce("payload", F.lit(b""))
    sized = (records.select("id", "uri", payload.alias("payload"))
             .withColumn("payload_digest", F.sha1("payload"))
             .withColumn("payload_bytes", F.length("payload").cast("long")))
    copies = (sized.where(F.col("payload_bytes") >= least).groupBy("payload_digest")
              .agg(F.max("id").alias("first"), F.count("*").alias("n"))
              .where("n > 1 and first is not null").select("payload_digest", "first"))
    found = salted_lookup(sized, stored(copies, "repeated-payloads"), "payload_digest", "id")
    again = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    return (found.withColumn("record_type", F.when(again, "revisit").otherwise("response"))
            .withColumn("refers_to", F.when(again, F.col("first"))).drop("first"))


def _record_id(key: str) -> Column:
    return F.concat(F.lit("<urn:record:"), F.coalesce(F.col(key).cast("string"), F.lit("")),
                    F.lit(">"))


def write_archives(records: DataFrame, path: str, date: str, file_bytes: int = FILE_BYTES) -> None:
    """Write the records of ``with_revisits`` as WARC 1.1 files under ``path``.

    A revisit holds no payload but names the response, the full payload's digest and its length.
    ``date`` is the records' WARC-Date. A file ends with the record that brings it to ``file_bytes``.
    The files go through Spark's own writer, so ``path`` can be in any store that Spark reaches.
    """
    uri = F.regexp_replace(F.coalesce("uri", F.lit("")), r"[\r\n]", "")
    lines = [
        F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), "record_type"),
        F.concat(F.lit("WARC-Record-ID: "), _record_id("id")), F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), uri),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "payload_digest"),
        F.concat(F.lit("X-Payload-Length: "), F.col("payload_bytes").cast("string")),
        F.when(F.col("refers_to").isNotNull(),
               F.concat(F.lit("WARC-Refers-To: "), _record_id("refers_to"),
                        F.lit(f"\r\nWARC-Profile: {_PROFILE}"))),
    ]
    body = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written = 0
        for batch in batches:
            packed, parts = [], []
            for head, payload in zip(batch.column(0), batch.column(1), strict=True):
                payload = payload.as_py()
                head = f"{head.as_py()}\r\nContent-Length: {len(payload)}".encode()
                member = zlib.compress(head + _END + payload + _END, 1, wbits=31)
                # A member ends with its length; the top byte is 0 below 16 MB and in an empty one.
                member += b"" if member[-1] == 0 else _EMPTY
                packed.append(member[:-1])
                parts.append(written // file_bytes)
                written += len(member)
            yield pa.RecordBatch.from_arrays(
                [pa.array(packed, pa.binary()), pa.array(parts, pa.int64())], ["value", "part"])

    # The text writer copies bytes as they are and adds the separator: here each member's last byte.
    (records.select(F.concat_ws("\r\n", *lines).alias("head"), body.alias("body"))
     .mapInArrow(members, "value binary, part long").select(F.col("value").cast("string"), "part")
     .write.partitionBy("part").option("lineSep", "\0").text(path))


def _member(data: memoryview, start: int, hurt: int | None = None) -> tuple[bytes, int | None]:
    """Content and end of the gzip member at ``start``. If it fails its own checks, the end is None
    and the content is what comes before the damage, which is in the piece at ``hurt``."""
    inflate, parts, at = zlib.decompressobj(wbits=31), [], start
    try:
        while not inflate.eof:
            if at >= len(data):
                return b"".join(parts), None
            step = 1 if hurt is not None and at >= hurt else 65536
            parts.append(inflate.decompress(data[at:at + step]))
            at += step
    except zlib.error:
        # A second try takes that piece byte by byte, to lose nothing that comes before the damage.
        return _member(data, start, at) if hurt is None else (b"".join(parts), None)
    return b"".join(parts), min(at, len(data)) - len(inflate.unused_data)


def _sha1(digest: str) -> str:
    """A digest header's SHA-1 in hex, which may be written in hex or base32; empty for others."""
    kind, _, value = digest.partition(":")
    if kind.lower() != "sha1":
        return ""
    if len(value) == 32:
        try:
            return base64.b32decode(value, casefold=True).hex()
        except ValueError:
            return value
    return value.lower()


def _intact(headers: dict, content: bytes) -> bool | None:
    """Whether a block has its digest; None if there is none to compare with.

    The payload of an HTTP response is its body, but some writers take the whole block.
    """
    if whole := _sha1(headers.get("warc-block-digest", "")):
        return hashlib.sha1(content).hexdigest() == whole
    digest = _sha1(headers.get("warc-payload-digest", ""))
    if headers.get("warc-type") != "response" or not digest:
        return None
    body = content.partition(_END)[2] if content.startswith(b"HTTP/") else content
    return digest in (hashlib.sha1(body).hexdigest(), hashlib.sha1(content).hexdigest())


def _headers(block: bytes) -> dict | None:
    """The fields of a header block by lower-case name; None if it is not one whole header.

    Where a header was cut off, the next record's header follows in the middle of it. That shows in
    a line that is no field, or in a field that comes twice.
    """
    version, *lines = block.decode("utf-8", "replace").split("\r\n")
    if not _VERSION_LINE.fullmatch(version):
        return None
    headers = {}
    for line in lines:
        if line.startswith((" ", "\t")):  # goes on with the field before
            continue
        name, colon, value = line.partition(":")
        name = name.strip().lower()
        if not colon or name in headers and name != "warc-concurrent-to":
            return None
        headers[name] = value.strip()
    return headers


def _record(data: bytes, start: int) -> tuple[dict, bytes, int] | None:
    """Headers, block and end of the record at ``start``; None if it is not whole and right."""
    if not data.startswith(_VERSION, start) or (stop := data.find(_END, start)) < 0:
        return None
    headers = _headers(data[start:stop])
    if headers is None or not headers.get("content-length", "").isdecimal():
        return None
    block = stop + len(_END)
    end = block + int(headers["content-length"])
    if data[end:end + len(_END)] != _END:
        return None
    content = data[block:end]
    if _intact(headers, content) is False:
        return None
    return headers, content, end + len(_END)


def _records(content: bytes) -> Iterator[tuple[dict | None, bytes]]:
    """Headers and block of each valid record of a gzip member; None for each damaged part."""
    at, damaged = 0, False
    while at < len(content):
        if record := _record(content, at):
            yield record[:2]
            at, damaged = record[2], False
        else:
            if not damaged:
                yield None, b""
            damaged, following = True, content.find(_VERSION, at + 1)
            at = following if following >= 0 else len(content)


def salvage(data: bytes) -> Iterator[tuple[int, int, dict | None, bytes]]:
    """``(position, length, headers, block)`` of each valid record, and of each gap between them,
    whose headers are None. Together they cover ``data``, but for empty gzip members.

    Records of one gzip member, and damaged parts between them, have the member's position and
    length. If the member itself is damaged, records in it that have their digest come with length
    0, and a gap follows.
    """
    view, at, gap = memoryview(data), 0, None
    while at < len(data):
        found, end = [], at
        if data.startswith(_MEMBER, at):
            content, stop = _member(view, at)
            found = list(_records(content))
            if stop is None:
                found = [x for x in found if x[0] is not None and _intact(*x)]
            elif not content or any(headers is not None for headers, _ in found):
                end = stop
            else:
                found = []
        elif record := _record(data, at):
            found, end = [record[:2]], record[2]
        if gap is not None and (found or end > at):
            yield gap, at - gap, None, b""
            gap = None
        for headers, block in found:
            yield at, end - at, headers, block
        if end > at:
            at = end
        else:
            gap = at if gap is None else gap
            following = _START.search(data, at + 1)
            at = following.start() if following else len(data)
    if gap is not None:
        yield gap, len(data) - gap, None, b""


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the WARC files under ``path``, gzip or plain, and every damaged gap.

    Gaps have a ``problem`` and only ``file``, ``position`` and ``length`` besides; keep them as
    the quarantine log. ``payload_digest`` and ``payload_bytes`` of a revisit are those of the
    payload that it refers to. Without ``payloads`` that column stays null. A file is read by one
    task, so files should have some hundred MB at most.
    """
    inner = lambda x: re.sub(r"^<urn:record:(.*)>$", r"\1", x) if x else None

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("file", pa.string()), ("position", pa.int64()), ("length", pa.int64()),
            ("problem", pa.string()), ("record_id", pa.string()), ("record_type", pa.string()),
            ("target_uri", pa.string()), ("refers_to", pa.string()),
            ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
            ("payload", pa.binary())])
        for batch in batches:
            for file, data in zip(batch.column(0), batch.column(1), strict=True):
                rows, held = [], 0
                for position, length, headers, block in salvage(data.as_py()):
                    row = {"file": file.as_py(), "position": position, "length": length}
                    if headers is None:
                        row["problem"] = "no valid record"
                    else:
                        digest = headers.get("warc-payload-digest", "")
                        digest = _sha1(digest) or digest
                        size = headers.get("x-payload-length", "")
                        row |= {
                            "record_id": inner(headers.get("warc-record-id")),
                            "record_type": headers.get("warc-type"),
                            "target_uri": headers.get("warc-target-uri"),
                            "refers_to": inner(headers.get("warc-refers-to")),
                            "payload_digest": digest or hashlib.sha1(block).hexdigest(),
                            "payload_bytes": int(size) if size.isdigit() else len(block),
                            "payload": block if payloads else None}
                    rows.append(row)
                    held += len(block) if payloads else 0
                    if len(rows) >= 5000 or held > 1 << 24:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return (spark.read.format("binaryFile").load(path).select("path", "content")
            .mapInArrow(parse, RECORD))
