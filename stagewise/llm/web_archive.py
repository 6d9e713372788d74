"""Web archives (WARC 1.1): writing pages as segmented records and putting them together again.

A long record is written as a first segment and continuation records, so that no reader holds more than a
file of bounded segments.  Reading groups the segments by the record they come from, orders them by number,
verifies the total length and undoes the chunked transfer framing.  A page whose payload another page has
too is a revisit: it names that page and carries no payload.  Archives of other writers are read as well.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewise.llm.batches import map_texts

SEGMENT_BYTES = 32_768
CHUNK_BYTES = 8192
#: A file holds at most so many records, and so at most this times ``SEGMENT_BYTES``.
RECORDS_PER_FILE = 2000
RESPONSE, REVISIT, CONTINUATION = "response", "revisit", "continuation"
_END = "\r\n\r\n"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _parts(block: bytes, limit: int) -> list[bytes]:
    """``block`` in pieces of about ``limit`` bytes, never within a UTF-8 character."""
    cuts = [0]
    while len(block) - cuts[-1] > limit:
        cut = cuts[-1] + limit
        while block[cut] & 0xC0 == 0x80:
            cut -= 1
        cuts.append(cut)
    return [block[a:b] for a, b in zip(cuts, [*cuts[1:], len(block)])]


def chunked(payload: bytes) -> bytes:
    """UTF-8 ``payload`` in chunked transfer framing."""
    parts = _parts(payload, CHUNK_BYTES) if payload else []
    return b"".join(b"%x\r\n%b\r\n" % (len(x), x) for x in [*parts, b""])


def unchunked(framed: bytes) -> bytes:
    """The payload of a chunked body; ValueError if it is cut off."""
    parts, at = [], 0
    while True:
        end = framed.index(b"\r\n", at)
        size = int(framed[at:end].split(b";")[0], 16)
        at = end + 2 + size
        if not size and framed.endswith(b"\r\n\r\n"):  # fields may follow the last chunk
            return b"".join(parts)
        if framed[at:at + 2] != b"\r\n":
            raise ValueError("a chunk ends early")
        if not size:
            return b"".join(parts)
        parts.append(framed[end + 2:at])
        at += 2


def page_records(page_id: int, url: str | None, html: str, digest: str, refers_to: int | None, date: str, limit: int) -> list[str]:
    """The record of one page as text: one segment, or a first one and its continuations."""
    payload = html.encode()
    body = f"Transfer-Encoding: chunked{_END}".encode() + chunked(payload) if refers_to is None else f"Content-Length: {len(payload)}{_END}".encode()
    pieces = _parts(b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n" + body, limit)
    origin, records = f"<urn:page:{page_id}>", []
    for number, piece in enumerate(pieces, 1):
        head = {"WARC-Type": CONTINUATION if number > 1 else RESPONSE if refers_to is None else REVISIT,
                "WARC-Record-ID": origin if number == 1 else f"<urn:page:{page_id}:{number}>", "WARC-Date": date}
        if number == 1:
            head |= {"Content-Type": "application/http;msgtype=response", "WARC-Payload-Digest": f"sha1:{digest}"}
            if url:
                head["WARC-Target-URI"] = re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url)
            if refers_to is not None:
                head |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": _SAME_PAYLOAD}
        else:
            head["WARC-Segment-Origin-ID"] = origin
        if len(pieces) > 1:
            head["WARC-Segment-Number"] = number
            if number == len(pieces):
                head["WARC-Segment-Total-Length"] = sum(map(len, pieces))
        head["Content-Length"] = len(piece)
        records.append("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n" + piece.decode())
    return records


def write_archives(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z", min_bytes: int = 0,
                   limit: int = SEGMENT_BYTES, compression: str = "gzip") -> None:
    """Write a record for each row of ``pages(page_id, url, html)`` below ``path``.

    Of pages with equal payloads of at least ``min_bytes`` that with the largest page_id is the response and the
    others revisit it.  A null html is an empty payload.  Rows without a page_id have no record; of rows that repeat one, readers see one.
    """
    digits = F.sha1(F.col("html").cast("binary"))
    # ten hex digits are eight digits to base 32
    words = [F.lpad(F.conv(F.substring(digits, at, 10), 16, 32), 8, "0") for at in range(1, 41, 10)]
    digest = F.translate(F.concat(*words), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.where("page_id is not null").withColumn("digest", digest)
    shared = rows.where(F.octet_length("html") >= min_bytes).groupBy("digest").agg(F.max("page_id").alias("last"), F.min("page_id").alias("first"))
    shared = shared.where("first < last").select("digest", F.col("last").alias("response"))
    rows = rows.join(shared, "digest", "left").withColumn("refers_to", F.expr("if(response != page_id, response, null)"))

    def build(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = [batch.column(x).to_pylist() for x in ("page_id", "url", "html", "digest", "refers_to")]
        return pa.record_batch([pa.array([r for row in zip(*columns) for r in page_records(*row, date, limit)], pa.string())], ["value"])

    records = map_texts(rows.select("page_id", "url", "html", "digest", "refers_to"), build, "value string", text="html")
    # a record ends with two line breaks, which the writer puts after each row
    records.write.option("lineSep", _END).option("maxRecordsPerFile", RECORDS_PER_FILE).option("compression", compression).text(path)


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers, by lower-case name, and block of each record of an archive file; ValueError if it is cut off."""
    source = io.BytesIO(data)
    if data[:2] == b"\x1f\x8b":  # unpacked as it is read, so that a large archive is never held whole
        source = io.BufferedReader(gzip.GzipFile(fileobj=source), 1 << 20)
    while line := source.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no record starts with {line[:40]!r}")
        head, name = {}, ""
        while (line := source.readline()).strip():
            if line[:1] in b" \t":  # the line before goes on
                head[name] += " " + line.decode(errors="replace").strip()
            else:
                name, _, value = line.decode(errors="replace").partition(":")
                name = name.strip().lower()
                head[name] = value.strip()
        size = int(head["content-length"])
        block = source.read(size)
        if len(block) < size:
            raise ValueError(f"record {head.get('warc-record-id')} ends early")
        yield head, block


def _payload(kind: str, block: bytes) -> tuple[int | None, str | None]:
    """Length and digest of a record's payload; a revisit has at most the length, in its headers."""
    head, _, body = block.partition(b"\r\n\r\n")
    if kind == REVISIT:
        size = re.search(rb"(?i)\r\ncontent-length: *(\d+)", head)
        return int(size[1]) if size else None, None
    if not block.startswith(b"HTTP/"):
        body = block
    # some crawlers undo the framing, but keep the header that announces it
    elif re.search(rb"(?i)\r\ntransfer-encoding:[^\r]*chunked", head) and re.match(rb"[0-9A-Fa-f]+[ \t]*(;[^\r\n]*)?\r\n", body):
        body = unchunked(body)
    return len(body), payload_digest(body)


RECORD_SCHEMA = "record_id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string"
#: Parsed segments are handed on in batches of about this many bytes.
BATCH_BYTES = 32 << 20


def _batch(rows: list, schema: str) -> pa.RecordBatch:
    types = {"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    fields = pa.schema([(name, types[kind]) for name, kind in (x.split() for x in schema.split(", "))])
    return pa.record_batch([pa.array(x, f.type) for x, f in zip(zip(*rows) if rows else [[]] * len(fields), fields)], schema=fields)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """``(record_id, url, record_type, refers_to, payload_bytes, payload_digest)`` of each response and revisit below ``path``.

    The payload is the body of an HTTP response, or the whole block of another one.  ``refers_to`` and a revisit's length and
    digest are null where the archive doesn't tell.  Other types of record are left out; of records that repeat an id there is one row.
    A record that is cut off, or whose segments are missing or don't add up to its total length, fails the read.
    """
    schema = f"{RECORD_SCHEMA}, number int, total long, block binary"

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, held = [], 0
                for head, block in parse_records(content.as_py()):
                    kind, number, total = head["warc-type"], head.get("warc-segment-number"), head.get("warc-segment-total-length")
                    if not number and kind not in (RESPONSE, REVISIT):
                        continue
                    size, digest = (None, None) if number else _payload(kind, block)
                    told = head.get("warc-payload-digest", "")
                    rows.append((head.get("warc-segment-origin-id") or head["warc-record-id"], head.get("warc-target-uri"),
                                 None if kind == CONTINUATION else kind, head.get("warc-refers-to"), size,
                                 digest or (told[5:] if told.startswith("sha1:") else None), int(number or 1),
                                 int(total) if total else None, block if number else None))
                    held += len(block) if number else 0
                    if held > BATCH_BYTES:
                        yield _batch(rows, schema)
                        rows, held = [], 0
                yield _batch(rows, schema)

    segments = spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, schema)
    kept = F.expr("array_sort(collect_set(struct(number, block)) filter (where block is not null))")
    names = [x.split()[0] for x in RECORD_SCHEMA.split(", ")]
    whole = segments.groupBy("record_id").agg(*[F.max(x).alias(x) for x in (*names[1:], "total")], kept.alias("segments"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if row["segments"]:
                    block = b"".join(x["block"] for x in row["segments"])
                    if len(block) != row["total"] or [x["number"] for x in row["segments"]] != list(range(1, len(row["segments"]) + 1)):
                        raise ValueError(f"the segments of {row['record_id']} are not complete")
                    if row["record_type"] not in (RESPONSE, REVISIT):
                        continue
                    size, digest = _payload(row["record_type"], block)
                    row |= {"payload_bytes": size, "payload_digest": digest or row["payload_digest"]}
                rows.append([row[x] for x in names])
            yield _batch(rows, RECORD_SCHEMA)

    return whole.mapInArrow(join, RECORD_SCHEMA)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``(page_id, payload_bytes, payload_digest, record_type, refers_to)`` for each record written by :func:`write_archives`."""
    def page(column: str):
        return F.regexp_extract(column, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("long").alias("page_id" if column == "record_id" else column)

    return read_records(spark, path).select(page("record_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to"))
