"""Write pages to WARC archives, and read these or public ones, with segmented records and chunked transfer.

An archive is a folder of ``.warc.gz`` files with one gzip member per record, as
the standard asks for, so other tools can jump to a record. Payloads that are
repeated in the archive are stored once and revisited by the other pages.
Payloads longer than a segment go on in continuation records.

Spark's text reader unpacks the members of a file one after the other and hands
their bytes over in pieces between blank lines, from which records are put
together by their stated lengths. A task therefore holds a record at a time,
whatever the size of the file. Only segmented records are shuffled: they are
grouped by origin, put in order, and checked against the total length.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlift.llm.tasks import quoted
from trendlift.session import work_path
from trendlift.sources.storage import stage

# Characters of a payload in one record, and records in one file.
SEGMENT_CHARS = 1 << 18
_MOST_CHARS = 1 << 21
RECORDS_PER_FILE = 20_000
_CHUNK_CHARS = 1 << 14
# Compression level: more would take several times as long for files a few percent smaller.
_LEVEL = 3
_BLANK = "\r\n\r\n"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Rows and bytes that leave a reading task together.
_ROWS, _BYTES = 256, 1 << 20
_TYPES = {"string": pa.string(), "boolean": pa.bool_(), "int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary()}
_RECORD = "record_id string, kind string, url string, date string, refers_to string, digest string, intact boolean, length bigint, payload binary"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(fields: dict[str, object], block: str) -> bytes:
    """A record as a gzip member of its own."""
    content = block.encode()
    head = "\r\n".join(["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items() if value is not None), f"Content-Length: {len(content)}"])
    packer = zlib.compressobj(_LEVEL, wbits=31)
    return packer.compress(f"{head}{_BLANK}".encode() + content + _BLANK.encode()) + packer.flush()


def _chunked(payload: str) -> str:
    """HTTP chunked transfer framing, cut between characters."""
    pieces = [payload[i : i + _CHUNK_CHARS] for i in range(0, len(payload), _CHUNK_CHARS)]
    return "".join(f"{len(piece.encode()):x}\r\n{piece}\r\n" for piece in pieces) + "0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload inside chunked framing; chunk extensions and trailers are skipped.

    A body without such framing comes back as it is: many archives store bodies
    decoded, below the headers that were sent with them.
    """
    pieces, at = [], 0
    while size := re.compile(rb"([0-9A-Fa-f]+)[^\r\n]*\r?\n").match(body, at):
        start = size.end()
        at = start + int(size[1], 16)
        if at == start:
            return b"".join(pieces)
        pieces.append(body[start:at])
        if at >= len(body):
            break
        at += 2 if body.startswith(b"\r\n", at) else 1
    return body


def records_of(page: str, url: str, payload: str, digest: str, date: str, refers_to: str | None, segment_chars: int = SEGMENT_CHARS) -> list[bytes]:
    """The WARC records of one page: a revisit, or a response in as many segments as it needs."""
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{page}>",
        "WARC-Date": date,
        # Line ends inside an address would end the header line early.
        "WARC-Target-URI": re.sub(r"[\r\n]+", " ", url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    kind = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if refers_to is not None:
        revisit = {"WARC-Profile": _SAME_PAYLOAD, "WARC-Refers-To": f"<{refers_to}>"}
        return [_record(fields | revisit, f"{kind}Content-Length: {len(payload.encode())}{_BLANK}")]
    block = f"{kind}Transfer-Encoding: chunked{_BLANK}{_chunked(payload)}"
    segments = [block[i : i + segment_chars] for i in range(0, len(block), segment_chars)]
    if len(segments) == 1:
        return [_record(fields, block)]
    records = [_record(fields | {"WARC-Segment-Number": 1}, segments[0])]
    for number, segment in enumerate(segments[1:], 2):
        further = {name: fields[name] for name in ("WARC-Date", "WARC-Target-URI")} | {"WARC-Type": "continuation", "WARC-Record-ID": f"<{page}:{number}>"}
        total = len(block.encode()) if number == len(segments) else None
        records.append(_record(further | {"WARC-Segment-Origin-ID": f"<{page}>", "WARC-Segment-Number": number, "WARC-Segment-Total-Length": total}, segment))
    return records


def write_archive(
    pages: DataFrame, key: str, url: str, payload: str, min_bytes: int = 0, date: datetime | None = None, segment_chars: int = SEGMENT_CHARS
) -> str:
    """Write every row of ``pages`` to a new archive below the shared folder; returns its path.

    Among pages with equal payloads of at least ``min_bytes`` bytes, the one with
    the smallest key is stored and the others revisit it; smaller payloads are
    all stored. Null payloads and addresses are written as empty. Keys must name
    one page each; rows with a null key are left out. ``date`` is when the pages
    were fetched, by default now. Responses longer than ``segment_chars`` are cut
    into segments. Record ids end in the page's key.
    """
    if segment_chars > _MOST_CHARS:
        raise ValueError(f"segments can have {_MOST_CHARS} characters at most")
    spark, name = pages.sparkSession, uuid.uuid4().hex
    when = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(quoted(key)).cast("bigint").alias("page_id"), F.coalesce(F.col(quoted(url)), F.lit("")).alias("url"), F.coalesce(F.col(quoted(payload)), F.lit("")).alias("payload"))
    rows = rows.where(F.col("page_id").isNotNull())
    digests = stage(rows.select("page_id", F.sha1(F.col("payload").cast("binary")).alias("sha1"), F.octet_length("payload").alias("size")), "digests")
    # Only copies need a partner; most pages are in no group and need no join.
    first = digests.where(F.col("size") >= min_bytes).groupBy("sha1").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where(F.col("n") > 1)
    revisits = digests.join(first, "sha1").where((F.col("size") >= min_bytes) & (F.col("page_id") > F.col("refers_to"))).select("page_id", "refers_to")
    marked = rows.join(stage(revisits, "revisits"), "page_id", "left").select("page_id", "url", "payload", "refers_to")

    def write(batches):
        identity = lambda page: f"urn:page:{name}:{page}"
        rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns], strict=True))
        records = (
            record
            for page, address, text, stored in rows
            for record in records_of(identity(page), address, text, _digest(text.encode()), when, None if stored is None else identity(stored), segment_chars)
        )
        # A member ends with its content's length in four bytes, the last of them 0 below 16 MB. Spark writes that one as the end of the row.
        yield from _batches(((record[:-1],) for record in records), "value binary")

    path = work_path(spark, "warc", name)
    members = marked.mapInArrow(write, "value binary").select(F.col("value").cast("string"))
    members.write.option("lineSep", "\0").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)
    _rename(spark, path, ".txt", ".warc.gz")
    return path


def _rename(spark: SparkSession, folder: str, old: str, new: str) -> None:
    """Change the ending of the files in a folder."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    root = hadoop.Path(folder)
    files = root.getFileSystem(spark._jsc.hadoopConfiguration())
    for found in files.globStatus(hadoop.Path(root, f"*{old}")):
        name = found.getPath().getName().removesuffix(old) + new
        if not files.rename(found.getPath(), hadoop.Path(root, name)):
            raise OSError(f"could not name the file {name}")


class _Joined(io.RawIOBase):
    """The pieces of a file as one stream, with the blank lines that stood between them."""

    def __init__(self, pieces: Iterable[bytes]):
        self.pieces, self.rest = iter(pieces), memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        if not self.rest:
            piece = next(self.pieces, None)
            if piece is None:
                return 0
            self.rest = memoryview(piece + _BLANK.encode())
        n = min(len(buffer), len(self.rest))
        buffer[:n], self.rest = self.rest[:n], self.rest[n:]
        return n


def _fields(lines: Iterable[bytes]) -> dict[str, str]:
    """Header fields by lower-case name; a line that starts with white space goes on with the field before it."""
    fields: dict[str, str] = {}
    name = ""
    for line in lines:
        text = line.decode("utf-8", "replace")
        if text[:1] in (" ", "\t") and name:
            fields[name] += " " + text.strip()
        elif ":" in text:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields


def parsed(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, block) of each record of an unpacked archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        fields = _fields(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))
        size = int(fields["content-length"])
        block = stream.read(size)
        if len(block) < size:
            raise ValueError(f"record {fields.get('warc-record-id')} ends after {len(block)} of {size} bytes")
        yield fields, block


def content(kind: str, block: bytes) -> tuple[dict[str, str], bytes, bytes]:
    """HTTP header fields, body as stored, and payload of a record's block; blocks of other kinds are payload as a whole."""
    head = re.compile(rb"HTTP/.*?\r?\n\r?\n", re.S).match(block) if "application/http" in kind or block.startswith(b"HTTP/") else None
    if not head:
        return {}, block, block
    fields, body = _fields(head[0].splitlines()[1:]), block[head.end() :]
    return fields, body, unchunked(body) if "chunked" in fields.get("transfer-encoding", "").lower() else body


def _matches(digest: str | None, *bodies: bytes) -> bool | None:
    """Whether a digest such as ``sha1:...`` belongs to one of ``bodies``; None when it is missing or of an unknown kind."""
    name, _, value = (digest or "").partition(":")
    if name.lower() not in ("md5", "sha1", "sha256"):
        return None
    found = [hashlib.new(name.lower(), body).digest() for body in dict.fromkeys(bodies)]
    return any(value.upper().rstrip("=") in (base64.b32encode(x).decode().rstrip("="), x.hex().upper()) for x in found)


def _row(fields: dict[str, str], block: bytes) -> tuple:
    """A whole record as a row of ``_RECORD``."""
    kind = fields["warc-type"]
    sent, body, payload = content(fields.get("content-type", ""), block)
    digest = fields.get("warc-payload-digest")
    bare = lambda name: fields[name].strip("<>") if name in fields else None
    if kind == "revisit":
        length = sent.get("content-length", "")
        known = (None, int(length) if length.isdigit() else None, None)
    else:
        known = (_matches(digest, payload, body), len(payload), payload)
    return bare("warc-record-id"), kind, bare("warc-target-uri"), fields.get("warc-date"), bare("warc-refers-to"), digest, *known


def _segment(fields: dict[str, str], block: bytes) -> tuple:
    """One segment's place in its record; the first also has the record's header fields."""
    number, total = int(fields["warc-segment-number"]), fields.get("warc-segment-total-length")
    origin = fields.get("warc-segment-origin-id", fields["warc-record-id"])
    stated = "\n".join(f"{name}: {value}" for name, value in fields.items()) if number == 1 else None
    return origin, number, total and int(total), stated, block


def _joined(origin: str, stated: str, total: int, parts: list[dict]) -> tuple:
    """The whole record that all segments of one origin make up."""
    block = b"".join(part["block"] for part in parts)
    if len(block) != total or [part["segment"] for part in parts] != list(range(1, len(parts) + 1)):
        raise ValueError(f"record {origin}: segments hold {len(block)} of {total} bytes")
    return _row(_fields(stated.encode().splitlines()), block)


def _batches(rows: Iterable[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    """Rows of ``schema``, whose last column holds the long values, in batches of bounded size."""
    names, kinds = zip(*(field.split() for field in schema.split(", ")), strict=True)
    rows = iter(rows)
    while row := next(rows, None):
        found, size = [row], len(row[-1] or b"")
        while len(found) < _ROWS and size < _BYTES and (row := next(rows, None)):
            found.append(row)
            size += len(row[-1] or b"")
        yield pa.RecordBatch.from_arrays([pa.array(x, _TYPES[kind]) for x, kind in zip(zip(*found, strict=True), kinds, strict=True)], names=names)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the ``.gz`` files at ``path``, segmented ones put together.

    Columns: record_id, kind (such as response, revisit, request or warcinfo),
    url, date, refers_to (the record that a revisit repeats), digest as stated,
    intact, length and payload.

    * The payload is the HTTP body without chunked framing, or the whole block of
      records that are no HTTP messages. Compressed bodies stay compressed.
    * ``intact`` says whether the payload (or the body as stored) has the stated
      digest; it is null without a digest that can be checked.
    * Revisits have no payload; their length is the one that was sent, if any.
    * Fails when a record is cut short, and when the segments of a record do not
      add up to its length.
    """
    lines = spark.read.option("pathGlobFilter", "*.gz").option("lineSep", _BLANK).text(path)
    pieces = lines.select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("piece"))
    segment = "origin string, segment int, total bigint, stated string, block binary"

    def read(segmented: bool):
        def run(batches):
            found = ((file.as_py(), piece.as_py()) for batch in batches for file, piece in zip(*batch.columns, strict=True))
            for _, pieces in groupby(found, itemgetter(0)):
                records = parsed(io.BufferedReader(_Joined(piece for _, piece in pieces)))
                wanted = ((fields, block) for fields, block in records if ("warc-segment-number" in fields) == segmented)
                if segmented:
                    yield from _batches((_segment(fields, block) for fields, block in wanted), segment)
                else:
                    yield from _batches((_row(fields, block) for fields, block in wanted), _RECORD)

        return run

    parts = pieces.mapInArrow(read(True), segment).groupBy("origin").agg(
        F.max("stated").alias("stated"), F.max("total").alias("total"), F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("parts")
    )

    def join(batches):
        rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns], strict=True))
        yield from _batches((_joined(*row) for row in rows), _RECORD)

    return pieces.mapInArrow(read(False), _RECORD).unionByName(parts.mapInArrow(join, _RECORD))


def page_key(identity: str) -> Column:
    """The key of the page that a record id written by ``write_archive`` stands for."""
    return F.element_at(F.split(identity, ":"), -1).cast("bigint")
