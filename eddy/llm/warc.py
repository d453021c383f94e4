"""WARC archives of web pages: a writer that stores equal payloads once, and a reader that salvages damaged files.

The writer builds records as text and leaves files to Spark's own writer, so archives can go to any store and survive
failed tasks. The reader checks each record's length, end and digest. After a failed check it looks for the next gzip
member or version line from which a whole record can be read, and reports the bytes between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.session import stored

#: Bytes of payload that an archive file holds on average.
ARCHIVE_BYTES = 24_000_000
_PAGE = "urn:page:"


def base32_sha1(data: Column) -> Column:
    """The SHA-1 digest in upper-case base32, as archives state it."""
    tens = [F.lpad(F.conv(F.substring(F.sha1(data), at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*tens), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
    date: str = "1970-01-01T00:00:00Z", least_revisit_bytes: int = 0,
) -> None:
    """Write one record per page to new archive files below ``path``.

    Of pages with equal payloads of at least ``least_revisit_bytes``, the one with the largest id holds the payload and
    the others are revisits of it. A null page is an empty payload; a null address leaves the field out. Rows that repeat
    an id together with its payload hold it each. Pages without an id are named by their payload and hold it too.

    Pages are written by the tasks that read them. Only ids, digests and sizes are shuffled, unless there are so many revisits
    that Spark finds their table too large to broadcast.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    pages = pages.withColumn("digest", base32_sha1(payload.cast("binary")))
    known = stored(pages.select("id", "digest", F.octet_length(payload).alias("bytes")), "payload-digests")
    size = known.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes")).first()
    file_rows = max(1, size["rows"] * ARCHIVE_BYTES // max(1, size["bytes"]))
    last = known.filter(f"bytes >= {least_revisit_bytes}").groupBy("digest").agg(F.max("id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    again = stored(known.join(last, "digest").filter("id < first").select("id", "digest", "first").distinct(), "revisits")
    pages = pages.join(again, ["id", "digest"], "left")

    name = lambda c: F.coalesce(F.concat(F.lit(_PAGE), c.cast("string")), F.concat(F.lit("urn:sha1:"), F.col("digest")))
    field = lambda key, value: F.coalesce(F.concat(F.lit(f"{key}: "), value, F.lit("\r\n")), F.lit(""))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length(payload), F.lit("\r\n\r\n"))
    block = F.when(F.col("first").isNull(), F.concat(http, payload)).otherwise(http)
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        field("WARC-Type", F.when(F.col("first").isNull(), "response").otherwise("revisit")),
        field("WARC-Record-ID", F.concat(F.lit("<"), name(F.col("id")), F.lit(">"))),
        field("WARC-Date", F.lit(date)),
        field("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20")),
        field("WARC-Refers-To", F.concat(F.lit(f"<{_PAGE}"), F.col("first").cast("string"), F.lit(">"))),
        field("WARC-Profile", F.when(F.col("first").isNotNull(), "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        field("WARC-Block-Digest", F.concat(F.lit("sha1:"), base32_sha1(F.col("block").cast("binary")))),
        F.lit("Content-Type: application/http;msgtype=response\r\n"),
        field("Content-Length", F.octet_length("block").cast("string")),
        F.lit("\r\n"), F.col("block"), F.lit("\r\n"),
    )
    # the writer's line separator is the last line end of each record
    pages.withColumn("block", block).select(record).write.option("lineSep", "\r\n").option("maxRecordsPerFile", file_rows).text(path)


class Span(NamedTuple):
    """A record, or with ``headers`` None a gap, at [start, end) of a file or of a gzip member's content."""

    start: int
    end: int
    headers: dict[str, str] | None
    block: bytes
    reason: str = ""


_VERSION = re.compile(rb"WARC/\d\.\d+\r?\n")
_MEMBER = b"\x1f\x8b\x08"
_START = re.compile(_VERSION.pattern + b"|" + _MEMBER)
_FIELD = re.compile(rb"[!#-'*+.0-9A-Z^-z|~-]+[ \t]*:[^\r\n]*(?:\r\n[ \t][^\r\n]*)*\r\n")


def _record_at(data: bytes, at: int) -> Span | str:
    """The record that starts at ``at``, or what is wrong there."""
    if not (version := _VERSION.match(data, at)):
        return "no version line"
    end = version.end()
    while field := _FIELD.match(data, end):
        end = field.end()
    if not data.startswith(b"\r\n", end):
        return "headers do not end"
    if _VERSION.search(data, version.end(), end):
        # a record that breaks off inside a header would take over those of the next one
        return "version line inside headers"
    lines = re.sub(r"\r\n[ \t]+", " ", data[version.end() : end].decode("utf-8", "replace")).split("\r\n")
    headers = {k.strip().lower(): v.strip() for k, found, v in (x.partition(":") for x in lines) if found}
    size = headers.get("content-length", "")
    if not (size.isascii() and size.isdigit()):
        return "no length"
    stop = end + 2 + int(size)
    if not data.startswith(b"\r\n\r\n", stop):
        return "length does not fit"
    block = data[end + 2 : stop]
    if _has_digest(headers) and headers["warc-block-digest"][5:] != _digest(block):
        return "digest does not fit"
    return Span(at, stop + 4, headers, block)


def _has_digest(headers: dict[str, str]) -> bool:
    return re.match("sha1:.", headers.get("warc-block-digest", ""), re.I) is not None


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _member(data: bytes, at: int) -> tuple[bytes, int, str]:
    """Content of the gzip member at ``at`` up to its end or to damage, where that is, and what is wrong."""
    unpack, out, step = zlib.decompressobj(31), [], 65536
    while not unpack.eof and at < len(data):
        before = unpack.copy()
        try:
            out.append(unpack.decompress(data[at : at + step]))
            at += step
        except zlib.error:
            if step == 1:
                return b"".join(out), at, "broken gzip member"
            # a failed call returns nothing, so what precedes the damage is unpacked in smaller steps
            unpack, step = before, step // 2
    return b"".join(out), min(at, len(data)) - len(unpack.unused_data), "" if unpack.eof else "gzip member is cut short"


def _packed(data: bytes, at: int) -> tuple[list[Span], int, str]:
    """Records and gaps of the gzip member at ``at``, where to go on, and what is wrong; no spans if no record is whole.

    After the last whole record of a damaged member, the next member may begin anywhere.
    """
    content, end, wrong = _member(data, at)
    found = list(salvage(content, members=False))
    last = max((s.end for s in found if s.headers is not None), default=0)
    if not last:
        return [], at if wrong else end, wrong or "no record in gzip member"
    if wrong:
        found = [s._replace(reason=s.reason or ("" if _has_digest(s.headers) else wrong)) for s in found if s.end <= last]
        unpack = zlib.decompressobj(31)
        unpack.decompress(data[at:end], last)
        # unpacking reads a few bytes ahead
        end = max(at + 1, end - len(unpack.unconsumed_tail) - 8)
    return [s._replace(start=at, end=end) for s in found], end, wrong


def salvage(data: bytes, members: bool = True) -> Iterator[Span]:
    """All whole records of an archive file in order, and the gaps between them.

    Plain records and gzip members of one record or more may follow each other in any order. A record in a member is
    reported at the member's place. Of a damaged member, the whole records are kept and the rest, be it only the checksum,
    is a gap; the reason is also given with those records that have no digest to check them by. Without ``members``, only
    plain records are looked for.
    """
    gap = at = 0
    why = ""
    while at < len(data):
        if members and data.startswith(_MEMBER, at):
            found, end, wrong = _packed(data, at)
        else:
            record = _record_at(data, at)
            found, end, wrong = ([record], record.end, "") if isinstance(record, Span) else ([], at, record)
        if found:
            if gap < at:
                yield Span(gap, at, None, b"", why)
            yield from found
            gap = at = end
            why = wrong
            continue
        why = why or wrong
        following = (_START if members else _VERSION).search(data, max(at + 1, end))
        at = following.start() if following else len(data)
    if gap < len(data):
        yield Span(gap, len(data), None, b"", why)


_RECORD = "file string, start long, end long, record_type string, record_id string, refers_to string, target string, payload_digest string, payload_bytes long, payload binary, problem string"


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records below ``path``, and a row with record_type null and the problem for each gap of lost bytes.

    Records without a digest from a damaged gzip member have a problem too, as their bytes can't be checked.
    payload is an HTTP body or else the whole block; for revisits it is null, while payload_digest and payload_bytes are
    those that the record states. Each file is read whole by one task.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [("file", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
            + [(c, pa.string()) for c in ("record_type", "record_id", "refers_to", "target", "payload_digest")]
            + [("payload_bytes", pa.int64()), ("payload", pa.binary()), ("problem", pa.string())]
        )
        for batch in batches:
            for file, content in zip(batch.column("path"), batch.column("content"), strict=True):
                rows = []
                for span in salvage(content.as_py()):
                    rows.append(dict(zip(schema.names, (file.as_py(), *_fields(span)), strict=True)))
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "content")
    return files.mapInArrow(read, _RECORD)


def _fields(span: Span) -> tuple:
    if span.headers is None:
        return span.start, span.end, *[None] * 7, span.reason
    field = span.headers.get
    head, body = b"", span.block
    if "application/http" in field("content-type", ""):
        head, _, body = span.block.partition(b"\r\n\r\n")
    kind, bare = field("warc-type"), lambda x: x and x.strip("<>")
    named = bare(field("warc-record-id")), bare(field("warc-refers-to")), field("warc-target-uri")
    if kind == "revisit":
        size = re.search(rb"^content-length:\s*(\d+)", head, re.I | re.M)
        digest, size, body = field("warc-payload-digest", "").partition(":")[2] or None, size and int(size[1]), None
    else:
        digest, size = _digest(body), len(body)
    return span.start, span.end, kind, *named, digest, size, body, span.reason or None


def page_of(record: Column | str) -> Column:
    """The page id in a record's name; null for records of other writers."""
    return F.regexp_extract(record, rf"^{_PAGE}(-?\d+)$", 1).try_cast("long")
