"""Web archives (WARC 1.1): writing pages as records, and reading archives back even where they are damaged.

A record stands in a gzip member of its own, so damage spoils no more than the records it touches. The reader checks
lengths, checksums and digests. Where a check fails, it goes on at the next gzip member or version line that proves sound,
and reports the bytes between as a gap.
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
from pyspark.sql import types as T

from tabwright.session import scratch_path

LEAST_SHARED_BYTES = 100
RECORD_ID = "urn:page:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP = "application/http; msgtype=response"

_NEXT = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_BLANK = re.compile(rb"[\r\n]+")
_MOST_HEADER_BYTES = 1 << 16
_PIECE = 1 << 14
_BATCH_BYTES = 4_000_000

#: What reading yields: records, and gaps with the ``record_type`` ``gap`` and nothing else but their place.
FOUND = """archive string, start long, length long, record_type string, record_id string, uri string,
refers_to string, payload_digest string, payload_bytes long, payload binary"""


class Found(NamedTuple):
    """A record or a gap at ``start``; all records of one gzip member share its place."""

    start: int
    length: int
    record_type: str
    record_id: str | None = None
    uri: str | None = None
    refers_to: str | None = None
    payload_digest: str | None = None
    payload_bytes: int | None = None
    payload: bytes | None = None


def _member(data: bytes, start: int) -> tuple[int, bytes] | None:
    """The end and the content of the gzip member at ``start``, if it is whole."""
    inflate, out, at = zlib.decompressobj(31), [], start
    try:
        while not inflate.eof and at < len(data):
            out.append(inflate.decompress(data[at : at + _PIECE]))
            at += _PIECE
    except zlib.error:
        return None
    return (min(at, len(data)) - len(inflate.unused_data), b"".join(out)) if inflate.eof else None


def _fields(head: bytes) -> dict[str, str]:
    lines = re.sub(r"\r\n[ \t]+", " ", head.decode("utf-8", "replace")).split("\r\n")
    return {name.strip().lower(): value.strip() for name, colon, value in (x.partition(":") for x in lines) if colon}


def _agrees(content: bytes, digest: str | None) -> bool:
    """Whether the content has this digest, in hexadecimal or base 32. None and unknown kinds count as right."""
    kind, _, value = (digest or "").partition(":")
    if kind.lower() not in ("md5", "sha1", "sha256", "sha512"):
        return True
    real = hashlib.new(kind.lower(), content)
    return value.lower() == real.hexdigest() or value.upper().rstrip("=") == base64.b32encode(real.digest()).decode().rstrip("=")


def _record(data: bytes, start: int) -> tuple[int, Found] | None:
    """The end of the record at ``start`` and what it holds, if all its checks succeed."""
    head_end = data.find(b"\r\n\r\n", start, start + _MOST_HEADER_BYTES)
    head = data[start : max(start, head_end)]
    fields = _fields(head)
    size = fields.get("content-length", "")
    # Two types are the halves of two headers: what stood between them is lost. Without the space it may be part of a URL.
    if not size.isdecimal() or "warc-type" not in fields or head.lower().count(b"warc-type: ") > 1:
        return None
    end = head_end + 4 + int(size)
    block = data[head_end + 4 : end]
    if end > len(data) or data[end : end + 4] not in (b"\r\n\r\n", b"") or not _agrees(block, fields.get("warc-block-digest")):
        return None
    http, payload = {}, block
    if fields.get("content-type", "").startswith("application/http"):
        head, _, payload = block.partition(b"\r\n\r\n")
        http = _fields(head)
    digest, kind = fields.get("warc-payload-digest"), fields["warc-type"]
    if kind == "revisit":
        size = http.get("content-length", "")
        digest, size, payload = (digest or "").rpartition(":")[2] or None, int(size) if size.isdecimal() else None, None
    elif _agrees(payload, digest):
        digest, size = hashlib.sha256(payload).hexdigest(), len(payload)
    else:
        return None
    name = lambda field: fields[field].strip("<>") if field in fields else None
    return end, Found(start, end - start, kind, name("warc-record-id"), name("warc-target-uri"), name("warc-refers-to"), digest, size, payload)


def salvage(data: bytes, members: bool = True) -> Iterator[Found]:
    """All sound records of an archive, compressed or not, and the gaps between them, in order.

    A damaged record inside a sound member makes the member a gap beside the records that could be read from it.
    """
    at, gap = 0, None
    while at < len(data):
        if blank := _BLANK.match(data, at):
            sound = blank.end(), []
        elif _VERSION.match(data, at):
            one = _record(data, at)
            sound = one and (one[0], [one[1]])
        else:
            member = _member(data, at) if members and data.startswith(b"\x1f\x8b\x08", at) else None
            sound = member and (member[0], [x._replace(start=at, length=member[0] - at) for x in salvage(member[1], members=False)])
        if sound is None:
            gap = at if gap is None else gap
            following = _NEXT.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if gap is not None and sound[1]:
            yield Found(gap, at - gap, "gap")
            gap = None
        yield from sound[1]
        at = sound[0]
    if gap is not None:
        yield Found(gap, len(data) - gap, "gap")


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all archives under ``path`` and the gaps in them, with the columns of ``FOUND``.

    ``payload_digest`` is the SHA-256 of the payload in hexadecimal. For a revisit, whose payload stands in the record it
    refers to, digest and size are what its headers say. Without ``payloads`` that column is null. An archive is read by one
    task, which holds it whole: keep archives well below the memory of a task.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [(n, pa.int64() if k == "long" else pa.string() if k == "string" else pa.binary()) for n, k in (x.split() for x in FOUND.split(","))]
        )
        for batch in batches:
            for archive, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                rows, held = [], 0
                for found in salvage(content.as_py()):
                    rows.append((archive, *(found if payloads else found._replace(payload=None))))
                    held += 200 + len(rows[-1][-1] or b"")
                    if held > _BATCH_BYTES:
                        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema)
                        rows, held = [], 0
                if rows:
                    yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, FOUND)


def find_revisits(pages: DataFrame, id_column: str, payload: Column, least_bytes: int = LEAST_SHARED_BYTES) -> DataFrame:
    """(row, id, payload, digest, first): ``first`` is the smallest id with an equal payload, null where that is the row's own.

    Payloads below ``least_bytes`` are never shared. A null payload is empty. Rows that repeat the smallest id each keep their payload.
    """
    read = pages.select(
        F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("row"),
        F.col(id_column).alias("id"),
        F.coalesce(payload.cast("binary"), F.lit(b"")).alias("payload"),
    ).select("*", F.sha2("payload", 256).alias("digest"), F.octet_length("payload").alias("size"))
    # The size as second key gives the join an exchange of its own, so that Spark can split a payload with very many rows.
    groups = read.where(F.col("size") >= least_bytes).groupBy("digest").agg(F.max("size").alias("size"), F.min("id").alias("first"))
    first = F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first"))
    return read.join(groups, ["digest", "size"], "left").select("row", "id", "payload", "digest", first.alias("first"))


def _lines(*lines: Column | str) -> Column:
    """Header lines, null ones left out, and the blank line that ends them."""
    return F.concat(F.concat_ws("\r\n", *[F.lit(x) if isinstance(x, str) else x for x in lines]), F.lit("\r\n\r\n"))


def _gzip(content: bytes) -> bytes:
    deflate = zlib.compressobj(wbits=31)
    return deflate.compress(content) + deflate.flush()


@F.arrow_udf(T.BinaryType())
def _members(records: pa.Array) -> pa.Array:
    return pa.array([_gzip(r.as_py()) for r in records], pa.binary())


def write_archives(pages: DataFrame, path: str, id_column: str, url_column: str, payload_column: str, date: str, compress: bool = True) -> None:
    """Writes one record for every row of ``pages``: a ``response`` with the payload in UTF-8, or a ``revisit`` that refers to
    the record with the smallest id of an equal payload (see ``find_revisits``).

    Record ids come from the row's id, which is empty where it is null. A null URL is left out. ``date`` is the time of the
    crawl, such as 2024-05-01T00:00:00Z. Every task writes an archive. The path must not exist.
    """
    name = lambda column: F.concat(F.lit(f"<{RECORD_ID}"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))
    found = find_revisits(pages, id_column, F.col(payload_column))
    shared = F.col("first").isNotNull()
    http = _lines("HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", F.concat(F.lit("Content-Length: "), F.octet_length("payload")))
    block = F.concat(http.cast("binary"), F.when(shared, F.lit(b"")).otherwise(F.col("payload")))
    url = F.regexp_replace(F.regexp_replace(F.col(f"row.`{url_column}`"), r"[\x00-\x1f]", ""), " ", "%20")
    head = _lines(
        "WARC/1.1",
        F.concat(F.lit("WARC-Type: "), F.when(shared, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), name("id")),
        f"WARC-Date: {date}",
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.when(shared, F.concat(F.lit("WARC-Refers-To: "), name("first"))),
        F.when(shared, F.lit(f"WARC-Profile: {_REVISIT_PROFILE}")),
        f"Content-Type: {_HTTP}",
        F.concat(F.lit("Content-Length: "), F.octet_length("block")),
    )
    record = F.concat(head.cast("binary"), F.col("block"))
    records = found.withColumn("block", block).select((_members(record) if compress else record).cast("string"))
    # The text sink puts its separator behind every record: the two blank lines that end a record, as a member of their own if compressed.
    ending = _gzip(b"\r\n\r\n") if compress else b"\r\n\r\n"
    records.write.option("encoding", "ISO-8859-1").option("lineSep", ending.decode("latin-1")).text(path)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Size, digest and kind of record for every page, as read back from the archives that the pages were written to."""
    pages = spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet").select("page_id", "url", "html")
    path = scratch_path(spark, "archives")
    write_archives(pages, path, "page_id", "url", "html", date="2024-01-01T00:00:00Z")
    number = lambda column: F.nullif(F.substring(column, len(RECORD_ID) + 1, 20), F.lit("")).cast("long")
    return read_archives(spark, path, payloads=False).where("record_type != 'gap'").select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to")
    )
