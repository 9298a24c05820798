"""Web archives with repeated payloads stored once.

Only small headers are shuffled by payload digest to find each payload's first
capture; later captures become revisit records that refer to it. Archives are
written and read through Spark's own sources, so any file system works.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_END = "\r\n\r\n"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a column in upper-case base32, as archive headers give it."""
    code = F.sha1(payload)
    # Five hexadecimal digits are 20 bits, which are four digits of base 32.
    parts = [F.lpad(F.conv(F.substring(code, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``page_id, digest, refers_to`` of every page whose payload an earlier page has.

    The page with the smallest ``page_id`` is the original. Payloads of fewer
    than ``min_bytes`` bytes never refer.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    headers = pages.select("page_id", F.octet_length(payload).alias("n"), base32_sha1(payload).alias("digest"))
    headers = headers.where((F.col("n") >= min_bytes) & F.col("page_id").isNotNull())
    originals = headers.groupBy("digest").agg(F.min("page_id").alias("refers_to"))
    return headers.join(originals, "digest").where("page_id != refers_to").select("page_id", "digest", "refers_to").distinct()


def write_archives(
    pages: DataFrame,
    path: str,
    min_bytes: int = 0,
    archive_bytes: int = 64 << 20,
    records_per_file: int = 5000,
    compression: str = "gzip",
) -> None:
    """Write one record per row of ``pages`` (``page_id, url, html``) to new archives under ``path``.

    Each record holds an HTTP response whose payload is the html in UTF-8 (NULL:
    empty); a revisit record holds the response's headers only. Control
    characters are dropped from a URL, and a NULL URL is written empty. Repeated
    rows are written again. A row without ``page_id`` is a response without a
    number. Pages are spread by key over as many tasks as give each about
    ``archive_bytes`` of payload, and ``records_per_file`` bounds an archive
    where many rows repeat one key. An archive is compressed as one stream;
    tools that seek single records need ``compression="none"``.
    """
    payload = F.coalesce("html", F.lit(""))
    wide = pages.select("page_id", "url", payload.alias("html"), base32_sha1(payload.cast("binary")).alias("digest"))
    total = pages.agg(F.sum(F.octet_length("html"))).first()[0] or 0
    # The join keeps this partitioning, so payloads are shuffled once.
    wide = wide.repartition(total // archive_bytes + 1, "page_id", "digest")
    wide = wide.join(resolve_revisits(pages, min_bytes), ["page_id", "digest"], "left")
    revisit = F.col("refers_to").isNotNull()
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]+", "")
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    head = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("html").cast("string"),
        F.lit("\r\n\r\n"),
    )
    block = F.concat(head, F.when(revisit, F.lit("")).otherwise(F.col("html")))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")),
        F.lit("\r\nWARC-Record-ID: "),
        name("page_id"),
        F.lit("\r\nWARC-Date: "),
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Target-URI: "),
        url,
        F.lit("\r\nWARC-Payload-Digest: sha1:"),
        F.col("digest"),
        F.when(revisit, F.concat(F.lit(f"\r\nWARC-Profile: {PROFILE}\r\nWARC-Refers-To: "), name("refers_to"))).otherwise(F.lit("")),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"),
        F.lit("\r\n\r\n"),
        block,
    )
    wide.select(record.alias("value")).write.option("lineSep", RECORD_END).option(
        "maxRecordsPerFile", records_per_file
    ).option("compression", compression).text(path)


def _fields(stream: BinaryIO) -> dict[bytes, bytes]:
    """Header fields by lower-case name, up to the blank line; the first line is left out."""
    fields = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.partition(b":")
        fields[name.strip().lower()] = value.strip()
    return fields


def parse_records(archive: BinaryIO) -> Iterator[tuple[dict[bytes, bytes], dict[bytes, bytes], bytes]]:
    """Each record's header fields, its HTTP header fields and its payload, one record in memory at a time.

    Records are delimited by their stated lengths, so a payload may hold anything.
    """
    while archive.readline():
        fields = _fields(archive)
        block = io.BytesIO(archive.read(int(fields[b"content-length"])))
        block.readline()
        yield fields, _fields(block), block.read()
        archive.read(len(RECORD_END))


def _page(name: bytes | None) -> int | None:
    number = (name or b"").removeprefix(b"<urn:page:").removesuffix(b">")
    return int(number) if number else None


def read_archives(spark: SparkSession, path: str, payloads: bool = True, batch_bytes: int = 8 << 20) -> DataFrame:
    """Read archives back: one row per record, with the length and digest of the full payload.

    Columns: ``page_id, url, payload_bytes, payload_digest, record_type,
    refers_to, payload``. The digest of a response is computed from what was
    read; a revisit has no payload (NULL) and gives the length and digest that
    its headers state. Without ``payloads`` that column is NULL throughout.
    Archives are unpacked as a stream, and rows are passed on after
    ``batch_bytes`` of payload.
    """
    schema = pa.schema(
        [
            ("page_id", pa.int64()),
            ("url", pa.string()),
            ("payload_bytes", pa.int64()),
            ("payload_digest", pa.string()),
            ("record_type", pa.string()),
            ("refers_to", pa.int64()),
            ("payload", pa.binary()),
        ]
    )

    def row(fields: dict[bytes, bytes], http: dict[bytes, bytes], payload: bytes) -> tuple:
        kind = fields[b"warc-type"].decode()
        if kind == "response":
            length, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest())
        else:
            length, digest = int(http[b"content-length"]), fields[b"warc-payload-digest"].removeprefix(b"sha1:")
        url = fields[b"warc-target-uri"].decode(errors="replace")
        refers = _page(fields.get(b"warc-refers-to"))
        content = payload if payloads and kind == "response" else None
        return _page(fields[b"warc-record-id"]), url, length, digest.decode(), kind, refers, content

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema)], schema=schema)

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch["content"]:
                content = io.BytesIO(archive.as_py())
                packed = content.getbuffer()[:2] == b"\x1f\x8b"
                rows, size = [], 0
                for record in parse_records(gzip.open(content) if packed else content):
                    rows.append(row(*record))
                    size += len(rows[-1][-1] or b"")
                    if size >= batch_bytes or len(rows) == 1000:
                        yield batch_of(rows)
                        rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(
        parsed,
        "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary",
    )
