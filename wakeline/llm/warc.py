"""Read and write web pages as WARC 1.1 archives, deduplicating payloads with revisit records."""

from __future__ import annotations

import base64
import gzip
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime, timedelta
from itertools import batched, chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, sha1, struct, unix_micros, when
from pyspark.sql.pandas.types import from_arrow_schema

from wakeline.llm.steps import settle, text_or_empty
from wakeline.llm.texts import text_slices
from wakeline.session import get_shuffle_partitions

MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 256 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CAPTURE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "fetched_at": pa.timestamp("us", "UTC"),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_DOUBLE_CRLF = b"\r\n\r\n"
_READ_BYTES = 1 << 14


def write_archives(
    pages: DataFrame,
    output_dir: str,
    crawled_at: datetime,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write a record per row (``page_id``, ``url``, ``html``, optional ``fetched_at``) and return an archive manifest.

    Payloads of at least ``MIN_REVISIT_BYTES`` are deduplicated: the page with the largest id is stored and the
    others become revisit records. Duplicates of that row are stored again, and null ids sort lowest. Null html
    becomes an empty payload, a null URL ``about:blank``, and a missing timestamp ``crawled_at``. Pages are
    never truncated. Other columns are ignored, and empty input produces no archives.

    Each record is a separate gzip member, so it can be read from its offset. Each task attempt writes uniquely
    named files. The manifest omits files from failed attempts and is the sole source of truth for the crawl.
    """
    fetched_at = lit(crawled_at)
    if "fetched_at" in pages.columns:
        fetched_at = coalesce(col("fetched_at").try_cast("timestamp"), fetched_at)
    page = struct(
        col("page_id").cast("long").alias("id"),
        coalesce(col("url").cast("string"), lit("about:blank")).alias("url"),
        unix_micros(fetched_at).alias("micros"),
    )
    payload = text_or_empty("html").cast("binary")
    hashed_pages = pages.select(
        page.alias("page"), payload.alias("payload"), sha1(payload).alias("digest")
    )
    by_digest = hashed_pages.where(F.length("payload") >= MIN_REVISIT_BYTES).groupBy(
        "digest"
    )
    originals = (
        by_digest.agg(F.max("page").alias("original"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )

    is_revisit = col("original.id").isNotNull() & ~col("original.id").eqNullSafe(
        col("page.id")
    )
    records_df = hashed_pages.join(
        settle(originals, "repeated-payloads"), "digest", "left"
    )
    records_df = records_df.withColumn("original", when(is_revisit, col("original")))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in text_slices(batch["payload"])
        )
        records = (
            _serialize_record(**row) for chunk in chunks for row in chunk.to_pylist()
        )
        for first_record in records:
            archive = f"{output_dir.rstrip('/')}/{uuid.uuid4().hex}.warc.gz"
            count = _write_records(
                archive, chain([first_record], records), archive_bytes
            )
            yield pa.record_batch({"archive": [archive], "n_records": [count]})

    return settle(
        records_df.mapInArrow(write_partition, "archive string, n_records long"),
        "archives",
    )


def read_archives(archives: DataFrame, with_payloads: bool = False) -> DataFrame:
    """Return a ``CAPTURE_SCHEMA`` row per response or revisit in each ``archive``, optionally with its ``payload``.

    Archives are streamed record by record. They may come from other crawlers, in which case page ids are null.
    A truncated archive or a payload digest mismatch fails the job.
    """
    schema = (
        CAPTURE_SCHEMA.append(pa.field("payload", pa.binary()))
        if with_payloads
        else CAPTURE_SCHEMA
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in chain.from_iterable(
            batch["archive"].to_pylist() for batch in batches
        ):
            for captures in batched(_iter_captures(archive), 256):
                yield pa.RecordBatch.from_pylist(list(captures), schema)

    archive_paths = archives.select("archive").repartition(
        get_shuffle_partitions(archives.sparkSession)
    )
    return archive_paths.mapInArrow(read_partition, from_arrow_schema(schema))


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    return FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _write_records(archive: str, records: Iterable[bytes], remaining_bytes: int) -> int:
    fs, path = _resolve_filesystem(archive)
    fs.create_dir(path.rpartition("/")[0])
    count = 0
    with fs.open_output_stream(path, compression=None, buffer_size=1 << 20) as stream:
        for count, record in enumerate(records, 1):
            remaining_bytes -= stream.write(
                gzip.compress(record, compresslevel=3, mtime=0)
            )
            if remaining_bytes <= 0:
                break
    return count


def _record_headers(page: dict, digest: str) -> dict[str, str]:
    """Build the headers that identify a record, which its revisit records also use to refer to it."""
    headers = {
        "Target-URI": quote(page["url"], safe=string.punctuation),
        "Date": (_EPOCH + timedelta(microseconds=page["micros"]))
        .isoformat()
        .replace("+00:00", "Z"),
        "Page-ID": "" if page["id"] is None else str(page["id"]),
    }
    return {
        "Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join([*headers.values(), digest])).urn}>",
        **headers,
    }


def _serialize_record(
    page: dict, payload: bytes, digest: str, original: dict | None
) -> bytes:
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
        + _DOUBLE_CRLF
    )
    headers = {
        "Type": "response",
        **_record_headers(page, digest),
        "Payload-Digest": f"sha1:{digest}",
    }
    if original:
        original_headers = _record_headers(original, digest)
        headers |= {
            "Type": "revisit",
            "Profile": REVISIT_PROFILE,
            "Refers-To": original_headers.pop("Record-ID"),
        }
        headers |= {
            f"Refers-To-{name}": value for name, value in original_headers.items()
        }
    else:
        block += payload
    lines = ["WARC/1.1", *(f"WARC-{name}: {value}" for name, value in headers.items())]
    lines += [
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + _DOUBLE_CRLF + block + _DOUBLE_CRLF


def _iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, pending = 0, b""
    while pending := pending or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(wbits=31)
        length = len(pending)
        chunks = [decompressor.decompress(pending)]
        while not decompressor.eof:
            if not (pending := stream.read(_READ_BYTES)):
                raise ValueError(f"the record at offset {offset} is cut short")
            chunks.append(decompressor.decompress(pending))
            length += len(pending)
        pending = decompressor.unused_data
        yield offset, length - len(pending), b"".join(chunks)
        offset += length - len(pending)


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into its headers, keyed by lowercase name, and its body."""
    head, _, body = message.partition(_DOUBLE_CRLF)
    pairs = (
        line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in pairs}, body


def _parse_optional_int(text: str | None) -> int | None:
    return int(text) if text else None


def _parse_sha1_digest(header: str) -> str | None:
    """Return a SHA-1 digest header as hex, or None for other algorithms. Many crawlers encode it in base32."""
    algorithm, _, value = header.lower().partition(":")
    if algorithm != "sha1":
        return None
    return base64.b32decode(value, casefold=True).hex() if len(value) == 32 else value


def _iter_captures(archive: str) -> Iterator[dict]:
    fs, path = _resolve_filesystem(archive)
    with fs.open_input_stream(path, compression=None, buffer_size=1 << 20) as stream:
        for offset, length, record in _iter_gzip_members(stream):
            headers, body = _split_headers(record)
            if headers["warc-type"] not in ("response", "revisit"):
                continue
            http_headers, payload = _split_headers(
                body[: int(headers["content-length"])]
            )
            expected, is_response = (
                _parse_sha1_digest(headers.get("warc-payload-digest", "")),
                headers["warc-type"] == "response",
            )
            digest = hashlib.sha1(payload).hexdigest() if is_response else expected
            if expected not in (digest, None):
                raise ValueError(
                    f"the payload at offset {offset} of {archive} does not match its digest"
                )
            yield {
                "page_id": _parse_optional_int(headers.get("warc-page-id")),
                "url": headers["warc-target-uri"],
                "fetched_at": datetime.fromisoformat(headers["warc-date"]),
                "record_type": headers["warc-type"],
                "refers_to": _parse_optional_int(headers.get("warc-refers-to-page-id")),
                "payload_bytes": (
                    len(payload)
                    if is_response
                    else _parse_optional_int(http_headers.get("content-length"))
                ),
                "payload_digest": digest,
                "archive": archive,
                "offset": offset,
                "length": length,
                "payload": payload if is_response else None,
            }
