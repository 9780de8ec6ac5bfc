"""Write pages as WARC 1.1 archives, and read archives as a table of payload chunks.

Tasks stream the files, so memory use when reading depends on chunk size, not record or archive size.
The folder may be on any file system supported by both Hadoop and Arrow, such as HDFS.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.llm.frames import (
    Columns,
    map_batches,
    deduplicate_by_key,
    open_uri,
    qualify_path,
    salted_join,
    store,
    iter_text_blocks,
)
from featurekit.sources.files import (
    list_names,
    resolve_hadoop_path,
    write_success_marker,
)
from featurekit.sources.literals import create_literal_df

CHUNK_BYTES = 1 << 16

# Constants defined by the WARC 1.1 standard.
_VERSION = b"WARC/1.1\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE = "application/http;msgtype=response"

# Non-alphanumeric characters that may appear unescaped in a URI.
_URI_CHARACTERS = "%-._~:/?#[]@!$&'()*+,;="

_LONGEST_HEADER, _BATCH_BYTES = 1 << 20, 4 << 20
_CHUNK_SCHEMA = (
    "archive string, record_id string, record_type string, url string, page_id long, "
    "refers_to string, chunk_no long, chunk binary, bytes_so_far long, digest_so_far string, "
    "is_last boolean"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per ``page_id`` with its ``url`` and ``html``; return the archives written.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id is the response, and the others are revisit records that refer to it. NULL html is treated as
    empty, and a missing URL defaults to the record id. Rows without an id are dropped, and for
    duplicate ids the row with the greatest html is kept. Empty input produces no archives.

    ``folder`` must be new or empty. Each record is a separate gzip member. An archive is moved to
    its final name only once it is complete, and a retried task rewrites the same archives.
    """
    spark = pages.sparkSession
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    unique_pages = deduplicate_by_key(pages, "page_id", "html").select(
        F.col("page_id").cast("long"), "url", payload.alias("payload")
    )
    records = unique_pages.join(
        _find_revisits(unique_pages, min_revisit_bytes), "page_id", "left"
    )
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_partition,
        uri=qualify_path(spark, folder),
        date=date,
        limit=archive_bytes,
    )
    schema = "archive string, records long, bytes long"
    archives = store(
        map_batches(records.sortWithinPartitions("page_id"), write_partition, schema)
    )
    write_success_marker(spark, folder)
    return archives


def read_chunks(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the folder's ``.warc`` and ``.warc.gz`` files, keyed by ``record_id`` and ``chunk_no``.

    Each ``chunk`` holds up to ``chunk_bytes`` of the payload (the record without its HTTP headers).
    ``bytes_so_far`` and the SHA-1 ``digest_so_far`` are cumulative and include the current chunk,
    so the ``is_last`` row describes the full payload. A record without a payload has one empty
    chunk. A truncated archive or a SHA-1 block digest mismatch raises an error.
    """
    uri = qualify_path(spark, folder)
    names = [
        (name,)
        for name in list_names(spark, folder)
        if name.endswith((".warc", ".warc.gz"))
    ]

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        file_system, path = open_uri(uri)
        for name in chain.from_iterable(
            batch["archive"].to_pylist() for batch in batches
        ):
            with file_system.open_input_stream(
                f"{path}/{name}", compression=None
            ) as raw:
                stream = (
                    gzip.open(raw) if name.endswith(".gz") else io.BufferedReader(raw)
                )
                yield from _batch_rows(stream_chunks(stream, name, chunk_bytes))

    archives = create_literal_df(spark, names, "archive string").repartition(
        max(len(names), 1)
    )
    return map_batches(archives, read_partition, _CHUNK_SCHEMA)


def describe_pages(chunks: DataFrame) -> DataFrame:
    """Return the ``page_id`` and the full payload size and digest of each response or revisit.

    A revisit takes its size and digest from the referenced response, whose page id is returned in
    ``refers_to``. These columns are NULL if that response is missing from ``chunks``.
    """
    payload = F.struct("page_id", "bytes_so_far", "digest_so_far")
    is_response = F.col("record_type") == "response"
    records = store(
        chunks.where(
            F.col("is_last") & F.col("record_type").isin("response", "revisit")
        ).select(
            "page_id",
            "record_id",
            "record_type",
            "url",
            "refers_to",
            payload.alias("payload"),
        )
    )
    responses = records.where(is_response)
    originals = responses.groupBy(F.col("record_id").alias("refers_to")).agg(
        F.max("payload").alias("payload")
    )
    revisits = records.where(~is_response).drop("payload")
    return responses.unionByName(
        salted_join(revisits, originals, "refers_to", "left")
    ).select(
        "page_id",
        F.col("payload.bytes_so_far").alias("payload_bytes"),
        F.col("payload.digest_so_far").alias("payload_digest"),
        "record_type",
        F.when(~is_response, F.col("payload.page_id")).alias("refers_to"),
        "record_id",
        "url",
    )


def stream_chunks(stream: BinaryIO, archive: str, chunk_bytes: int) -> Iterator[tuple]:
    """Yield ``read_chunks`` rows from an uncompressed stream, holding only one chunk in memory."""
    while line := stream.readline(_LONGEST_HEADER):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{archive}: expected a WARC record, found {line[:40]!r}")
        fields = _parse_fields(_read_header(stream, _LONGEST_HEADER))
        record_id = fields.get("warc-record-id")
        page_id = fields.get("page-id", "")
        if not fields.get("content-length", "").isdecimal():
            raise ValueError(f"{archive}: record {record_id} has no length")
        remaining = int(fields["content-length"])
        block_hash = hashlib.sha1()
        payload_hash = hashlib.sha1()
        if fields.get("content-type", "").startswith("application/http"):
            http_header = _read_header(stream, min(remaining, _LONGEST_HEADER))
            block_hash.update(http_header)
            remaining -= len(http_header)
        record = (
            archive,
            record_id,
            fields.get("warc-type"),
            fields.get("warc-target-uri"),
            int(page_id) if page_id.removeprefix("-").isdecimal() else None,
            fields.get("warc-refers-to"),
        )
        for chunk_no, start in enumerate(range(0, max(remaining, 1), chunk_bytes)):
            end = min(start + chunk_bytes, remaining)
            chunk = stream.read(end - start)
            if len(chunk) < end - start:
                raise ValueError(f"{archive}: record {record_id} is cut short")
            block_hash.update(chunk)
            payload_hash.update(chunk)
            yield *record, chunk_no, chunk, end, payload_hash.hexdigest(), end == remaining
        declared_digest = fields.get("warc-block-digest", "").lower()
        computed_digests = (
            _format_digest(block_hash).lower(),
            f"sha1:{block_hash.hexdigest()}",
        )
        if (
            declared_digest.startswith("sha1:")
            and declared_digest not in computed_digests
        ):
            raise ValueError(f"{archive}: record {record_id} does not match its digest")


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return duplicate pages with the original's id and URL, shuffling digests, not payloads."""
    large_pages = pages.where(F.octet_length("payload") >= min_bytes)
    digests = store(
        large_pages.select(
            "page_id", "url", F.unhex(F.sha2("payload", 256)).alias("digest")
        )
    )
    originals = (
        digests.groupBy(F.hex("digest").alias("key"))
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .where(F.col("copies") > 1)
    )
    duplicates = salted_join(
        digests.withColumn("key", F.hex("digest")), originals, "key"
    )
    return store(
        duplicates.where(F.col("page_id") != F.col("original.page_id")).select(
            "page_id", "original"
        )
    )


def _write_partition(
    batches: Iterator[pa.RecordBatch], uri: str, date: str, limit: int
) -> Iterator[Columns]:
    file_system, folder = open_uri(uri)
    pages = (
        page
        for block in iter_text_blocks(batches, "payload")
        for page in block.to_pylist()
    )
    for archive_no, first_page in enumerate(pages):
        name = f"pages-{TaskContext.get().partitionId():05d}-{archive_no:03d}.warc.gz"
        temp_path = f"{folder}/.{uuid.uuid4().hex}.open"
        with file_system.open_output_stream(temp_path, None, 1 << 20) as stream:
            warcinfo_fields = {
                "WARC-Filename": name,
                "Content-Type": "application/warc-fields",
            }
            fields = (
                _base_record_fields("warcinfo", f"archive:{name}", date)
                | warcinfo_fields
            )
            size = _write_record(
                stream, fields, b"format: WARC File Format 1.1\r\n", b""
            )
            for record_count, page in enumerate(chain([first_page], pages), start=1):
                size += _write_page(stream, page, date)
                if size >= limit:
                    break
        file_system.move(temp_path, f"{folder}/{name}")
        yield [name], [record_count], [size]


def _write_page(stream: BinaryIO, page: Mapping[str, Any], date: str) -> int:
    def build_fields(row: Mapping[str, Any], record_type: str) -> dict[str, str]:
        fields = _base_record_fields(
            record_type, f"page:{row['page_id']}:{row['url']}", date
        )
        url = quote(row["url"] or fields["WARC-Record-ID"][1:-1], _URI_CHARACTERS)
        return fields | {"WARC-Target-URI": url}

    payload = page["payload"]
    original = page["original"]
    fields = build_fields(page, "revisit" if original else "response") | {
        "WARC-Payload-Digest": _format_digest(hashlib.sha1(payload)),
        "Page-ID": page["page_id"],
        "Content-Type": _HTTP_RESPONSE,
    }
    if original:
        original_fields = build_fields(original, "response")
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original_fields["WARC-Record-ID"],
            "WARC-Refers-To-Target-URI": original_fields["WARC-Target-URI"],
            "WARC-Refers-To-Date": date,
        }
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    http_header = b"HTTP/1.1 200 OK\r\n" + _format_fields(http_fields)
    return _write_record(stream, fields, http_header, b"" if original else payload)


def _base_record_fields(record_type: str, name: str, date: str) -> dict[str, str]:
    record_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{name}@{date}").urn
    return {
        "WARC-Type": record_type,
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
    }


def _write_record(
    stream: BinaryIO, fields: dict[str, Any], header: bytes, body: bytes
) -> int:
    digest = hashlib.sha1(header)
    digest.update(body)
    block_fields = {
        "WARC-Block-Digest": _format_digest(digest),
        "Content-Length": len(header) + len(body),
    }
    chunks = (
        memoryview(body)[offset : offset + CHUNK_BYTES]
        for offset in range(0, len(body), CHUNK_BYTES)
    )
    parts = chain(
        [_VERSION + _format_fields(fields | block_fields) + header],
        chunks,
        [b"\r\n\r\n"],
    )
    compressor = zlib.compressobj(level=3, wbits=16 + zlib.MAX_WBITS)
    return sum(
        stream.write(compressor.compress(part)) for part in parts
    ) + stream.write(compressor.flush())


def _format_digest(sha1: Any) -> str:
    return f"sha1:{base64.b32encode(sha1.digest()).decode()}"


def _format_fields(fields: Mapping[str, Any]) -> bytes:
    return "".join(
        [*(f"{name}: {value}\r\n" for name, value in fields.items()), "\r\n"]
    ).encode()


def _parse_fields(header: bytes) -> dict[str, str]:
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    pairs = (line.partition(":") for line in unfolded.split("\n"))
    return {name.lower(): value.strip() for name, _, value in pairs}


def _read_header(stream: BinaryIO, limit: int) -> bytes:
    """Read up to and including the next blank line, but no more than ``limit`` bytes."""
    header = bytearray()
    while line := stream.readline(limit - len(header)):
        header += line
        if not line.strip():
            break
    return bytes(header)


def _batch_rows(rows: Iterable[tuple]) -> Iterator[Columns]:
    buffer, size = [], 0
    for row in rows:
        buffer.append(row)
        size += sum(len(value) for value in row if isinstance(value, (str, bytes)))
        if size >= _BATCH_BYTES:
            yield list(zip(*buffer))
            buffer, size = [], 0
    yield list(zip(*buffer))
