"""Read and write pages as WARC 1.1 archives. Both run on executors, streaming one record at a time.

Each record is written as a separate gzip member, so it can be read directly from its offset. External archives may
use any member layout; a record's ``offset`` and ``length`` then span the bytes that must be decompressed to read it.
Archives are accessed through ``pyarrow.fs``, so they must be on a shared mount, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    sha2,
    substring_index,
    unhex,
    unix_seconds,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from filmlake.llm.groups import SaltedGroups
from filmlake.llm.tasks import slice_batches
from filmlake.runtime import materialize, partition_count
from filmlake.sources import filesystem

RESPONSE, REVISIT = "response", "revisit"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:blank"
CAPTURE_COLUMNS = (
    "page_id long, url string, date string, record_type string, refers_to long, payload_bytes long, "
    "payload_digest string, archive string, offset long, length long"
)

_RECORD_ID = "<urn:filmlake:page:{}>"
_RECORD_ID_PATTERN = re.compile(_RECORD_ID.format("(-?[0-9]+)"))
_BASE32_SHA1 = re.compile("[A-Z2-7]{32}")
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]")
_BLANK_LINE = b"\r\n\r\n"
_LINE_ENDS = re.compile(rb"[\r\n]*")
_CONTENT_LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*([0-9]+)", re.IGNORECASE)
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 2**15
_BATCH_BYTES, _ROW_BYTES = 2**23, 2**9

Record = dict[str, Any]


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: Column | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 2**28,
    compression_level: int = 1,
) -> DataFrame:
    """Write one record per (page_id, url, html) row and return the archives as (folder, archive, records).

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the largest page_id is stored as a response
    and the others as revisit records. Null html becomes an empty payload, a null or empty url becomes ``about:blank``,
    and spaces and control characters in a url are percent-encoded. If ``captured_at`` is omitted or null, the record
    is dated 1970-01-01. Duplicate rows produce duplicate records, and a row with a null id is always a response.
    Other columns are ignored, and empty input produces no archives.

    Archives are published only once complete and are named by content hash, so task retries do not duplicate them.
    If a retry sees its rows in a different order, the result still lists only the successful attempt's archives.
    """
    spark = pages.sparkSession
    seconds = (
        lit(0)
        if captured_at is None
        else coalesce(unix_seconds(captured_at.cast("timestamp")), lit(0))
    )
    payload = coalesce("html", lit("")).cast("binary")
    payloads_df = pages.select(
        col("page_id").cast("bigint"),
        "url",
        payload.alias("payload"),
        seconds.alias("seconds"),
    )
    filesystem.make_folder(spark, folder)
    folder_uri = filesystem.to_arrow_uri(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _serialize_record(**page)
            for batch in slice_batches(batches)
            for page in batch.to_pylist()
        )
        members = (
            zlib.compress(record, compression_level, _GZIP_WBITS) for record in records
        )
        for first_member in members:
            filename, record_count = _write_archive(
                folder_uri, chain([first_member], members), archive_bytes
            )
            yield pa.record_batch(
                {
                    "folder": [folder_uri],
                    "archive": [filename],
                    "records": [record_count],
                }
            )

    records_df = _with_refers_to(payloads_df, min_revisit_bytes)
    return materialize(
        records_df.mapInArrow(
            write_partition, "folder string, archive string, records long"
        )
    )


def _with_refers_to(df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``refers_to``. Duplicates are found by digest, so payloads are shuffled only if there are many revisits."""
    hashed_df = df.withColumn("digest", unhex(sha2("payload", 256)))
    eligible_df = hashed_df.where(
        isnotnull("page_id") & (F.length("payload") >= min_revisit_bytes)
    )
    digests_df = materialize(eligible_df.select("page_id", "digest"))
    digest_groups = SaltedGroups(
        digests_df, ["digest"], "page_id", refers_to=F.max("page_id")
    )
    revisits_df = materialize(
        digest_groups.attach().where("page_id != refers_to").distinct()
    )
    return hashed_df.join(revisits_df, ["page_id", "digest"], "left").drop("digest")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _escape_url(url: str | None) -> str:
    return _UNSAFE_IN_URL.sub(lambda match: quote(match[0]), url or NO_URL)


def _serialize_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    seconds: int,
    refers_to: int | None,
) -> bytes:
    block = _serialize_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    digest = payload_digest(payload)
    headers = {
        "WARC-Type": RESPONSE if refers_to is None else REVISIT,
        "WARC-Record-ID": _RECORD_ID.format(
            f"unnumbered:{digest}" if page_id is None else page_id
        ),
        "WARC-Date": datetime.fromtimestamp(seconds, timezone.utc)
        .isoformat()
        .replace("+00:00", "Z"),
        "WARC-Target-URI": _escape_url(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if refers_to is None:
        block += payload
    else:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _RECORD_ID.format(refers_to),
        }
    headers |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    return _serialize_header("WARC/1.1", headers) + block + _BLANK_LINE


def _serialize_header(start_line: str, headers: dict[str, Any]) -> bytes:
    return (
        "\r\n".join(
            [start_line, *(f"{name}: {value}" for name, value in headers.items())]
        ).encode()
        + _BLANK_LINE
    )


def _write_archive(
    folder_uri: str, members: Iterable[bytes], archive_bytes: int
) -> tuple[str, int]:
    """Write gzip members until the archive reaches ``archive_bytes``, and return its filename and record count."""
    arrow_fs, root = fs.FileSystem.from_uri(folder_uri)
    temp_path = f"{root}/.{uuid.uuid4().hex}"
    content_hash = hashlib.sha1()
    with arrow_fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BATCH_BYTES
    ) as out:
        for record_count, member in enumerate(members, 1):
            out.write(member)
            content_hash.update(member)
            if out.tell() >= archive_bytes:
                break
    filename = f"{content_hash.hexdigest()[:24]}.warc.gz"
    arrow_fs.move(temp_path, f"{root}/{filename}")
    return filename, record_count


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List a folder's ``*.warc.gz`` files as (folder, archive), for reading a crawl written by another program."""
    files_df = spark.read.load(folder, "binaryFile", pathGlobFilter="*.warc.gz")
    folder_uri = lit(filesystem.to_arrow_uri(spark, folder))
    return files_df.select(
        folder_uri.alias("folder"), substring_index("path", "/", -1).alias("archive")
    )


def read_archives(archives: DataFrame) -> DataFrame:
    """Read the captures in each (folder, archive) as `CAPTURE_COLUMNS` plus ``payload``, which is null for revisits.

    Captures are response and revisit records; warcinfo, request and other records are skipped. A response's size and
    digest are computed from its payload, while a revisit's come from its headers and are null if absent. Only records
    written by `write_archives` have page ids. A truncated record or a payload SHA-1 mismatch fails the job.
    """
    schema_ddl = f"{CAPTURE_COLUMNS}, payload binary"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for record in iter_captures(batches):
            buffer.append(record)
            buffered_bytes += (
                len(record["payload"] or b"") + len(record["url"]) + _ROW_BYTES
            )
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return repartition_archives(archives).mapInArrow(read_partition, schema_ddl)


def repartition_archives(archives: DataFrame) -> DataFrame:
    """Repartition the archive list across tasks, since it is too small for Spark to split automatically."""
    return archives.select("folder", "archive").repartition(
        partition_count(archives.sparkSession)
    )


def iter_captures(batches: Iterable[pa.RecordBatch]) -> Iterator[Record]:
    """Yield the captures from batches of (folder, archive) rows. Runs on executors."""
    for batch in batches:
        for folder, archive in zip(
            batch["folder"].to_pylist(), batch["archive"].to_pylist()
        ):
            arrow_fs, root = fs.FileSystem.from_uri(folder)
            with arrow_fs.open_input_stream(
                f"{root}/{archive}", compression=None, buffer_size=_BATCH_BYTES
            ) as source:
                for offset, length, record in _iter_raw_records(source):
                    if capture := _parse_capture(record):
                        yield capture | {
                            "archive": archive,
                            "offset": offset,
                            "length": length,
                        }


def _decompress_chunks(source: BinaryIO) -> Iterator[tuple[bytes, int, int, bool]]:
    """Yield (decompressed chunk, gzip member offset, current compressed offset, end-of-member flag) for an archive."""
    position, pending = 0, b""
    while pending := pending or source.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        member_offset = position
        while not decompressor.eof:
            if not (pending := pending or source.read(_READ_BYTES)):
                raise ValueError(
                    f"The archive ends inside the record at offset {member_offset}"
                )
            chunk = decompressor.decompress(pending)
            position += len(pending) - len(decompressor.unused_data)
            pending = decompressor.unused_data
            yield chunk, member_offset, position, decompressor.eof


def _iter_raw_records(source: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield (offset, length, bytes) per record. Records are delimited by Content-Length, not gzip member boundaries."""
    buffer, offset = bytearray(), 0
    for chunk, member_offset, position, is_member_end in _decompress_chunks(source):
        offset = offset if buffer else member_offset
        buffer += chunk
        while True:
            del buffer[: _LINE_ENDS.match(buffer).end()]
            # Buffer a gzip member's last record until the member ends, so that its length includes the checksum.
            size = _record_size(buffer, offset)
            if size is None or len(buffer) < size + (
                0 if is_member_end else len(_BLANK_LINE) + 1
            ):
                break
            yield offset, position - offset, bytes(buffer[:size])
            del buffer[:size]
            offset = member_offset
    if buffer:
        raise ValueError(f"The archive ends inside the record at offset {offset}")


def _record_size(buffer: bytearray, offset: int) -> int | None:
    """Return the combined size of a record's header and content block, or None if the header is incomplete."""
    if (header_end := buffer.find(_BLANK_LINE)) < 0:
        return None
    if not (length_match := _CONTENT_LENGTH.search(buffer, 0, header_end)):
        raise ValueError(f"The record at offset {offset} has no Content-Length")
    return header_end + len(_BLANK_LINE) + int(length_match[1])


def _split_header_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" ") for name, _, value in lines}, body


def _parse_page_id(record_id: str) -> int | None:
    match = _RECORD_ID_PATTERN.fullmatch(record_id)
    return int(match[1]) if match else None


def _parse_capture(record: bytes) -> Record | None:
    """Parse a response or revisit record into a capture. Return None for other record types."""
    headers, body = _split_header_and_body(record)
    if headers["warc-type"] not in (RESPONSE, REVISIT):
        return None
    block = body[: int(headers["content-length"])]
    http_headers, payload = (
        _split_header_and_body(block) if block.startswith(b"HTTP/") else ({}, block)
    )
    declared_digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
    if headers["warc-type"] == RESPONSE:
        size = len(payload)
        digest = payload_digest(payload)
        if digest != declared_digest and _BASE32_SHA1.fullmatch(declared_digest):
            raise ValueError(
                f"The payload of {headers['warc-record-id']} does not match its digest"
            )
    else:
        length = http_headers.get("content-length", "")
        size = int(length) if length.isdecimal() else None
        digest = declared_digest or None
        payload = None
    url = headers["warc-target-uri"]
    if record.startswith(b"WARC/1.0"):
        url = url.removeprefix("<").removesuffix(">")
    return {
        "page_id": _parse_page_id(headers["warc-record-id"]),
        "url": _escape_url(url),
        "date": headers["warc-date"],
        "record_type": headers["warc-type"],
        "refers_to": _parse_page_id(headers.get("warc-refers-to", "")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }
