"""Tests for reading WARC archives as third-party crawlers write them. All records in this file are synthetic."""

from __future__ import annotations

import gzip
import random

import pyarrow as pa
import pytest

from filmlake.llm import warc
from filmlake.llm.capture_index import build_capture_histories
from tests.support import collect_sorted_tuples

PAGE = b"<p>caf\xe9</p>\r\n\r\nend"
HTTP_RESPONSE = b"HTTP/1.1 200 OK\r\nServer: caf\xe9\r\n\r\n" + PAGE
DIGEST = warc.payload_digest(PAGE)


def member(
    record_type: str,
    block: bytes,
    url: str = "",
    date: str = "2024-05-01T10:00:00Z",
    digest: str = "",
) -> bytes:
    fields = {
        "Type": record_type,
        "Record-ID": "<urn:uuid:1>",
        "Date": date,
        "Target-URI": url,
        "Payload-Digest": digest,
    }
    header = "".join(
        f"WARC-{name}: {value}\r\n" for name, value in fields.items() if value
    )
    return gzip.compress(
        f"WARC/1.0\r\n{header}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def test_reads_and_indexes_only_capture_records(spark, tmp_path):
    preamble = member("warcinfo", b"software: test") + member(
        "request", b"GET / HTTP/1.1", "http://a.org/x y"
    )
    response = member(
        "response", HTTP_RESPONSE, "<http://a.org/x y>", digest=f"sha1:{DIGEST}"
    )
    (tmp_path / "first part.warc.gz").write_bytes(
        preamble + response + member("metadata", b"via: test")
    )
    revisit = member(
        "revisit",
        b"",
        "https://www.a.org/x%20y",
        "2024-06-01T10:00:00.25Z",
        f"sha1:{DIGEST}",
    )
    dns_response = member("response", b"a.org. IN A", "dns:a.org", digest="sha256:00")
    (tmp_path / "second.warc.gz").write_bytes(revisit + dns_response)
    (tmp_path / "no-captures.warc.gz").write_bytes(preamble)
    (tmp_path / "crawl.log").write_text("not an archive")

    archives = warc.list_archives(spark, str(tmp_path))
    assert collect_sorted_tuples(
        warc.read_archives(archives),
        "url",
        "page_id",
        "offset",
        "payload_bytes",
        "payload",
    ) == [
        ("dns:a.org", None, len(revisit), 11, b"a.org. IN A"),
        ("http://a.org/x%20y", None, len(preamble), len(PAGE), PAGE),
        ("https://www.a.org/x%20y", None, 0, None, None),
    ]
    columns = (
        "index_position",
        "url_key",
        "timestamp",
        "capture_number",
        "payload_digest",
    )
    assert collect_sorted_tuples(build_capture_histories(archives), *columns) == [
        (0, "dns:a.org", "20240501100000", 1, warc.payload_digest(b"a.org. IN A")),
        (1, "org,a)/x%20y", "20240501100000", 1, DIGEST),
        (2, "org,a)/x%20y", "20240601100000", 2, DIGEST),
    ]


def test_rejects_payload_with_digest_mismatch(tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(
        member(
            "response", HTTP_RESPONSE + b"!", "http://a.org/", digest=f"sha1:{DIGEST}"
        )
    )
    with pytest.raises(ValueError, match="does not match its digest"):
        list(
            warc.iter_captures(
                [pa.record_batch({"folder": [str(tmp_path)], "archive": ["a.warc.gz"]})]
            )
        )


@pytest.mark.parametrize("member_bytes", [10**9, 50_001, 997])
def test_reads_all_records_regardless_of_gzip_member_boundaries(tmp_path, member_bytes):
    payloads = [
        b"",
        b"\r\n",
        b"WARC/1.0\r\nContent-Length: 1\r\n\r\n",
        random.Random(0).randbytes(200_000),
        PAGE,
    ]
    uncompressed = b"".join(
        gzip.decompress(member("response", payload, "http://a.org/"))
        for payload in payloads
    )

    def round_trip_payloads(content: bytes) -> list[bytes]:
        members = (
            gzip.compress(content[start : start + member_bytes])
            for start in range(0, len(content), member_bytes)
        )
        (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
        archive_batch = pa.record_batch(
            {"folder": [str(tmp_path)], "archive": ["a.warc.gz"]}
        )
        return [record["payload"] for record in warc.iter_captures([archive_batch])]

    assert round_trip_payloads(uncompressed) == payloads
    with pytest.raises(ValueError, match="ends inside the record"):
        round_trip_payloads(uncompressed[:-6])


def test_empty_folder_returns_no_records(spark, tmp_path):
    assert warc.read_archives(warc.list_archives(spark, str(tmp_path))).collect() == []
