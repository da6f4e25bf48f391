from __future__ import annotations

import base64
import gzip
import hashlib
import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, lit, timestamp_seconds

from filmlake.llm import queries, warc
from filmlake.llm.capture_index import (
    build_capture_histories,
    loser_tree_merge,
    url_key,
)
from tests.llm.support import EDGE_CASE_TEXTS, read_table_rows, with_conflicting_columns
from tests.support import collect_sorted_tuples, write_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def test_archive_pages_deduplicates_payloads_keeping_max_page_id(
    spark, data_dir, tmp_path
):
    texts = [*EDGE_CASE_TEXTS, "\r\n\r\nWARC/1.1\r\n\r\n"] * 3
    pages = read_table_rows(data_dir, "pages") + [
        {"page_id": -1 - n, "html": text} for n, text in enumerate(texts)
    ]
    write_rows(tmp_path / "pages.parquet", PAGES_SCHEMA, pages)
    payloads = dict(
        sorted((page["page_id"], (page["html"] or "").encode()) for page in pages)
    )
    canonical_ids = {payload: page_id for page_id, payload in payloads.items()}
    expected = [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if canonical_ids[payload] == page_id
            else ("revisit", canonical_ids[payload])
        )
        for page_id, payload in payloads.items()
    ]
    result_df = queries.archive_pages(spark, str(tmp_path))
    assert (
        collect_sorted_tuples(
            result_df,
            "page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "refers_to",
        )
        == expected
    )


def test_records_round_trip_and_are_readable_by_offset(spark, tmp_path):
    rows = [
        (1, "http://a.org/x y\r\n", "large"),
        (2, None, "large"),
        (2, "", "large"),
        (None, "é\u2028", "large"),
    ]
    rows += [(3, "u", "tiny"), (4, "u", "tiny")]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, PAGES_SCHEMA), "payload", "digest", "refers_to"
    ).coalesce(1)
    archives = warc.write_archives(
        pages_df, str(tmp_path), min_revisit_bytes=5, archive_bytes=500
    )
    records_df = warc.read_archives(archives)
    assert collect_sorted_tuples(
        records_df, "page_id", "url", "refers_to", "payload"
    ) == [
        (None, "é\u2028", None, b"large"),
        (1, "http://a.org/x%20y%0D%0A", 2, None),
        (2, "about:blank", None, b"large"),
        (2, "about:blank", None, b"large"),
        (3, "u", None, b"tiny"),
        (4, "u", None, b"tiny"),
    ]
    for archive, offset, length in collect_sorted_tuples(
        records_df, "archive", "offset", "length"
    ):
        record = gzip.decompress(
            (tmp_path / archive).read_bytes()[offset : offset + length]
        )
        assert record.startswith(b"WARC/1.1\r\nWARC-Type: ") and record.endswith(
            b"\r\n\r\n"
        )

    archive_paths = sorted(tmp_path.iterdir())
    warc.write_archives(pages_df, str(tmp_path), min_revisit_bytes=5, archive_bytes=500)
    assert len(archive_paths) > 1 and sorted(tmp_path.iterdir()) == archive_paths

    # Deliberately truncate one archive.
    Path(archive_paths[0]).write_bytes(archive_paths[0].read_bytes()[:-3])
    with pytest.raises(ValueError, match="ends inside"):
        list(
            warc.iter_captures(
                [
                    pa.record_batch(
                        {"folder": [str(tmp_path)], "archive": [archive_paths[0].name]}
                    )
                ]
            )
        )


@pytest.mark.parametrize("count", [0, 1, 2, 3, 8, 13])
def test_loser_tree_merges_any_number_of_sorted_runs(count):
    rng = random.Random(count)
    runs = [
        sorted(rng.choices(["", "a", "ab", "b", "é"], k=rng.randrange(6)))
        for _ in range(count)
    ]
    assert list(loser_tree_merge([iter(run) for run in runs])) == sorted(
        line for run in runs for line in run
    )


def test_url_key_normalizes_equivalent_urls():
    equivalent_urls = (
        "http://WWW.Example.org:80/A?y=2&x=1#top",
        "https://ann@example.org/a?x=1&y=2",
    )
    assert set(map(url_key, equivalent_urls)) == {"org,example)/a?x=1&y=2"}
    assert url_key("http://b.example.org:8080") == "org,example,b:8080)/"


def test_multi_pass_merge_sorts_capture_history_with_skewed_url(spark, tmp_path):
    url = expr(
        "'http://example.org/' || if(id % 3 = 0, 'hot', char(97 + id % 200) || '😀' || id % 7)"
    )
    pages_df = spark.range(15_000).select(
        col("id").alias("page_id"), url.alias("url"), lit("same").alias("html")
    )
    archives = warc.write_archives(
        pages_df, str(tmp_path), timestamp_seconds(col("page_id") * 7919 % 4001)
    )
    rows = sorted(
        build_capture_histories(archives, run_lines=700, fan_in=3).collect(),
        key=lambda row: row.index_position,
    )
    assert (
        [row.index_position for row in rows]
        == sorted(row.page_id for row in rows)
        == list(range(15_000))
    )
    assert rows == sorted(rows, key=lambda row: (row.url_key, row.timestamp))
    totals = Counter(row.url_key for row in rows)
    running_counts = Counter()
    for row in rows:
        running_counts[row.url_key] += 1
        assert (row.capture_number, row.captures) == (
            running_counts[row.url_key],
            totals[row.url_key],
        )
    assert (
        totals["org,example)/hot"] == 5000
        and max(row.timestamp for row in rows) == "19700101010640"
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    archives = warc.write_archives(
        spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path)
    )
    assert (
        build_capture_histories(archives).collect()
        == warc.read_archives(archives).collect()
        == []
    )
