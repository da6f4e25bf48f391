"""Build an index of WARC archives, sorted by URL key and timestamp with an external k-way merge.

Each capture is one CDXJ line, ``<url key> <timestamp> <json>``, so sorting the lines gives the index order.
The tasks that read the archives sort their lines into runs, stored as pages. Each pass then merges about ``fan_in``
runs into one with a loser tree, until a single run remains.

Each merge is range-partitioned across tasks on sampled lines, and a boundary may fall within a single URL's history.
A task buffers one page per run: each page stores the last line of the previous page, and sorting by that line
delivers each page exactly when the tree has exhausted its predecessor.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    from_json,
    get,
    inline,
    lit,
    pmod,
    posexplode,
    size,
    spark_partition_id,
    split,
    xxhash64,
)

from filmlake.functions.arrays import number_array
from filmlake.llm.groups import SaltedGroups, bounded_sample
from filmlake.llm.tasks import slice_batches
from filmlake.llm.warc import (
    CAPTURE_COLUMNS,
    Record,
    repartition_archives,
    iter_captures,
)
from filmlake.operators.ordering import range_count, prefix_sums_by_part
from filmlake.runtime import IterationResults, partition_count

_PAGES_SCHEMA = "run long, range long, place long, after string, lines array<string>"
_PAGE_LINES = 256
_PAGES_PER_BATCH = 64
_SAMPLES_PER_RANGE = 8
_URL_PATTERN = re.compile(
    r"[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\d*\.)?([^/?#:]*)(:[^/?#]*)?([^?#]*)(?:\?([^#]*))?"
)
_DEFAULT_PORTS = None, ":80", ":443"


def url_key(url: str) -> str:
    """Return a lowercase SURT-style key, e.g. ``org,example)/a?x=1``. Reversing the host sorts a site's pages together.

    Drops the scheme, user, ``www``, default port and fragment, and sorts query parameters. Non-URLs are only lowercased.
    """
    match = _URL_PATTERN.match(url := url.lower())
    if not match:
        return url
    host, port, path, query = match.groups()
    site = ",".join(reversed(host.split("."))) + (
        "" if port in _DEFAULT_PORTS else port
    )
    return f"{site}){path or '/'}" + (
        f"?{'&'.join(sorted(query.split('&')))}" if query else ""
    )


def loser_tree_merge(runs: Sequence[Iterator[str]]) -> Iterator[str]:
    """Merge sorted runs with one comparison per tree level. The merge is stable: ties go to the earlier run.

    Each internal node stores the loser of its comparison. After the winner is yielded, the next line of its run
    replays only the comparisons on the path from its leaf to the root.
    """

    def next_entry(run: int) -> tuple[bool, str, int]:
        line = next(runs[run], None)
        return line is None, line or "", run

    num_runs = len(runs)
    if not num_runs:
        return
    winners = [None] * num_runs + [next_entry(run) for run in range(num_runs)]
    losers = [None] * num_runs
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    exhausted, line, run = winners[1]
    while not exhausted:
        yield line
        winner = next_entry(run)
        node = (num_runs + run) // 2
        while node:
            if losers[node] < winner:
                losers[node], winner = winner, losers[node]
            node //= 2
        exhausted, line, run = winner


def build_capture_histories(
    archives: DataFrame, run_lines: int = 50_000, fan_in: int = 128
) -> DataFrame:
    """Return one row per archive record, with `warc.CAPTURE_COLUMNS` and the record's position in the merged index.

    Adds ``url_key``, a 14-digit ``timestamp``, a 0-based ``index_position``, a 1-based ``capture_number`` within the
    key's history, and the key's total number of ``captures``. Captures with the same key and second are ordered by
    the rest of their line, which starts with the page id, compared as text. Empty input returns no rows.
    """
    pages = merge_runs(build_sorted_runs(archives, run_lines), fan_in)
    range_offsets = prefix_sums_by_part(pages, col("range"), lines=size("lines"))[
        "lines"
    ]
    page_offset = get(number_array(range_offsets), col("range").cast("int")) + col(
        "place"
    )
    parts = split("line", " ", 3)
    captures = pages.select(
        page_offset.alias("first"), posexplode("lines").alias("within", "line")
    ).select(
        parts[0].alias("url_key"),
        parts[1].alias("timestamp"),
        parts[2].alias("fields"),
        (col("first") + col("within")).alias("index_position"),
    )
    histories = SaltedGroups(
        captures,
        ["url_key"],
        "index_position",
        start=F.min("index_position"),
        captures=count("*"),
    )
    return histories.attach().select(
        inline(array(from_json("fields", CAPTURE_COLUMNS))),
        "url_key",
        "timestamp",
        "index_position",
        (col("index_position") - col("start") + 1).alias("capture_number"),
        "captures",
    )


def build_sorted_runs(archives: DataFrame, run_lines: int) -> DataFrame:
    """Convert archive records to index lines and return them as paginated, sorted runs of at most ``run_lines``."""

    def generate_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run_id, lines in enumerate(
            batched(map(_format_index_line, iter_captures(batches)), run_lines)
        ):
            yield from _pages_to_batches(_paginate(sorted(lines), run_id, 0))

    pages = repartition_archives(archives).mapInArrow(generate_runs, _PAGES_SCHEMA)
    return pages.withColumn("run", xxhash64(spark_partition_id(), "run"))


def _format_index_line(record: Record) -> str:
    fields = {
        name: value
        for name, value in record.items()
        if name != "payload" and value is not None
    }
    timestamp = "".join(filter(str.isdigit, record["date"].partition(".")[0]))
    return f"{url_key(record['url'])} {timestamp} {json.dumps(fields)}"


def _paginate(lines: Iterable[str], run_id: int, range_id: int) -> Iterator[dict]:
    previous_line = ""
    for page_index, page in enumerate(batched(lines, _PAGE_LINES)):
        yield {
            "run": run_id,
            "range": range_id,
            "place": page_index * _PAGE_LINES,
            "after": previous_line,
            "lines": page,
        }
        previous_line = page[-1]


def _pages_to_batches(pages: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    return (
        pa.RecordBatch.from_pylist(list(batch))
        for batch in batched(pages, _PAGES_PER_BATCH)
    )


def _batches_to_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (page for batch in slice_batches(batches) for page in batch.to_pylist())


def merge_runs(pages: DataFrame, fan_in: int) -> DataFrame:
    """Merge all runs into a single run whose page order is given by ``range``, then ``place``.

    The number of ranges grows as the number of runs shrinks, so every pass has about the same number of tasks.
    """
    if fan_in < 2:
        raise ValueError("A merge needs a fan-in of at least 2")
    iterations = IterationResults()
    num_ranges = range_count(pages.sparkSession)
    pages = iterations.replace(pages)
    num_runs, num_lines = pages.agg(
        count_if(col("place") == 0), F.sum(size("lines"))
    ).first()
    all_lines = pages.select(explode("lines").alias("line"))
    sample = bounded_sample(
        all_lines, "line", _SAMPLES_PER_RANGE * num_ranges, num_lines or 0
    ).toArrow()["line"]
    boundaries = sorted(set(sample.to_pylist()))[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]

    run_counts = [1]
    while run_counts[-1] * fan_in < num_runs:
        run_counts.append(run_counts[-1] * fan_in)
    for target_runs in reversed(run_counts):
        pages = iterations.replace(
            _merge_pass(pages, target_runs, boundaries[target_runs - 1 :: target_runs])
        )
    return pages


def _merge_pass(pages: DataFrame, target_runs: int, boundaries: list[str]) -> DataFrame:
    """Merge the pages into ``target_runs`` runs. The range ``boundaries`` include those of all earlier passes."""
    boundaries_bc = pages.sparkSession.sparkContext.broadcast(boundaries)

    def split_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _pages_to_batches(
            fragment
            for page in _batches_to_pages(batches)
            for fragment in _split_page(page, boundaries_bc.value)
        )

    def merge_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (run_id, range_id), group in groupby(
            _batches_to_pages(batches), lambda page: (page["target"], page["range"])
        ):
            yield from _pages_to_batches(
                _paginate(loser_tree_merge(_open_runs(group)), run_id, range_id)
            )

    fragments = pages.mapInArrow(split_pages, _PAGES_SCHEMA).withColumn(
        "target", pmod("run", lit(target_runs))
    )
    partitioned = fragments.repartition(
        partition_count(pages.sparkSession), "target", "range"
    )
    return partitioned.sortWithinPartitions(
        "target", "range", "after", "run", "place"
    ).mapInArrow(merge_pages, _PAGES_SCHEMA)


def _split_page(page: dict, boundaries: list[str]) -> Iterator[dict]:
    """Split a page at the range boundaries. A run's first fragment in each range has an empty ``after``."""
    for range_id, lines in groupby(
        page["lines"], lambda line: bisect_right(boundaries, line)
    ):
        is_continuation = bisect_right(boundaries, page["after"]) == range_id
        yield page | {
            "range": range_id,
            "after": page["after"] if is_continuation else "",
            "lines": list(lines),
        }


def _open_runs(pages: Iterator[dict]) -> list[Iterator[str]]:
    """Return one line iterator per run from a page stream that starts with the first page of every run."""
    first_pages = []
    while (next_page := next(pages, None)) and not next_page["after"]:
        first_pages.append(next_page)

    def iter_run_lines(first_page: dict) -> Iterator[str]:
        nonlocal next_page
        yield from first_page.pop("lines")
        while next_page and next_page["run"] == first_page["run"]:
            page, next_page = next_page, next(pages, None)
            yield from page["lines"]

    return [iter_run_lines(page) for page in first_pages]
