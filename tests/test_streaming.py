"""Streaming results must match a single batch run despite out-of-order data, redelivery and crashes."""

from __future__ import annotations

import os
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from filmlake.jobs import load, refresh
from filmlake.jobs.refresh import GOLD, INDEX
from filmlake.operators import gold
from filmlake.plans import streams_sql
from filmlake.sources.filesystem import HighWaterMark
from filmlake.sources.inputs import stream_input
from filmlake.streaming.feed import BatchStream, FeedMonitor, NewFilmStream
from filmlake.streaming.landing import LandingStream
from filmlake.streaming.updates import UpdateStream
from tests import awkward
from tests.executions import capture_scans
from tests.support import (
    assert_index_is_current,
    assert_same_rows,
    make_df,
    make_raw_row,
    run_sql,
    collect_sorted_tuples,
    values,
    write_inputs,
    write_rows,
)


@pytest.fixture
def expected(lake, tmp_path):
    """Seed the lake with the edge-case catalogue and return a function that runs SQL on the edge-case tables."""
    data_dir = write_inputs(tmp_path / "tables", **awkward.TABLES)
    load.register_bronze_table(lake, f"{data_dir}/bronze_movies.parquet")
    return lambda statement: run_sql(statement, data_dir).to_pylist()


@contextmanager
def crash_before_progress_is_recorded():
    """Simulate the worst-case crash: all of a micro-batch's writes are done, but a restart will replay it."""
    original_advance = HighWaterMark.advance

    def failing_advance(high_water_mark, value):
        if high_water_mark.path.endswith("/applied"):
            raise OSError("power cut")
        original_advance(high_water_mark, value)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="power cut"
    ):
        patch.setattr(HighWaterMark, "advance", failing_advance)
        yield


def run_with_crash_and_restart(
    lake,
    input_name: str,
    job_factory,
    first_batch: list[dict],
    second_batch: list[dict],
):
    """Crash a job on the first batch, restart it with the second batch added, and return the restarted job."""
    feed_dir = f"{lake.root}-feed"
    make_df(lake.spark, input_name, first_batch).write.parquet(feed_dir)
    with crash_before_progress_is_recorded():
        job_factory().run(stream_input(lake.spark, feed_dir, input_name))
    make_df(lake.spark, input_name, second_batch).write.mode("append").parquet(feed_dir)
    job = job_factory()
    job.run(stream_input(lake.spark, feed_dir, input_name))
    return job


def test_deduplication_keeps_lowest_row_even_if_it_arrives_last(lake, expected):
    job = run_with_crash_and_restart(
        lake,
        "raw_movies",
        lambda: NewFilmStream(lake, lake.bronze.read()),
        awkward.RAW[2:],
        awkward.RAW[:2],
    )
    assert_same_rows(job.films.read(), expected(streams_sql.STREAM_NEW_IDENTITIES))


def test_feed_monitor_counts_each_row_once_across_restarts(lake, expected):
    job = run_with_crash_and_restart(
        lake,
        "raw_movies",
        lambda: FeedMonitor(lake, lake.bronze.read()),
        awkward.RAW[2:],
        awkward.RAW,
    )
    assert_same_rows(job.hours.read(), expected(streams_sql.STREAM_FEED_MONITOR))


def test_gold_totals_do_not_double_count_batches(lake, expected):
    refresh.incremental_refresh(lake, [GOLD])
    early_rows = [row for row in awkward.RAW if row["batch_id"] < 5]
    run_with_crash_and_restart(
        lake, "raw_movies", lambda: BatchStream(lake, [GOLD]), early_rows, awkward.RAW
    )
    totals_df = gold.stack_tables(
        gold.gold_tables(lake.gold_totals.read()), "value_count"
    )
    assert_same_rows(totals_df, expected(streams_sql.STREAM_GOLD_TOTALS))


@pytest.mark.parametrize("first", [0, 1])
def test_latest_update_wins_regardless_of_arrival_order(lake, expected, first):
    batches = awkward.UPDATES[first::2], awkward.UPDATES[1 - first :: 2]
    job = run_with_crash_and_restart(
        lake, "update_requests", lambda: UpdateStream(lake, [INDEX]), *batches
    )
    assert_same_rows(job.changed_rows(), expected(streams_sql.STREAM_APPLY_UPDATES))
    assert collect_sorted_tuples(job.rejected.read(), "ordinal", "fault") == [
        (11, "unknown_field"),
        (12, "malformed_id"),
        (13, "missing_id"),
        (16, "unknown_field"),
    ]
    assert_index_is_current(lake)


def test_micro_batch_reads_only_new_files_regardless_of_name_or_mtime(
    spark, lake, tmp_path
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for i in range(5):
        (landing_dir / f"{i}__early.csv").write_text(f"name,date\nEarly {i},\n")
    LandingStream(lake, str(landing_dir), refresh=()).run()
    for file_name, mtime in (
        ("5__[old] {50%}*.CSV", 1_000),
        ("6__new.csv", 2_000_000_000),
    ):
        (landing_dir / file_name).write_text(f"name,date\n{file_name},\n")
        os.utime(landing_dir / file_name, (mtime, mtime))
    with capture_scans(spark) as scans:
        LandingStream(lake, str(landing_dir), refresh=()).run()
    assert {scan.files for scan in scans if "parquet" not in scan.description} - {
        0
    } == {2}
    assert lake.bronze.read().count() == 7


def test_running_stream_processes_rows_as_they_arrive(spark, lake, tmp_path):
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    job = NewFilmStream(lake, lake.bronze.read())
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            job.run, stream_input(spark, str(feed_dir), "raw_movies"), every_seconds=1
        )
        try:
            for i in (1, 2):
                write_rows(
                    feed_dir / ".draft", "raw_movies", [make_raw_row(i, 1, f"Film {i}")]
                )
                (feed_dir / ".draft").rename(feed_dir / f"{i}.parquet")
                deadline = time.monotonic() + 120
                while (
                    job.films.version() < i
                    and not future.done()
                    and time.monotonic() < deadline
                ):
                    time.sleep(0.2)
                assert job.films.read().count() == i
        finally:
            for query in spark.streams.active:
                query.stop()
        future.result()
