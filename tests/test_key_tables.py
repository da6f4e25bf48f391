"""Tests that small loads, lookups and changes scan only a fraction of a large lake and match full-scan results."""

from __future__ import annotations

import re
import shutil

import pytest
from pyspark.sql.functions import expr

from filmlake import Lake
from filmlake.functions.identity import derive_film_id
from filmlake.jobs import load, refresh
from filmlake.jobs.refresh import GOLD, KEYS
from filmlake.jobs.serving import look_up
from filmlake.operators.serving import find_records
from filmlake.runtime import materialize, session_settings
from filmlake.sources import requests
from tests.executions import capture_plans, capture_scans
from tests.support import (
    make_bronze_row,
    make_df,
    id_for_title,
    make_raw_row,
    collect_sorted_tuples,
    values,
)

FILMS, BLOCK_ROWS = 32_768, 1_024
# The leading rows share one title, and their count exceeds the limit for filter pushdown.
UNTITLED = 6 * BLOCK_ROWS


@pytest.fixture(scope="module")
def prepared(spark, tmp_path_factory) -> str:
    lake = Lake(
        spark, str(tmp_path_factory.mktemp("large") / "lake"), block_rows=BLOCK_ROWS
    )
    title = expr(f"if(seq < {UNTITLED}, 'Untitled', 'Film ' || seq)")
    seqs = expr(f"explode(sequence(0L, {FILMS - 1}))")
    films_df = make_df(spark, "bronze_movies", [make_bronze_row(0, "")]).withColumn(
        "seq", seqs
    )
    lake.bronze.replace(
        films_df.withColumns({"name": title, "orig_title": title}).withColumn(
            "uuid", derive_film_id()
        )
    )
    refresh.incremental_refresh(lake, [KEYS, GOLD])
    return lake.root


@pytest.fixture
def large(spark, prepared, tmp_path) -> Lake:
    return Lake(spark, str(shutil.copytree(prepared, tmp_path / "it's 100% large")))


def filter_bronze_scans(scans: list) -> list:
    return [scan for scan in scans if "seq_block" in scan.description]


def test_point_lookup_scans_one_bronze_file(spark, large):
    assert len(large.bronze.read().inputFiles()) == FILMS // BLOCK_ROWS
    for identifier in ("Film 20000", id_for_title("Film 20000").upper()):
        with capture_scans(spark) as scans:
            result_df = look_up(large, requests.lookup_request(spark, identifier))
            assert values(result_df.select("record.*"), "seq") == [20_000]
        assert {scan.files for scan in filter_bronze_scans(scans)} == {1} and max(
            scan.files for scan in scans
        ) == 1
        assert max(scan.rows for scan in filter_bronze_scans(scans)) <= BLOCK_ROWS


def test_skewed_title_lookup_scans_only_matching_partitions(spark, large):
    with capture_scans(spark) as scans:
        assert (
            len(look_up(large, requests.lookup_request(spark, "Untitled")).collect())
            == UNTITLED
        )
    assert {scan.files for scan in filter_bronze_scans(scans)} == {
        UNTITLED // BLOCK_ROWS
    }


def test_small_load_prunes_buckets_and_scans_no_existing_bronze_rows(spark, large):
    raw_df = make_df(
        spark,
        "raw_movies",
        [make_raw_row(1, 1, "Film 9000"), make_raw_row(2, 1, "New")],
    )
    with capture_scans(spark) as scans:
        assert values(
            load.load_batches(large, raw_df, refresh=[KEYS, GOLD]).added, "name"
        ) == ["New"]
    assert [
        scan
        for scan in scans
        if re.search("SelectedBucketsCount: [12] out of", scan.description)
    ]
    assert (
        max(scan.rows for scan in filter_bronze_scans(scans)) == 1
        and spark.catalog.listTables(pattern="filmlake*") == []
    )


def test_large_load_does_not_shuffle_existing_ids(spark, large):
    titles_df = spark.range(30_000, 40_000).selectExpr(
        "'Film ' || id AS name", "'Film ' || id AS orig_title"
    )
    incoming_df = materialize(titles_df.select(derive_film_id().alias("uuid")))
    no_broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "50",
    }
    with session_settings(spark, no_broadcast_conf), capture_plans(spark) as plans:
        existing_df = large.keys.known_among(incoming_df)
    (plan,) = (plan for plan in plans if "Bucketed: true" in plan)
    above_scan = plan.split("== Initial Plan ==")[1].split(
        "Scan parquet spark_catalog"
    )[0]
    assert (
        "Join LeftSemi" in above_scan
        and "Exchange" not in above_scan
        and existing_df.count() == FILMS - 30_000
    )


def test_sparse_and_negative_seqs_do_not_create_one_partition_per_row(spark, lake):
    seqs = [-(2**62), -1, *range(0, 2**62, 2**56)]
    lake.bronze.replace(
        make_df(
            spark, "bronze_movies", [make_bronze_row(seq, str(seq)) for seq in seqs]
        )
    )
    refresh.incremental_refresh(lake, [KEYS])
    assert len(lake.bronze.read().inputFiles()) == 1
    assert collect_sorted_tuples(
        look_up(lake, requests.lookup_request(spark, "-1")).select("record.*"), "seq"
    ) == [(-1,)]
