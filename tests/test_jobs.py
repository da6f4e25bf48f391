"""Tests for batch jobs: output tables, reports, idempotency and failure handling."""

from __future__ import annotations

import json
from contextlib import contextmanager
from pathlib import Path

import pytest

from filmlake import Lake, schemas
from filmlake.jobs import load, maintenance, refresh
from filmlake.jobs.refresh import GOLD, INDEX, SILVER
from filmlake.operators import gold
from filmlake.operators.cleaning import MissingColumnsError, renormalize
from filmlake.operators.extras import column_names
from filmlake.search.documents import build_documents
from filmlake.sources import requests
from filmlake.sources.editions import Transaction
from tests.support import (
    NBSP,
    NOW,
    assert_index_is_current,
    assert_layers_are_current,
    assert_same_rows,
    make_bronze_row,
    make_df,
    make_raw_row,
    collect_sorted_tuples,
    values,
)

SIX_FILMS = [
    make_raw_row(
        1,
        1,
        "Alpha",
        date_x="03/02/2023 ",
        genre="Drama, Action",
        crew="Ann, Hero, Bob, Villain",
    ),
    make_raw_row(
        2,
        1,
        " Beta ",
        date_x="1/5/2023",
        score=50,
        genre=f"Action,{NBSP}Comedy",
        crew="Ann, Lead, Cy",
        revenue=20,
    ),
    make_raw_row(
        3, 1, "Gamma", date_x="2022-12-15", crew=None, revenue=40, country=None
    ),
    make_raw_row(
        4,
        1,
        "Delta",
        date_x="12/15/2022",
        score="n/a",
        genre=None,
        crew="Dee Jr., Boss",
        revenue=7,
    ),
    make_raw_row(5, 1, "Alpha", score=90, crew="Bob, Coach", revenue=500, country="US"),
    make_raw_row(
        6,
        1,
        "Étoile",
        date_x="02/30/2021",
        genre="Horror",
        crew="Eve, Smith, Jr., Fay, Ghost",
        revenue=None,
    ),
]


@pytest.fixture
def stocked(spark, lake) -> Lake:
    lake.bronze.replace(
        make_df(
            spark,
            "bronze_movies",
            [
                make_bronze_row(1, "Alpha"),
                make_bronze_row(2, "Beta"),
                make_bronze_row(5, "Alpha"),
            ],
        )
    )
    return lake


def data_folders(lake: Lake) -> set[Path]:
    return {
        marker.parent
        for marker in Path(lake.root).rglob("_CONTENTS")
        if "reports" not in marker.parts
    }


@contextmanager
def failing_to_write(*tables: str):
    original_append = Transaction.append

    def append_or_fail(transaction, name, *args, **kwargs):
        if name in tables:
            raise OSError("storage is unreachable")
        original_append(transaction, name, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="unreachable"
    ):
        patch.setattr(Transaction, "append", append_or_fail)
        yield


def test_first_only_deduplicates_within_batch(spark, lake):
    result = load.load_batches(
        lake, make_df(spark, "raw_movies", SIX_FILMS), first_only=True, refresh=()
    )
    assert values(result.added, "row_id", by="seq") == [1, 2, 3, 4, 6]


@pytest.mark.parametrize("column", ["name", "date_x"])
def test_missing_required_column_fails_before_writing(spark, lake, tmp_path, column):
    with pytest.raises(MissingColumnsError):
        load.load_batches(
            lake, make_df(spark, "raw_movies", SIX_FILMS).drop(column, f"{column}s")
        )
    make_df(spark, "bronze_movies", [make_bronze_row(1, "Alpha")]).drop(
        column
    ).write.parquet(str(tmp_path / "stored"))
    with pytest.raises(MissingColumnsError):
        load.register_bronze_table(lake, str(tmp_path / "stored"))
    assert not Path(lake.root).exists()

    lake.bronze.adopt(str(tmp_path / "stored"))
    with pytest.raises(MissingColumnsError):
        refresh.full_refresh(lake)
    assert len(data_folders(lake)) == 1


def test_register_bronze_table_maps_column_aliases_to_standard_names(
    spark, lake, tmp_path
):
    source_df = make_df(
        spark, "bronze_movies", [make_bronze_row(7, "Alpha", revenue=float("nan"))]
    )
    source_df.withColumnsRenamed({"name": "names", "date_x": "date"}).drop(
        "crew"
    ).write.parquet(str(tmp_path / "stored"))
    load.register_bronze_table(lake, str(tmp_path / "stored"))
    assert_same_rows(
        lake.bronze.read(), [make_bronze_row(7, "Alpha", revenue=None, crew=None)]
    )


def test_conflicting_extra_keys_get_unique_column_names():
    columns = column_names(
        ["Studio", "studio", "NAME", "", "studio#2"], schemas.BRONZE_COLUMNS
    )
    assert list(columns.values()) == [
        "Studio",
        "studio#2",
        "NAME#2",
        "#2",
        "studio#2#2",
    ]


def test_compaction_keeps_all_layers_up_to_date(spark, stocked):
    refresh.incremental_refresh(stocked)
    load.load_batches(stocked, make_df(spark, "raw_movies", SIX_FILMS))
    for table in (
        stocked.bronze.movies,
        stocked.index.documents,
        stocked.silver["dim_movie"],
    ):
        assert maintenance.compact(table).small_files_after == 1
        assert len(table.obsolete_paths()) == 2
    partition_dirs = {
        file.split("/")[-2] for file in stocked.index.postings.read().inputFiles()
    }
    stats = maintenance.compact(stocked.index.postings)
    assert stats.small_files_before > stats.small_files_after == len(partition_dirs)
    assert refresh.incremental_refresh(stocked) == []
    assert_layers_are_current(stocked)


def test_merge_duplicates_keeps_first_row_and_updates_timestamp_only_if_changed(
    spark, lake
):
    rows = [
        make_bronze_row(1, "Alpha", score=None, crew=""),
        make_bronze_row(2, "ALPHA!", date_x="03/02/2023", score=0.0),
        make_bronze_row(3, "Alpha"),
        *(make_bronze_row(seq, "Beta") for seq in (4, 5)),
        *(make_bronze_row(seq, "Undated", date_x=None) for seq in (6, 7)),
    ]
    lake.bronze.replace(make_df(spark, "bronze_movies", rows))
    refresh.incremental_refresh(lake, [INDEX])
    maintenance.merge_duplicates(lake, refresh=[INDEX], now=NOW)
    assert_same_rows(
        lake.bronze.read(),
        [rows[0] | {"score": 0.0, "updated_at": NOW}, rows[3], *rows[5:]],
    )
    assert collect_sorted_tuples(
        lake.report("merged_rows").read(), "seq", "merged_into"
    ) == [(2, 1), (3, 1), (5, 4)]
    assert_index_is_current(lake)
    dirs_before = data_folders(lake)
    assert (
        maintenance.merge_duplicates(lake, refresh=[INDEX]).isEmpty()
        and data_folders(lake) == dirs_before
    )


def test_layers_support_separate_storage_paths(spark, tmp_path):
    layer_paths = {
        layer: str(tmp_path / f"{layer}-store")
        for layer in ("bronze", "silver", "gold")
    }
    refresh.initialize(Lake(spark, str(tmp_path / "root"), **layer_paths))
    assert [
        len(list(Path(path).glob("000001/*/"))) for path in layer_paths.values()
    ] == [1, 10, 2]
