"""Tests for tables, high-water marks, scratch space and file readers."""

from __future__ import annotations

import json
import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from filmlake.runtime import (
    run_in_parallel,
    materialize,
    scratch_path,
    session_settings,
    temporary_results,
)
from filmlake.sources.filesystem import HighWaterMark
from filmlake.sources.table import ConcurrentWriteError, Table
from tests.support import make_df, collect_sorted_tuples, values, write_rows

AMOUNTS_SCHEMA = "id int, amount double"


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table.alone(
        spark, str(tmp_path / "table"), AMOUNTS_SCHEMA, key="id", extensible=True
    )


def make_amounts_df(spark, amounts_by_id: dict):
    return make_df(
        spark,
        AMOUNTS_SCHEMA,
        [{"id": key, "amount": amount} for key, amount in amounts_by_id.items()],
    )


def adopt(table: Table, source_path: Path) -> None:
    with table.tables.next_edition() as transaction:
        transaction.adopt(table.name, str(source_path))


def content(df) -> list[tuple]:
    return collect_sorted_tuples(df, "id", "amount")


def test_missing_table_reads_as_empty_with_declared_schema(table):
    assert not table.exists()
    assert (
        table.read().dtypes == [("id", "int"), ("amount", "double")]
        and table.read().isEmpty()
    )


def test_appends_and_merges_apply_in_order_with_snapshot_isolation(spark, table):
    table.replace(make_amounts_df(spark, {1: 1, 2: 2}))
    table.append(make_amounts_df(spark, {3: 3}))
    snapshot_df = table.read()
    table.merge(
        make_amounts_df(spark, {1: None, 3: None}), make_amounts_df(spark, {1: 10})
    )
    table.append(make_amounts_df(spark, {3: 30}))
    with table.tables.next_edition() as transaction:
        transaction.create(table.name)

    assert content(table.read()) == [(1, 10), (2, 2), (3, 30)]
    assert content(snapshot_df) == [(1, 1), (2, 2), (3, 3)]


def test_evolved_schema_persists_across_writes_and_reopen(spark, table):
    table.replace(make_amounts_df(spark, {1: 1}))
    table.append(make_amounts_df(spark, {2: 2}).withColumn("Studio", lit("North")))
    table.merge(make_amounts_df(spark, {}), make_amounts_df(spark, {3: 3}))
    reopened_df = Table.alone(
        spark, table.tables.path, AMOUNTS_SCHEMA, key="id", extensible=True
    ).read()
    assert reopened_df.columns == ["id", "amount", "Studio"]
    assert values(reopened_df, "Studio", by="id") == [None, "North", None]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(make_amounts_df(spark, {1: 1}))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(1).select(
                raise_error(lit("lost")).cast("double").alias("amount")
            )
        )
    write_rows(
        Path(table.tables.path, "000003", "rows", "half.parquet"),
        AMOUNTS_SCHEMA,
        [{"id": 9}],
    )
    assert table.version() == 1 and content(table.read()) == [(1, 1)]

    table.append(make_amounts_df(spark, {2: 2}))
    assert content(table.read()) == [(1, 1), (2, 2)]
    assert f"{table.tables.root}/000003/rows" in table.obsolete_paths()


def test_small_upsert_rewrites_one_file_regardless_of_file_count(spark, table):
    table.replace(make_amounts_df(spark, {0: 0}))
    table.append(spark.range(2, 150, numPartitions=148))
    files_before = set(table.read().inputFiles())
    table.upsert(make_amounts_df(spark, {0: 1}))
    files_after = set(table.read().inputFiles())
    assert (
        len(files_before - files_after)
        == len(files_after - files_before)
        == len(table.obsolete_paths())
        == 1
    )

    table.compact()
    assert (
        table.small_files() == 1
        and len(table.obsolete_paths()) == 3 == len(os.listdir(table.tables.path)) - 1
    )
    assert content(table.read()) == [(0, 1), *((key, None) for key in range(2, 150))]


@pytest.mark.parametrize("adopted", [False, True])
def test_compaction_skips_large_files_and_does_not_restore_deleted_rows(
    spark, table, tmp_path, adopted
):
    large_df = spark.range(20_000, numPartitions=1).selectExpr(
        "int(id) AS id", "sin(id) AS amount"
    )
    if adopted:
        large_df.write.parquet(str(tmp_path / "source"))
        adopt(table, tmp_path / "source")
    else:
        table.replace(large_df)
    table.append(
        make_amounts_df(spark, {-1: 1, -2: 2}).withColumn("Studio", lit("North"))
    )
    table.merge(
        make_amounts_df(spark, {-1: None, 5: None}), make_amounts_df(spark, {5: 50})
    )
    for deleted_id in (6, 7):
        table.merge(make_amounts_df(spark, {deleted_id: None}))
        for new_id in (-10 * deleted_id, -100 * deleted_id):
            table.append(
                make_amounts_df(spark, {new_id: 1}).withColumn("Studio", lit("South"))
            )
        expected = collect_sorted_tuples(table.read(), "id", "amount", "Studio")
        (large_file,) = (
            file
            for file, size in table.tables.latest().file_sizes(table.name).items()
            if size > 50_000
        )
        table.compact(target_bytes=100_000)
        assert large_file in table.tables.latest().file_sizes(table.name)
        reopened = Table.alone(
            spark, table.tables.path, AMOUNTS_SCHEMA, key="id", extensible=True
        )
        assert (
            collect_sorted_tuples(reopened.read(), "id", "amount", "Studio") == expected
            and reopened.small_files(100_000) == 1
        )
    assert len(expected) == 20_003 and len(table.read().inputFiles()) == 2


def test_external_data_is_not_copied_or_modified(spark, table, tmp_path):
    source_path = tmp_path / "source.parquet"
    write_rows(
        source_path,
        AMOUNTS_SCHEMA,
        [{"id": 1, "amount": float("nan")}, {"id": 2, "amount": 2}],
    )
    original_bytes = source_path.read_bytes()
    adopt(table, source_path)
    assert not list(Path(table.tables.path).rglob("*.parquet"))

    table.append(make_amounts_df(spark, {3: 3}))
    table.merge(make_amounts_df(spark, {2: None}))
    assert (
        content(table.read()) == [(1, None), (3, 3)]
        and source_path.read_bytes() == original_bytes
    )


def test_upsert_on_partitioned_external_data_copies_one_file_and_preserves_partition_values(
    spark, table, tmp_path
):
    for key in range(4):
        write_rows(
            tmp_path / "a source" / f"day={key // 2}" / f"{key}.parquet",
            AMOUNTS_SCHEMA,
            [{"id": key}],
        )
    adopt(table, tmp_path / "a source")
    table.upsert(table.read().filter("id = 0").withColumn("amount", lit(5.0)))
    assert [path.rpartition("/")[2] for path in table.locations()] == [
        "1.parquet",
        "day=1",
        "rows",
    ]
    assert collect_sorted_tuples(table.read(), "id", "amount", "day") == [
        (0, 5, 0),
        (1, None, 0),
        (2, None, 1),
        (3, None, 1),
    ]


def test_conflicting_concurrent_write_is_not_committed(spark, table):
    with pytest.raises(
        ConcurrentWriteError
    ), table.tables.next_edition() as transaction:
        transaction.append(table.name, make_amounts_df(spark, {1: 1}))
        table.append(make_amounts_df(spark, {2: 2}))
    assert content(table.read()) == [(2, 2)]


def test_high_water_mark_pin_and_advance(spark, tmp_path):
    high_water_mark = HighWaterMark(spark, str(tmp_path / "mark"))
    assert high_water_mark.get() is None
    assert (high_water_mark.pin(9), high_water_mark.pin(12)) == (9, 9)
    high_water_mark.advance(10)
    assert high_water_mark.get() == 10


def test_scratch_path_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    assert scratch_path(spark, "rows").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(cluster_session, "rows")


def test_temporary_results_removes_only_data_materialized_in_its_scope(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            retained_df = materialize(spark.range(3))
            with temporary_results(spark):
                run_in_parallel(
                    spark,
                    lambda: materialize(retained_df),
                    lambda: materialize(retained_df),
                )
                assert len(os.listdir(tmp_path)) == 3
    assert len(os.listdir(tmp_path)) == 1 and retained_df.count() == 3


def test_run_in_parallel_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, lambda: 1, lambda: 1 / 0)
