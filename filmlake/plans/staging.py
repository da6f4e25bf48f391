"""Helpers that set up the lake, landing directory or stream for a named query."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from filmlake.jobs.load import register_bronze_table
from filmlake.jobs.refresh import GOLD, INDEX, SILVER, incremental_refresh
from filmlake.operators.ordering import quantile_bounds, range_of
from filmlake.runtime import run_in_parallel, scratch_path, repartition_if_needed
from filmlake.sources.editions import Transaction
from filmlake.sources.inputs import input_path, read_bronze, read_input, stream_input
from filmlake.sources.lake import Lake
from filmlake.sources.table import TableSet
from filmlake.sources.uploads import Uploads, land_uploads, read_uploads

# Number of micro-batches used to replay an input table. The stream stops and restarts between batches.
NUM_MICRO_BATCHES = 2
# Excludes the key tables: their cost is amortized over many jobs, so a single-job lake skips them.
SERVING_LAYERS = (INDEX, SILVER, GOLD)


def read_repartitioned_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze catalogue, repartitioning it if needed for expensive per-row processing."""
    return repartition_if_needed(read_bronze(spark, data_dir), "seq")


class InjectedWriteError(OSError):
    """A simulated write failure, distinguishable from a real I/O error."""


class FailingTableSet(TableSet):
    """A table set that fails when the ``refused`` table is replaced, for testing the state after a partial write."""

    def __init__(self, tables: TableSet, refused: str):
        super().__init__(tables.spark, tables.path, tables.layouts)
        self._refused = refused

    @contextmanager
    def next_edition(self) -> Iterator[Transaction]:
        with super().next_edition() as txn:
            original_replace = txn.replace

            def replace_or_fail(name: str, df: DataFrame) -> None:
                if name == self._refused:
                    raise InjectedWriteError(f"Cannot write {name}")
                original_replace(name, df)

            txn.replace = replace_or_fail
            yield txn


def create_scratch_lake(spark: SparkSession, **options: Any) -> Lake:
    return Lake(spark, scratch_path(spark, "lake"), **options)


def create_seeded_lake(
    spark: SparkSession, data_dir: str, layers: Sequence[str] = (), **options: Any
) -> Lake:
    """Create a lake with the input catalogue as its bronze table and build the given layers from it."""
    lake = create_scratch_lake(spark, **options)
    register_bronze_table(lake, input_path(data_dir, "bronze_movies"))
    incremental_refresh(lake, layers)
    return lake


def stage_uploads(spark: SparkSession, data_dir: str) -> str:
    """Write all recorded uploads as files to a new landing directory and return its path."""
    landing_dir = scratch_path(spark, "landing")
    land_uploads(read_input(spark, data_dir, "upload_files"), landing_dir)
    return landing_dir


def prepare_lake_and_uploads(
    spark: SparkSession, data_dir: str, layers: Sequence[str] = ()
) -> tuple[Lake, Uploads]:
    """Create a seeded lake while staging and reading the uploads in parallel."""
    lake, uploads = run_in_parallel(
        spark,
        lambda: create_seeded_lake(spark, data_dir, layers),
        lambda: read_uploads(spark, stage_uploads(spark, data_dir)),
    )
    return lake, uploads


def split_into_micro_batches(df: DataFrame, arrival_col: Column) -> Iterator[DataFrame]:
    """Split ``df`` into micro-batches by ascending ``arrival_col``. Rows with equal values share a batch."""
    batch_index = range_of(
        arrival_col, quantile_bounds(df, arrival_col, NUM_MICRO_BATCHES)
    )
    return (df.filter(batch_index == i) for i in range(NUM_MICRO_BATCHES))


def replay_input(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    arrival_col: str,
    run_job: Callable[[DataFrame], None],
) -> None:
    """Replay an entire input table through a streaming job, restarting the job for each micro-batch."""
    source_dir = scratch_path(spark, table_name)
    for batch_df in split_into_micro_batches(
        read_input(spark, data_dir, table_name), col(arrival_col).cast("bigint")
    ):
        batch_df.write.mode("append").parquet(source_dir)
        run_job(stream_input(spark, source_dir, table_name))
