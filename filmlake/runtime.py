"""Runtime helpers for multi-step jobs: shared scratch space, materialized results and concurrent execution."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from filmlake.sources.filesystem import remove

SCRATCH_DIR_CONF = "spark.checkpoint.dir"
# Spark's default codec, Snappy, cannot compress hexadecimal ids and compresses free text poorly.
COMPRESSION = "zstd"
# Hashing a few distinct values into equally few partitions causes collisions and leaves most cores idle.
_MIN_WRITE_PARTITIONS = 256

_temporary_folders: ContextVar[list[str]] = ContextVar("temporary_folders")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the cluster's shared scratch directory.

    ``spark.checkpoint.dir`` or the SparkContext checkpoint directory must be set, except in local mode.
    """
    sc = spark.sparkContext
    root = spark.conf.get(SCRATCH_DIR_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SCRATCH_DIR_CONF} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="filmlake-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, row_group_bytes: int | None = None, compression: str | None = None
) -> DataFrame:
    """Write ``df`` to shared scratch space and read it back, so it is computed only once.

    This truncates the lineage, and the result survives executor loss. Parquet also enables column pruning
    and gives Spark an accurate size for broadcast decisions. A small ``row_group_bytes`` lets many tasks
    read the output of a single write task.
    """
    return IterationResults().store(df, row_group_bytes, compression)


class IterationResults:
    """Materialized results from any number of loop iterations, readable as a single DataFrame."""

    def __init__(self) -> None:
        self._folders: list[str] = []
        self._reader: DataFrameReader | None = None

    def store(
        self,
        df: DataFrame,
        row_group_bytes: int | None = None,
        compression: str | None = None,
    ) -> DataFrame:
        path = scratch_path(df.sparkSession, "rows")
        options = {"parquet.block.size": row_group_bytes} if row_group_bytes else {}
        df.write.options(**options).parquet(path, compression=compression)
        self._folders.append(path)
        _temporary_folders.get([]).append(path)
        self._reader = df.sparkSession.read.schema(df.schema)
        return self._reader.parquet(path)

    def replace(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` and delete this loop's previous results, invalidating their DataFrames."""
        materialized_df = self.store(df)
        *previous_paths, latest_path = self._folders
        self._folders = [latest_path]
        _remove_folders(df.sparkSession, previous_paths)
        return materialized_df

    def all_rows(self) -> DataFrame:
        return self._reader.parquet(*self._folders)


def _remove_folders(spark: SparkSession, paths: list[str]) -> None:
    for path in paths:
        remove(spark, path)


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the directories that `materialize` created inside this context.

    DataFrames returned by jobs inside the context can no longer be read after it exits.
    """
    created_paths: list[str] = []
    token = _temporary_folders.set(created_paths)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        _remove_folders(spark, created_paths)


@contextmanager
def session_settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config values, restoring the originals on exit."""
    original_conf = {key: spark.conf.get(key) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def clone_session(spark: SparkSession, changed: Mapping[str, str]) -> SparkSession:
    """Clone ``spark`` with config overrides that are isolated from concurrent steps."""
    session = spark.newSession()
    for key, value in (
        spark.conf.getAll | dict(changed)
    ).items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def partition_count(spark: SparkSession) -> int:
    """Return the session's target number of partitions for a large table."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def repartition_if_needed(df: DataFrame, key: str) -> DataFrame:
    """Repartition a file scan by its unique ``key`` if it has too few splits to keep the cores busy.

    Useful before expensive text processing. Large inputs already have enough splits and are not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, key)
        if 2 * df.rdd.getNumPartitions() <= num_cores
        else df
    )


def coalesce_scan(df: DataFrame) -> DataFrame:
    """Coalesce a file scan's partitions. Spark otherwise assigns at most 32 files per task, however small they are."""
    return df.coalesce(partition_count(df.sparkSession))


def repartition_for_write(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Rebalance ``df`` so that tasks do not each write a small file, or one per value of ``partition_cols``.

    Adaptive query execution coalesces small partitions and splits skewed ones.
    """
    if not partition_cols:
        return df.hint("rebalance")
    return df.hint(
        "rebalance",
        max(partition_count(df.sparkSession), _MIN_WRITE_PARTITIONS),
        *partition_cols,
    )


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results. Errors propagate only after all steps finish."""
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
