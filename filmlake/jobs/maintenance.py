"""Table maintenance jobs, scheduled separately so that they add no overhead to loads and updates."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from filmlake.jobs.change import rewrite_rows
from filmlake.jobs.refresh import LAYERS, incremental_refresh
from filmlake.operators.duplicates import fill_from_duplicates, find_duplicate_films
from filmlake.runtime import repartition_for_write, materialize
from filmlake.sources import filesystem
from filmlake.sources.editions import TARGET_FILE_BYTES
from filmlake.sources.lake import Lake
from filmlake.sources.table import Table


@dataclass(frozen=True)
class CompactionResult:
    """Number of files in a table below half the target size, before and after compaction."""

    small_files_before: int
    small_files_after: int


@dataclass(frozen=True)
class ObsoletePath:
    """A file or folder that is not referenced by any current table."""

    layer: str
    table_name: str
    path: str
    bytes: int


@dataclass(frozen=True)
class StorageUsage:
    """Total size of a table's files before and after reclaiming storage, and the size of its live files."""

    layer: str
    table_name: str
    bytes_before: int
    bytes_after: int
    live_bytes: int


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> CompactionResult:
    """Compact the small files accumulated by repeated writes to one of `Lake.tables`.

    Rows are unchanged, large files are not rewritten, and up-to-date layers stay in sync. A failed run leaves the
    table unchanged.
    """
    small_files_before = table.small_files(target_bytes)
    table.compact(target_bytes)
    return CompactionResult(small_files_before, table.small_files(target_bytes))


def list_obsolete(lake: Lake, retained_versions: int = 0) -> list[ObsoletePath]:
    """List superseded files and orphan files from failed writes across all layers and runs, without deleting them.

    Excludes older files still referenced by a current table, registered external data and paths outside the lake's
    tables. To protect active readers, set ``retained_versions`` to also exclude files used by that many previous
    versions. A running job's uncommitted files look like orphans, so only act on the list while no job is writing.
    """
    return [
        ObsoletePath(layer, name, path, filesystem.total_bytes(lake.spark, [path]))
        for layer, tables in lake.layers().items()
        for name, path in tables.obsolete_paths(retained_versions)
    ]


def reclaim_storage(lake: Lake, retained_versions: int = 0) -> list[StorageUsage]:
    """Delete the files from `list_obsolete` that this process wrote, and return the storage usage of each table.

    The library never deletes files written by earlier runs. They remain listed for the storage system's retention job
    and show up in the difference between ``bytes_after`` and ``live_bytes``. The operation is idempotent, changes no
    rows, and leaves every table intact if it fails.
    """
    usage = []
    for layer, tables in lake.layers().items():
        bytes_before = tables.stored_bytes()
        tables.reclaim(retained_versions)
        bytes_after = tables.stored_bytes()
        snapshot = tables.latest()
        for name, size in bytes_before.items():
            live_bytes = filesystem.total_bytes(lake.spark, snapshot.locations(name))
            usage.append(
                StorageUsage(layer, name, size, bytes_after.get(name, 0), live_bytes)
            )
    return usage


def merge_duplicates(
    lake: Lake, *, refresh: Sequence[str] = LAYERS, now: datetime | None = None
) -> DataFrame:
    """Merge each film's duplicates into its first row so that they do not inflate gold aggregates. Idempotent.

    Returns the removed rows, with the seq of the surviving row in ``merged_into``. They are added to the
    ``merged_rows`` report as they are deleted from bronze. Surviving rows only get a new timestamp if a missing value
    is filled in.
    """
    duplicates_df = materialize(
        repartition_for_write(find_duplicate_films(lake.bronze.read()))
    )
    removed_df = duplicates_df.filter("seq != merged_into")
    if not removed_df.isEmpty():
        filled_df = materialize(fill_from_duplicates(duplicates_df))
        incomplete_df = duplicates_df.join(filled_df.select("seq"), "seq", "left_semi")
        rewrite_rows(
            lake,
            removed_df.unionByName(incomplete_df),
            filled_df,
            now,
            {"merged_rows": removed_df},
        )
    incremental_refresh(lake, refresh, now)
    return removed_df
