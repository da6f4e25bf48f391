"""Versioned table sets: load the latest snapshot, commit new versions and vacuum obsolete files."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import cached_property
from itertools import islice
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from filmlake.sources import filesystem
from filmlake.sources.editions import (
    TARGET_FILE_BYTES,
    TableManifest,
    Transaction,
    TableSetVersion,
    Layout,
    path_prefixes,
    find_compaction_candidates,
)

_MANIFEST_FILE = "_CONTENTS"

# Version directories this process created and has finished writing, by table set root. Nothing else is ever deleted.
_owned_versions: dict[str, set[str]] = defaultdict(set)


class ConcurrentWriteError(RuntimeError):
    """Raised when another job has committed a version since this job read the tables."""


class TableSet:
    """A set of tables with the given ``layouts``, stored under ``path``; see `filmlake.sources.editions`.

    If ``keep_editions`` is set, `reclaim` runs after every commit to bound the storage used by long-running jobs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layouts: Mapping[str, Layout],
        keep_editions: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.layouts = layouts
        self._keep_editions = keep_editions

    def __getitem__(self, name: str) -> Table:
        if name not in self.layouts:
            raise KeyError(f"{self.path} has no table {name}")
        return Table(self, name)

    @cached_property
    def root(self) -> str:
        return filesystem.qualify_path(self.spark, self.path)

    def latest(self) -> TableSetVersion:
        """Return the latest snapshot. Read related tables from the same snapshot to keep them consistent."""
        return next(self._published(), None) or TableSetVersion(
            self.spark, self.root, self.layouts
        )

    @contextmanager
    def next_edition(self) -> Iterator[Transaction]:
        """Start a transaction from the latest version and commit it if the block exits without an error."""
        base_snapshot = self.latest()
        next_version = max(map(int, self._folders()), default=0) + 1
        version_dir = f"{next_version:06d}"
        txn = Transaction(
            self.spark,
            self.root,
            self.layouts,
            next_version,
            base_snapshot.contents,
            base_snapshot.marks,
        )
        filesystem.make_folder(self.spark, f"{self.root}/{version_dir}")
        try:
            yield txn
            if self.latest().number != base_snapshot.number:
                raise ConcurrentWriteError(
                    f"{self.path} was changed by another job; run this one again"
                )
            metadata = {
                "tables": {
                    name: vars(manifest) for name, manifest in txn.contents.items()
                },
                "marks": txn.marks,
            }
            filesystem.write_text_atomically(
                self.spark,
                f"{self.root}/{version_dir}/{_MANIFEST_FILE}",
                json.dumps(metadata),
            )
        finally:
            _owned_versions[self.root].add(version_dir)
        if self._keep_editions is not None:
            self.reclaim(self._keep_editions)

    def stored_bytes(self) -> dict[str, int]:
        """Return the storage size of each table, including superseded files and external data still in use."""
        sizes: dict[str, int] = defaultdict(int)
        for name, manifest in self.latest().contents.items():
            sizes[name] += filesystem.total_bytes(self.spark, manifest.adopted_parts)
        for version_dir in self._folders():
            for name in self._tables_in(version_dir):
                sizes[name] += filesystem.total_bytes(
                    self.spark, [f"{self.root}/{version_dir}/{name}"]
                )
        return dict(sizes)

    def obsolete_paths(self, keep_editions: int = 0) -> list[tuple[str, str]]:
        """Return (table, path) pairs for superseded data and orphans from failed writes, regardless of the writer.

        Excludes paths referenced by the latest version or by the ``keep_editions`` versions before it, which active
        readers may still need.
        """
        unused_parts = self._unused(
            self._folders(), list(islice(self._published(), keep_editions + 1))
        )
        return [(part.split("/")[1], f"{self.root}/{part}") for part in unused_parts]

    def reclaim(self, keep_editions: int = 0) -> None:
        """Delete the `obsolete_paths` written by this process. Safe to interrupt."""
        owned_dirs = _owned_versions[self.root]
        retained_snapshots = list(islice(self._published(), keep_editions + 1))
        for part in self._unused(sorted(owned_dirs), retained_snapshots):
            filesystem.remove(self.spark, f"{self.root}/{part}")
        for version_dir in sorted(
            owned_dirs - {f"{snapshot.number:06d}" for snapshot in retained_snapshots}
        ):
            if set(filesystem.list_names(self.spark, f"{self.root}/{version_dir}")) <= {
                _MANIFEST_FILE
            }:
                filesystem.remove(self.spark, f"{self.root}/{version_dir}")
                owned_dirs.remove(version_dir)

    def _folders(self) -> list[str]:
        return sorted(
            filter(str.isdecimal, filesystem.list_names(self.spark, self.root)), key=int
        )

    def _tables_in(self, version_dir: str) -> list[str]:
        return [
            name
            for name in filesystem.list_names(self.spark, f"{self.root}/{version_dir}")
            if name in self.layouts
        ]

    def _published(self) -> Iterator[TableSetVersion]:
        """Yield the committed versions (those with a manifest), newest first."""
        for version_dir in reversed(self._folders()):
            if filesystem.exists(
                self.spark, path := f"{self.root}/{version_dir}/{_MANIFEST_FILE}"
            ):
                metadata = json.loads(filesystem.read_text(self.spark, path))
                manifests = {
                    name: TableManifest(**entry)
                    for name, entry in metadata["tables"].items()
                }
                yield TableSetVersion(
                    self.spark,
                    self.root,
                    self.layouts,
                    int(version_dir),
                    manifests,
                    metadata["marks"],
                )

    def _unused(
        self, version_dirs: list[str], snapshots: list[TableSetVersion]
    ) -> list[str]:
        """Return the topmost table paths in ``version_dirs`` that contain no data referenced by ``snapshots``."""
        used_parts = {
            part
            for snapshot in snapshots
            for manifest in snapshot.contents.values()
            for part in manifest.parts
        }
        ancestor_dirs = {
            prefix for part in used_parts for prefix in path_prefixes(part)
        } - used_parts

        def find_unused(part: str) -> Iterator[str]:
            if part in ancestor_dirs:
                for name in filesystem.list_names(self.spark, f"{self.root}/{part}"):
                    if name != "_SUCCESS":
                        yield from find_unused(f"{part}/{name}")
            elif part not in used_parts:
                yield part

        return [
            part
            for version_dir in version_dirs
            for name in self._tables_in(version_dir)
            for part in find_unused(f"{version_dir}/{name}")
        ]


class Table:
    """A single table in a table set. Each write commits a new version."""

    def __init__(self, tables: TableSet, name: str):
        self.tables = tables
        self.name = name

    @staticmethod
    def alone(
        spark: SparkSession,
        path: str,
        schema: str,
        keep_editions: int | None = None,
        **layout_options: Any,
    ) -> Table:
        """Return a standalone table in its own table set. ``layout_options`` are passed to `Layout`."""
        return TableSet(
            spark, path, {"rows": Layout(schema, **layout_options)}, keep_editions
        )["rows"]

    def version(self) -> int:
        """Return the version in which the table's rows last changed, or 0 if it was never written."""
        return self.tables.latest().version(self.name)

    def exists(self) -> bool:
        return self.version() > 0

    def read(self) -> DataFrame:
        """Read the latest version of the table. A missing table reads as empty."""
        return self.tables.latest().read(self.name)

    def locations(self) -> list[str]:
        return self.tables.latest().locations(self.name)

    def replace(self, rows: DataFrame) -> None:
        with self.tables.next_edition() as txn:
            txn.replace(self.name, rows)

    def append(self, rows: DataFrame) -> None:
        """Append rows, matching columns by name and filling missing columns with null."""
        with self.tables.next_edition() as txn:
            txn.append(self.name, rows)

    def merge(self, deletes_df: DataFrame, inserts_df: DataFrame | None = None) -> None:
        """Delete all rows with a key in ``deletes_df`` and insert ``inserts_df``. Only affected files are rewritten."""
        with self.tables.next_edition() as txn:
            keys_df = deletes_df.select(self.tables.layouts[self.name].key)
            txn.merge(
                self.name,
                keys_df,
                inserts_df,
                files=None if self.name in txn.contents else (),
            )

    def upsert(self, rows: DataFrame) -> None:
        """Insert ``rows``, replacing any existing rows with the same key."""
        self.merge(rows, rows)

    def small_files(self, target_bytes: int = TARGET_FILE_BYTES) -> int:
        """Count the data files smaller than half the target size."""
        return sum(
            size < target_bytes // 2
            for size in self.tables.latest().file_sizes(self.name).values()
        )

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact `small_files` into files of about the target size in each partition that has more than one."""
        if files := find_compaction_candidates(
            self.tables.latest(), self.name, target_bytes
        ):
            with self.tables.next_edition() as txn:
                txn.compact(self.name, files, target_bytes)

    def obsolete_paths(self) -> list[str]:
        return [
            path for name, path in self.tables.obsolete_paths() if name == self.name
        ]
