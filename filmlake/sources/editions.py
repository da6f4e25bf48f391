"""Versioned sets of Parquet tables with atomic multi-table commits.

Overwriting Parquet deletes the old files before the new ones exist, one table at a time. Instead, a job here writes
its tables to a new numbered *version* directory with ordinary ``DataFrame.write`` calls, then commits by writing a
manifest of the directories and files that make up each table::

    silver/000007/dim_date/part-...parquet
    silver/000007/fact_movie_performance/part-...parquet
    silver/000007/_CONTENTS

Readers use the highest version that has a manifest, so they never see the output of a failed job, and an existing
DataFrame keeps reading its snapshot. An append references the earlier directories along with its own. Updates and
deletes are copy-on-write: affected files are rewritten and the rest are referenced, so a read is always a plain scan.
A table set supports one writer at a time.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cache, partial
from itertools import accumulate, dropwhile
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from filmlake.functions.numbers import finite_or_null
from filmlake.operators.keyed import union_all
from filmlake.operators.sieve import bloom_semi_join, split_by_key
from filmlake.runtime import (
    COMPRESSION,
    repartition_for_write,
    run_in_parallel,
    clone_session,
)
from filmlake.sources import filesystem
from filmlake.sources.buckets import write_bucketed

TARGET_FILE_BYTES = 128 * 2**20
# The scan column holding each row's source file, and the version property holding the bucket count.
FILE, BUCKETS = "_file", "buckets"
# Up to this many partitions are copied with one job each, which avoids sorting the rows by partition.
_MAX_COPY_JOBS = 16
# With concurrent output writers enabled, Spark does not need to sort rows by partition before writing.
_CONCURRENT_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"

# Small metadata values committed with the tables, such as the last bronze version processed.
VersionProperties = dict[str, Any]


@dataclass(frozen=True)
class Partitioning:
    """Directory partitioning on an integer ``column`` derived from each row and the version's properties."""

    column: str
    value: Callable[[VersionProperties], Column]


@dataclass(frozen=True)
class Layout:
    """Storage layout of a table. ``columns`` is its DDL schema; an ``extensible`` table also keeps extra columns.

    ``key`` is the merge key. Rows are written in long runs sorted by ``sorted_by``, so a selective filter on that
    column skips most Parquet pages.
    """

    columns: str
    key: str | None = None
    extensible: bool = False
    sorted_by: str | None = None
    partitioning: Partitioning | None = None
    bucketed_by: str | None = None
    parquet_options: Mapping[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class TableManifest:
    """Manifest entry for one table. ``version`` is the version in which its rows last changed.

    ``parts`` lists directories and files relative to the table set's root. ``adopted_parts`` lists those of the
    external dataset at ``adopted``.
    """

    version: int = 0
    parts: Sequence[str] = ()
    adopted: str | None = None
    adopted_parts: Sequence[str] = ()
    schema: dict | None = None


def parse_part_version(part: str) -> int:
    return int(part.partition("/")[0])


def path_prefixes(path: str) -> list[str]:
    """Return every ancestor directory of a path, followed by the path itself."""
    return list(accumulate(path.split("/"), lambda prefix, name: f"{prefix}/{name}"))


class TableSetVersion:
    """Snapshot of a table set at one version. Version 0 has no tables, and a missing table reads as empty."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        layouts: Mapping[str, Layout],
        number: int = 0,
        manifests: Mapping[str, TableManifest] | None = None,
        marks: VersionProperties | None = None,
    ):
        self.spark = spark
        self.root = root
        self.layouts = layouts
        self.number = number
        self.contents = dict(manifests or {})
        self.marks = dict(marks or {})

    def version(self, name: str) -> int:
        return self._of(name).version

    def read(self, name: str) -> DataFrame:
        partitioning = self.layouts[name].partitioning
        df = self._scan(name, self._of(name))
        return df.drop(partitioning.column) if partitioning else df

    def read_in_splits(
        self, name: str, split_bytes: int, open_files: int = 0
    ) -> DataFrame:
        """Like `read`, with input splits of about ``split_bytes`` per task, aligned to row groups.

        Derived DataFrames can be written to fewer than ``open_files`` partitions without being sorted by partition.
        """
        sizes = {"maxPartitionBytes": split_bytes, "openCostInBytes": split_bytes // 32}
        settings = {f"spark.sql.files.{key}": str(size) for key, size in sizes.items()}
        session = clone_session(
            self.spark, settings | {_CONCURRENT_WRITERS_CONF: str(open_files)}
        )
        return TableSetVersion(
            session, self.root, self.layouts, self.number, self.contents, self.marks
        ).read(name)

    def scan(self, name: str, written_after: int | None = None) -> DataFrame:
        """Read the table with its partition column, optionally only from files newer than version ``written_after``."""
        manifest = self._of(name)
        if written_after is not None:
            newer_parts = [
                part
                for part in manifest.parts
                if parse_part_version(part) > written_after
            ]
            manifest = replace(manifest, parts=newer_parts, adopted_parts=())
        return self._scan(name, manifest)

    def scan_files(self, name: str, files: Collection[str]) -> DataFrame:
        """Like `scan`, restricted to the given data files."""
        managed, external = self._divided(files)
        return self._scan(
            name,
            replace(
                self._of(name), parts=sorted(managed), adopted_parts=sorted(external)
            ),
        )

    def files_with(
        self, name: str, keys_df: DataFrame, pruning_filter: Column | None = None
    ) -> list[str]:
        """Return the files containing a row that matches ``keys_df`` on all its columns. Only those columns are read.

        ``pruning_filter`` lets the scan skip most files and must be true for every matching row.
        """
        scan_df = self._scan(name, self._of(name), with_file=True)
        matched_df = bloom_semi_join(
            scan_df if pruning_filter is None else scan_df.filter(pruning_filter),
            keys_df,
            *keys_df.columns,
        )
        return [
            filesystem.from_uri(uri)
            for (uri,) in matched_df.select(FILE).distinct().collect()
        ]

    def file_sizes(self, name: str) -> dict[str, int]:
        if not (locations := self.locations(name)):
            return {}
        files_df = self.spark.read.load(
            locations, "binaryFile", recursiveFileLookup=True
        )
        return {
            filesystem.from_uri(uri): size
            for uri, size in files_df.select("_metadata.file_path", "length").collect()
        }

    def locations(self, name: str) -> list[str]:
        """Return the table's data paths, which any Parquet reader can load."""
        manifest = self._of(name)
        return [
            *manifest.adopted_parts,
            *(f"{self.root}/{part}" for part in manifest.parts),
        ]

    def schema(self, name: str) -> StructType:
        schema_json = self._of(name).schema
        return (
            StructType.fromJson(schema_json)
            if schema_json
            else _parse_schema(self.layouts[name].columns)
        )

    def _of(self, name: str) -> TableManifest:
        return self.contents.get(name, TableManifest())

    def _divided(self, files: Iterable[str]) -> tuple[set[str], set[str]]:
        """Split ``files`` into managed files (relative to the root) and external (adopted) files."""
        managed, external = set(), set()
        for file in files:
            relative_path = file.removeprefix(f"{self.root}/")
            if relative_path != file and relative_path.partition("/")[0].isdecimal():
                managed.add(relative_path)
            else:
                external.add(file)
        return managed, external

    def _scan(
        self, name: str, manifest: TableManifest, with_file: bool = False
    ) -> DataFrame:
        schema, partitioning = self.schema(name), self.layouts[name].partitioning

        def add_file_column(scan_df: DataFrame) -> DataFrame:
            return (
                scan_df.withColumn(FILE, col("_metadata.file_path"))
                if with_file
                else scan_df
            )

        scans = []
        if manifest.adopted_parts:
            source_path = manifest.adopted
            is_partial = list(manifest.adopted_parts) != [manifest.adopted]
            options = (
                {"basePath": source_path}
                if is_partial and filesystem.exists(self.spark, source_path)
                else {}
            )
            df = add_file_column(
                self.spark.read.load(
                    list(manifest.adopted_parts), "parquet", schema, **options
                )
            )
            # External writers may have stored missing numeric values as NaN or infinity.
            declared_schema = _parse_schema(self.layouts[name].columns)
            double_cols = [
                f.name
                for f in declared_schema
                if f.dataType == DoubleType() and f.name in schema.names
            ]
            scans.append(
                self._partitioned(
                    name,
                    df.withColumns({c: finite_or_null(col(c)) for c in double_cols}),
                )
            )
        if manifest.parts or not scans:
            options = (
                {"basePath": self.root, "ignoreInvalidPartitionPaths": True}
                if partitioning
                else {}
            )
            if partitioning:
                schema = StructType(
                    [*schema, StructField(partitioning.column, LongType())]
                )
            paths = [f"{self.root}/{part}" for part in manifest.parts]
            df = add_file_column(
                self.spark.read.load(
                    paths, "parquet", schema, **(options if paths else {})
                )
            )
            scans.append(df if paths else df.filter(lit(False)))
        return union_all(scans)

    def _partitioned(self, name: str, rows: DataFrame) -> DataFrame:
        if partitioning := self.layouts[name].partitioning:
            return rows.withColumn(
                partitioning.column, partitioning.value(self.marks).cast("bigint")
            )
        return rows


class Transaction(TableSetVersion):
    """An uncommitted version. Reads reflect the transaction's own writes.

    Each table can be written once per transaction, and different tables can be written concurrently.
    """

    def create(self, name: str) -> None:
        """Create an empty table with its declared schema if it does not exist."""
        if name not in self.contents:
            # Spark writes no files, and therefore no schema, for an empty partitioned table.
            partitioning = self.layouts[name].partitioning
            partition_suffix = f"/{partitioning.column}=0" if partitioning else ""
            self.read(name).write.parquet(
                f"{self.root}/{self._folder(name)}{partition_suffix}"
            )
            self.contents[name] = TableManifest(self.number, [self._folder(name)])

    def drop(self, name: str) -> None:
        self.contents.pop(name, None)

    def replace(self, name: str, rows: DataFrame) -> None:
        self.drop(name)
        self.append(name, rows)

    def adopt(self, name: str, source_path: str) -> None:
        """Replace the table's contents with a reference to external Parquet data.

        The external files are never modified or deleted here, and must not be changed by anything else.
        """
        source_path = filesystem.qualify_path(self.spark, source_path)
        schema = (
            self.spark.read.parquet(source_path).schema.jsonValue()
            if self.layouts[name].extensible
            else None
        )
        self.contents[name] = TableManifest(
            self.number, adopted=source_path, adopted_parts=[source_path], schema=schema
        )

    def append(self, name: str, rows: DataFrame, arranged: bool = False) -> None:
        """Append rows, matching columns by name and filling missing columns with null.

        For a partitioned table, rows are first repartitioned by the partition column unless ``arranged`` is set.
        """
        layout = self.layouts[name]
        schema = self.schema(name)
        if layout.extensible:
            known_cols = {
                *schema.names,
                layout.partitioning and layout.partitioning.column,
            }
            schema = StructType(
                [
                    *schema,
                    *(f for f in rows.schema.toNullable() if f.name not in known_cols),
                ]
            )
        rows = self._partitioned(name, rows.to(schema))
        if layout.partitioning and not arranged:
            rows = repartition_for_write(rows, layout.partitioning.column)
        self._write(name, rows)
        manifest = self._of(name)
        schema_json = schema.jsonValue() if layout.extensible else None
        parts = [*manifest.parts, self._folder(name)]
        self.contents[name] = replace(
            manifest, version=self.number, parts=parts, schema=schema_json
        )

    def merge(
        self,
        name: str,
        deletes_df: DataFrame,
        inserts_df: DataFrame | None,
        files: Collection[str] | None = None,
    ) -> None:
        """Delete the rows that match ``deletes_df`` on all its columns, and insert ``inserts_df``.

        Only the ``files`` containing matching rows are rewritten; they are looked up if not provided.
        For large files, only the candidates for deletion are shuffled.
        """
        files = self.files_with(name, deletes_df) if files is None else files
        candidates_df, unaffected_df = split_by_key(
            self.scan_files(name, files), deletes_df, *deletes_df.columns
        )
        merged_df = candidates_df.join(deletes_df, deletes_df.columns, "left_anti")
        merged_df = (
            merged_df if inserts_df is None else union_all([merged_df, inserts_df])
        )
        self._release(name, files)
        self.append(
            name,
            (
                merged_df
                if self.layouts[name].partitioning
                else repartition_for_write(merged_df)
            ),
        )
        if unaffected_df is not None:
            self._copy(name, unaffected_df, files)

    def compact(
        self, name: str, files: Mapping[str, int], target_bytes: int = TARGET_FILE_BYTES
    ) -> None:
        """Rewrite ``files`` (a mapping of path to size) into files of about the target size, changing no rows."""
        layout = self.layouts[name]
        version = self.version(name)
        df = self.scan_files(name, files)
        range_cols = filter(
            None,
            (
                layout.partitioning and layout.partitioning.column,
                layout.key or df.columns[0],
            ),
        )
        self._release(name, files)
        self.append(
            name,
            df.repartitionByRange(
                math.ceil(sum(files.values()) / target_bytes), *range_cols
            ),
            arranged=True,
        )
        self.contents[name] = replace(self.contents[name], version=version)

    def _folder(self, name: str) -> str:
        return f"{self.number:06d}/{name}"

    def _write(self, name: str, rows: DataFrame, mode: str = "error") -> None:
        layout = self.layouts[name]
        table_dir = f"{self.root}/{self._folder(name)}"
        if layout.bucketed_by:
            write_bucketed(rows, table_dir, layout.bucketed_by, self.marks[BUCKETS])
            return
        partition_cols = [layout.partitioning.column] if layout.partitioning else []
        if layout.sorted_by:
            # Sorting is fast when the first key settles most comparisons; a low-cardinality partition key rarely does.
            leading_cols = (
                []
                if int(rows.sparkSession.conf.get(_CONCURRENT_WRITERS_CONF))
                else partition_cols
            )
            rows = rows.sortWithinPartitions(*leading_cols, layout.sorted_by)
        rows.write.options(**layout.parquet_options).parquet(
            table_dir, mode, partition_cols or None, COMPRESSION
        )

    def _copy(self, name: str, rows: DataFrame, files: Collection[str]) -> None:
        """Append ``rows`` read from ``files`` to the table's new directory without a shuffle."""
        layout = self.layouts[name]
        table_dir = f"{self.root}/{self._folder(name)}"

        def write(df: DataFrame, path: str) -> None:
            df.write.options(**layout.parquet_options).parquet(
                path, "append", compression=COMPRESSION
            )

        def write_partition(partition: str) -> None:
            column, value = partition.split("=")
            write(
                rows.filter(col(column) == int(value)).drop(column),
                f"{table_dir}/{partition}",
            )

        managed, external = self._divided(files)
        partitions = {file.split("/")[-2] for file in managed}
        if not layout.partitioning:
            write(rows, table_dir)
        elif external or len(partitions) > _MAX_COPY_JOBS:
            self._write(name, rows, "append")
        else:
            run_in_parallel(
                self.spark,
                *(partial(write_partition, partition) for partition in partitions),
            )

    def _release(self, name: str, files: Collection[str]) -> None:
        """Remove ``files`` from the table's manifest."""
        if files:
            manifest = self._of(name)
            managed, external = self._divided(filesystem.input_files(self.scan(name)))
            removed_managed, removed_external = self._divided(files)
            self.contents[name] = replace(
                manifest,
                parts=_retained_parts(manifest.parts, managed, removed_managed),
                adopted_parts=_retained_parts(
                    manifest.adopted_parts, external, removed_external
                ),
            )


def find_compaction_candidates(
    snapshot: TableSetVersion, name: str, target_bytes: int
) -> dict[str, int]:
    """Return the paths and sizes of files under half the target size that can be merged with another such file."""
    layout = snapshot.layouts[name]
    sizes = snapshot.file_sizes(name)
    small_files = {
        file: size for file, size in sizes.items() if size < target_bytes // 2
    }
    if layout.bucketed_by:
        # Spark can only read bucketed data from whole directories.
        return sizes if len(small_files) > snapshot.marks.get(BUCKETS, 0) else {}
    if not layout.partitioning or any(
        f"/{layout.partitioning.column}=" not in file for file in small_files
    ):
        return small_files if len(small_files) > 1 else {}
    files_per_partition = Counter(file.split("/")[-2] for file in small_files)
    return {
        file: size
        for file, size in small_files.items()
        if files_per_partition[file.split("/")[-2]] > 1
    }


def _retained_parts(
    parts: Sequence[str], files: set[str], removed_files: set[str]
) -> Sequence[str]:
    """Return the minimal set of paths within ``parts`` that covers all ``files`` except ``removed_files``."""
    if not removed_files:
        return parts
    manifest_parts = set(parts)
    affected_paths = {
        prefix for file in removed_files for prefix in path_prefixes(file)
    }

    def find_unaffected_prefix(file: str) -> str:
        prefixes = dropwhile(
            lambda prefix: prefix not in manifest_parts, path_prefixes(file)
        )
        return next(
            (prefix for prefix in prefixes if prefix not in affected_paths), file
        )

    return sorted(set(map(find_unaffected_prefix, files - removed_files)))


@cache
def _parse_schema(columns: str) -> StructType:
    return StructType.fromDDL(columns)
