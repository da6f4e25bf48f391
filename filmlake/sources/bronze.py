"""The bronze table and change data capture for downstream layers.

Each layer records its last synced bronze version and a high-water mark of ``seq``. Seq values are never reused, so
rows above the mark were loaded after that sync. Updates and deletes store pre-images of the affected rows, limited to
the columns that layers index and aggregate, in the same transaction as the change. Pre-images are retained until every
layer has processed them, so if a job fails after its write, the pending work can be recovered from storage alone.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, shiftright

from filmlake import schemas
from filmlake.operators.keyed import first_per_key, pushdown_predicate
from filmlake.operators.sieve import prefilter_by_key
from filmlake.runtime import repartition_for_write, run_in_parallel
from filmlake.sources.editions import (
    Transaction,
    TableSetVersion,
    Layout,
    VersionProperties,
    Partitioning,
)
from filmlake.sources.table import TableSet

MOVIES = "bronze_movies"
SUPERSEDED = "superseded_rows"
BLOCK = "seq_block"
# Report tables for row changes, committed in the same transaction as the changes.
CHANGE_REPORTS = (
    "update_outcomes",
    "rejected_updates",
    "delete_outcomes",
    "rejected_deletes",
    "merged_rows",
)
# Approximate rows per partition. Each holds a contiguous seq range, so a lookup or small change opens only that one.
BLOCK_ROWS = 2**22

_MAX_TRACKED_BATCHES = 1_000


@dataclass(frozen=True)
class Changes:
    """Pending changes for a layer whose high-water mark is ``last_seq``.

    ``added`` holds the current rows inserted or updated since the last sync. ``superseded`` holds all pre-images since
    then, each with the ``version`` that updated or deleted the row; it is None if there were only appends.
    """

    added: DataFrame
    superseded: DataFrame | None = None
    last_seq: int = 0

    @property
    def removed(self) -> DataFrame | None:
        """The pre-images of updated or deleted rows as of the layer's last sync."""
        if self.superseded is None:
            return None
        return first_per_key(
            self.superseded.filter(col("seq") <= self.last_seq), "seq", "version"
        )


class Snapshot:
    """The bronze table as of a specific version."""

    def __init__(self, table_set_version: TableSetVersion):
        self._edition = table_set_version
        self.version = table_set_version.version(MOVIES)
        self.last_seq: int = table_set_version.marks.get("last_seq", 0)

    @property
    def progress(self) -> VersionProperties:
        """The version properties that a layer records once it is synced to this snapshot."""
        return {"bronze_version": self.version, "last_seq": self.last_seq}

    def is_reflected_by(self, layer: TableSetVersion) -> bool:
        return get_synced_version(layer) == self.version

    def has_applied(self, batch: str) -> bool:
        """Return whether ``batch`` is among the last 1,000 batch names recorded by `Bronze.rewrite`."""
        return batch in self._edition.marks.get("batches", ())

    def read(self) -> DataFrame:
        return self._edition.read(MOVIES)

    def rows_at(self, keys: DataFrame, seq_values: list[int] | None) -> DataFrame:
        """Return the rows whose ``seq`` is in the materialized ``keys``. For small key sets, also pass ``seq_values``.

        The join skips blocks through dynamic partition pruning, and the list lets the reader skip pages within a block.
        """
        blocks = keys.select(
            "seq", _seq_block(self._edition.marks).alias(BLOCK)
        ).filter(col("seq") <= self.last_seq)
        rows = self._edition.scan(MOVIES)
        rows = (
            prefilter_by_key(rows, keys, "seq")
            if seq_values is None
            else rows.filter(pushdown_predicate("seq", seq_values))
        )
        return rows.join(blocks, ["seq", BLOCK], "left_semi").drop(BLOCK)

    def changes_since(self, layer: TableSetVersion) -> Changes | None:
        """Return the changes since ``layer`` last synced, or None if it needs a rebuild (e.g. bronze was replaced)."""
        version = get_synced_version(layer)
        marks = self._edition.marks
        if (
            version is None
            or not marks.get("traced_since", 0) <= version <= self.version
        ):
            return None
        last_seq = layer.marks["last_seq"]
        recent = self._edition.scan(MOVIES, written_after=version).drop(BLOCK)
        is_new = col("seq") > last_seq
        if self._edition.version(SUPERSEDED) <= version:
            return Changes(recent.filter(is_new))
        superseded = self._edition.scan(SUPERSEDED, written_after=version).filter(
            col("version") > version
        )
        updated = prefilter_by_key(recent.filter(~is_new), superseded, "seq").join(
            superseded.select("seq"), "seq", "left_semi"
        )
        return Changes(recent.filter(is_new).unionByName(updated), superseded, last_seq)


def get_synced_version(layer: TableSetVersion) -> int | None:
    """Return the bronze version that ``layer`` is synced to, or None if it was never built from bronze."""
    return layer.marks.get("bronze_version")


class Bronze:
    """The bronze film table at ``path``, partitioned into blocks of about ``block_rows`` consecutive rows."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        block_rows: int = BLOCK_ROWS,
        keep_editions: int | None = None,
    ):
        by_block = Partitioning(BLOCK, _seq_block)
        movies_layout = Layout(
            schemas.BRONZE,
            "seq",
            extensible=True,
            sorted_by="seq",
            partitioning=by_block,
        )
        report_layouts = dict.fromkeys(
            CHANGE_REPORTS, Layout(schemas.REPORT, extensible=True)
        )
        layouts = {
            MOVIES: movies_layout,
            SUPERSEDED: Layout(schemas.SUPERSEDED),
            **report_layouts,
        }
        self.tables = TableSet(spark, path, layouts, keep_editions)
        self.movies = self.tables[MOVIES]
        self._block_rows = block_rows

    def snapshot(self) -> Snapshot:
        return Snapshot(self.tables.latest())

    def read(self) -> DataFrame:
        """Return the current rows, with any extra columns in the ``extras`` map. A missing table reads as empty."""
        return self.movies.read()

    def version(self) -> int:
        return self.movies.version()

    def adopt(self, source_path: str) -> None:
        """Register existing Parquet data as the table without copying it. Every layer will be rebuilt."""
        with self.tables.next_edition() as txn:
            txn.adopt(MOVIES, source_path)
            self._start_anew(
                txn,
                self.tables.spark.read.schema(txn.schema(MOVIES)).parquet(source_path),
            )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which are evaluated twice. Every layer will be rebuilt."""
        with self.tables.next_edition() as txn:
            self._start_anew(txn, rows)
            txn.replace(MOVIES, rows)

    def append(self, rows: DataFrame, last_seq: int) -> None:
        """Append rows already sorted by ``seq``, which must start above the high-water mark and end at ``last_seq``."""
        with self.tables.next_edition() as txn:
            txn.marks.setdefault("block_bits", self._block_bits(1))
            txn.marks["last_seq"] = last_seq
            txn.append(MOVIES, rows, arranged=True)

    def rewrite(
        self,
        old_rows: DataFrame,
        new_rows: DataFrame | None,
        *,
        needed_since: int | None = None,
        reports: Mapping[str, DataFrame] | None = None,
        batch: str | None = None,
    ) -> int:
        """Replace the stored ``old_rows`` with ``new_rows`` and return the number of old rows.

        Only the affected files are rewritten. The same transaction appends the ``reports`` and records the ``batch``
        name. ``needed_since`` is the oldest version that any layer is synced to; once it reaches the current version,
        the pre-images from earlier changes are dropped.
        """
        with self.tables.next_edition() as txn:
            txn.marks.setdefault("block_bits", self._block_bits(1))
            if batch:
                txn.marks["batches"] = [*txn.marks.get("batches", ()), batch][
                    -_MAX_TRACKED_BATCHES:
                ]
            append_tasks = (
                partial(txn.append, name, rows)
                for name, rows in (reports or {}).items()
            )
            return run_in_parallel(
                txn.spark,
                lambda: _rewrite_rows(txn, old_rows, new_rows, needed_since),
                *append_tasks,
            )[0]

    def _start_anew(self, txn: Transaction, rows: DataFrame) -> None:
        count, min_seq, max_seq = rows.agg(
            F.count("seq"), F.min("seq"), F.max("seq")
        ).first()
        seq_spacing = (max_seq - min_seq) // count + 1 if count else 1
        txn.drop(SUPERSEDED)
        txn.marks = {
            "first_seq": min_seq or 0,
            "last_seq": max_seq or 0,
            "traced_since": txn.number,
        }
        txn.marks["block_bits"] = self._block_bits(seq_spacing)

    def _block_bits(self, seq_spacing: int) -> int:
        """Return the block width in bits, scaled by ``seq_spacing`` to avoid one partition per row for sparse seqs."""
        return min((self._block_rows * seq_spacing - 1).bit_length(), 63)


def _seq_block(marks: VersionProperties) -> Column:
    """Compute the block index relative to the first seq. Operands are halved before subtracting to avoid overflow."""
    half_offset = shiftright("seq", 1) - marks.get("first_seq", 0) // 2
    return shiftright(half_offset, max(marks.get("block_bits", 63) - 1, 0))


def _rewrite_rows(
    txn: Transaction,
    old_rows: DataFrame,
    new_rows: DataFrame | None,
    needed_since: int | None,
) -> int:
    count, blocks = old_rows.agg(
        F.count("*"), collect_set(_seq_block(txn.marks))
    ).first()
    if not count:
        return 0
    if needed_since in (None, txn.version(MOVIES)):
        txn.drop(SUPERSEDED)
        txn.marks["traced_since"] = txn.version(MOVIES)
    keys = old_rows.select("seq")
    superseded = old_rows.select(
        *schemas.TRACKED_COLUMNS, lit(txn.number).alias("version")
    )
    run_in_parallel(
        txn.spark,
        lambda: txn.merge(
            MOVIES,
            keys,
            new_rows,
            txn.files_with(MOVIES, keys, pushdown_predicate(BLOCK, blocks)),
        ),
        lambda: txn.append(SUPERSEDED, repartition_for_write(superseded)),
    )
    return count
