"""Two narrow index tables that let small loads, lookups and updates avoid a full scan of bronze.

``known_ids`` holds the row count per id and is bucketed by id. Small loads benefit from bucket pruning, and large
loads join it without shuffling it. ``places`` maps the hash of an id or title to the ``seq`` of the matching rows.

Both tables are append-only. A deleted row is recorded in ``known_ids`` with a count of -1. Its stale entries remain in
``places`` until the next rebuild, which is harmless because every match is verified against bronze. If the tables lag
behind bronze, pending changes are merged on read, so results are always correct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, lit, pmod, xxhash64

from filmlake.operators.keyed import (
    collect_pushdown_values,
    pushdown_predicate,
    shared_keys,
    union_all,
    semi_join,
)
from filmlake.operators.sieve import prefilter_by_key
from filmlake.runtime import (
    repartition_for_write,
    run_in_parallel,
    materialize,
    partition_count,
)
from filmlake.sources.bronze import Bronze, Changes
from filmlake.sources.buckets import read_bucketed
from filmlake.sources.editions import (
    BUCKETS,
    Transaction,
    Layout,
    VersionProperties,
    Partitioning,
)
from filmlake.sources.table import TableSet

KNOWN_IDS, PLACES = "known_ids", "places"

_MAX_BUCKETS = 4_096


def _key_bucket(marks: VersionProperties) -> Column:
    return pmod("key_hash", lit(marks[BUCKETS]))


_LAYOUTS = {
    KNOWN_IDS: Layout("uuid string, row_count bigint", bucketed_by="uuid"),
    PLACES: Layout(
        "key_hash bigint, seq bigint",
        "seq",
        sorted_by="key_hash",
        partitioning=Partitioning("key_bucket", _key_bucket),
    ),
}


class KeyTables:
    """Key index tables for ``bronze``, stored under ``path``. Lookups fall back to a scan until they are built."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        bronze: Bronze,
        keep_editions: int | None = None,
    ):
        self.tables = TableSet(spark, path, _LAYOUTS, keep_editions)
        self._bronze = bronze

    def known_among(self, incoming_df: DataFrame) -> DataFrame:
        """Return the distinct ``uuid`` values of the materialized ``incoming_df`` that already exist in bronze."""
        bronze = self._bronze.snapshot()
        snapshot = self.tables.latest()
        if (changes := bronze.changes_since(snapshot)) is None:
            return shared_keys(
                prefilter_by_key(bronze.read(), incoming_df, "uuid"),
                incoming_df,
                "uuid",
            )
        num_buckets = snapshot.marks[BUCKETS]
        schema = _LAYOUTS[KNOWN_IDS].columns
        # With more ids than buckets, hardly any buckets would be pruned.
        pruning_filter = pushdown_predicate(
            "uuid", collect_pushdown_values(incoming_df, "uuid", most=num_buckets)
        )
        incoming_ids_df = (
            incoming_df.select("uuid").distinct().repartition(num_buckets, "uuid")
        )
        with read_bucketed(
            snapshot.spark, snapshot.locations(KNOWN_IDS), schema, "uuid", num_buckets
        ) as known_ids_df:
            counts_df = _sum_row_counts(
                known_ids_df.filter(pruning_filter).join(
                    incoming_ids_df, "uuid", "left_semi"
                )
            )
            if not bronze.is_reflected_by(snapshot):
                counts_df = _sum_row_counts(
                    counts_df.union(
                        semi_join(_compute_count_deltas(changes), incoming_df, "uuid")
                    )
                )
            return materialize(counts_df.filter("row_count > 0").select("uuid"))

    def rows_for(self, lookup_df: DataFrame, key_col: str) -> DataFrame:
        """Return a superset of the bronze rows whose id or title appears in ``key_col`` of ``lookup_df``.

        For up to a few thousand keys, only the matching blocks are read. More keys would touch most blocks, so the
        full table is returned instead.
        """
        bronze = self._bronze.snapshot()
        snapshot = self.tables.latest()
        changes = bronze.changes_since(snapshot)
        hashes = changes and collect_pushdown_values(
            lookup_df.dropna(subset=key_col).select(xxhash64(key_col).alias("hash")),
            "hash",
        )
        if hashes is None:
            return bronze.read()
        buckets = sorted({key_hash % snapshot.marks[BUCKETS] for key_hash in hashes})
        locations_df = union_all(
            [
                snapshot.scan(PLACES).filter(pushdown_predicate("key_bucket", buckets)),
                _build_key_locations(changes.added),
            ]
        )
        locations_df = materialize(
            repartition_for_write(
                locations_df.filter(pushdown_predicate("key_hash", hashes)).select(
                    "seq"
                )
            )
        )
        return bronze.rows_at(
            locations_df, collect_pushdown_values(locations_df, "seq")
        )


def rebuild(txn: Transaction, films_df: DataFrame) -> None:
    """Rebuild both tables from all bronze rows, deriving the bucket count from the session's partition count."""
    txn.marks[BUCKETS] = min(partition_count(txn.spark), _MAX_BUCKETS)
    txn.contents.clear()
    extend(txn, Changes(films_df))


def extend(txn: Transaction, changes: Changes) -> None:
    """Append the index entries for ``changes`` to both tables. Rows with an unchanged id and title add nothing."""
    locations_df = _build_key_locations(changes.added)
    if changes.removed is not None:
        locations_df = locations_df.subtract(_build_key_locations(changes.removed))
    run_in_parallel(
        txn.spark,
        lambda: txn.append(KNOWN_IDS, _compute_count_deltas(changes)),
        lambda: txn.append(PLACES, locations_df),
    )


def _build_key_locations(films_df: DataFrame) -> DataFrame:
    keys_df = films_df.select(
        explode(array("uuid", "name")).alias("key"), "seq"
    ).dropna()
    return keys_df.select(xxhash64("key").alias("key_hash"), "seq")


def _compute_count_deltas(changes: Changes) -> DataFrame:
    deltas_df = changes.added.selectExpr("uuid", "1L AS row_count")
    if changes.removed is not None:
        deltas_df = deltas_df.union(
            changes.removed.selectExpr("uuid", "-1L AS row_count")
        )
    return _sum_row_counts(deltas_df).filter("row_count != 0")


def _sum_row_counts(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy("uuid").agg(F.sum("row_count").alias("row_count"))
