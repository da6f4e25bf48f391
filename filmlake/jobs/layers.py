"""Write each derived layer, either incrementally or as a full rebuild from bronze.

Each function atomically commits one version of its layer, with metadata recording the bronze version it is synced to.
If a write fails, readers still see the complete previous version, and the next run resumes from there.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from filmlake import schemas
from filmlake.functions.identity import derive_film_id
from filmlake.jobs.reporting import run_timestamp
from filmlake.operators import gold, star
from filmlake.operators.cleaning import renormalize, standardize_columns
from filmlake.operators.sieve import bloom_semi_join
from filmlake.runtime import repartition_for_write, run_in_parallel, materialize
from filmlake.search.documents import build_documents, build_catalogue_documents
from filmlake.search.index import DOCUMENTS, IndexTransaction
from filmlake.sources import keys
from filmlake.sources.bronze import Changes, Snapshot, get_synced_version
from filmlake.sources.editions import Transaction
from filmlake.sources.lake import GOLD_TOTALS, Lake

# Metadata flag for an index that keys renormalized rows by their recomputed ids instead of their stored ids.
_BY_IDENTITY = "by_identity"


def _films(bronze: Snapshot) -> DataFrame:
    return standardize_columns(bronze.read())


def advance_index(lake: Lake, bronze: Snapshot) -> None:
    """Reindex the current and previous ids of changed rows. Other documents, including imported ones, are unchanged.

    A full reindex only happens after bronze is overwritten, and preserves the fields, id strategy and soft deletes.
    """
    index_snapshot = lake.index.tables.latest()
    if DOCUMENTS in index_snapshot.contents and not lake.index.has_chosen_weights(
        index_snapshot
    ):
        lake.index.adopt_chosen_weights()
    if bronze.is_reflected_by(index_snapshot):
        return
    has_only_imports = (
        DOCUMENTS in index_snapshot.contents
        and get_synced_version(index_snapshot) is None
    )
    changes = (
        Changes(_films(bronze))
        if has_only_imports
        else bronze.changes_since(index_snapshot)
    )
    recompute_ids = index_snapshot.marks.get(_BY_IDENTITY, False)
    with lake.index.changing() as txn:
        if changes is None:
            films_df = _films(bronze)
            txn.replace(
                build_documents(renormalize(films_df))
                if recompute_ids
                else build_catalogue_documents(films_df)
            )
        else:
            _apply_to_index(lake, txn, changes, recompute_ids)
        txn.draft.marks |= bronze.progress


def _apply_to_index(
    lake: Lake, txn: IndexTransaction, changes: Changes, recompute_ids: bool
) -> None:
    if changes.superseded is None:
        # Appended rows are the latest for their ids, so their documents can be built without reading existing rows.
        documents_df = materialize(
            build_documents(
                renormalize(changes.added) if recompute_ids else changes.added
            )
        )
        txn.merge_derived(documents_df, documents_df)
        return
    document_id = (derive_film_id() if recompute_ids else col("uuid")).alias("id")
    previous_ids_df = changes.superseded.select("seq", document_id)
    affected_ids_df = materialize(
        changes.added.select(document_id).union(previous_ids_df.select("id")).distinct()
    )
    films_df = (
        renormalize(lake.bronze.read())
        if recompute_ids
        else lake.keys.rows_for(affected_ids_df, "id")
    )
    documents_df = materialize(
        build_documents(
            bloom_semi_join(films_df, affected_ids_df.toDF("uuid"), "uuid"), "seq"
        )
    )
    txn.merge_derived(affected_ids_df, documents_df, previous_ids_df)


def refill_index(lake: Lake, bronze: Snapshot, keep_flags: bool = False) -> None:
    """Rebuild the index from renormalized films, keyed by recomputed id. Later refreshes use the same id strategy."""
    with lake.index.changing() as txn:
        if not keep_flags:
            txn.forget_flags()
        txn.replace(build_documents(renormalize(_films(bronze))))
        txn.draft.marks |= bronze.progress | {_BY_IDENTITY: True}


def advance_silver(lake: Lake, bronze: Snapshot, rebuild: bool = False) -> None:
    """Append new films with the keys a rebuild would assign. Other changes can shift keys, so they force a rebuild."""
    with lake.silver.next_edition() as txn:
        changes = None if rebuild else bronze.changes_since(txn)
        if changes and changes.superseded is None:
            existing_tables = {name: txn.read(name) for name in schemas.SILVER}
            _write_star_schema(
                txn,
                star.StarBuilder(changes.added, extending=existing_tables),
                txn.append,
            )
        else:
            run_in_parallel(
                lake.spark,
                lambda: _write_star_schema(
                    txn, star.StarBuilder(_films(bronze)), txn.replace
                ),
                lambda: txn.replace("dim_role", star.dim_role(lake.spark)),
            )
        txn.marks |= bronze.progress


def _write_star_schema(
    txn: Transaction, builder: star.StarBuilder, write: Callable[[str, DataFrame], None]
) -> None:
    """Write the star schema, dimensions first so that Spark knows their sizes when joining the larger tables."""

    def write_dimensions() -> dict[str, DataFrame]:
        dim_dfs = builder.dimensions(*star.DIMENSIONS)
        run_in_parallel(
            txn.spark,
            *(
                partial(write, name, repartition_for_write(df))
                for name, df in dim_dfs.items()
            ),
        )
        return {name: txn.read(name) for name in dim_dfs}

    dimensions, _ = run_in_parallel(txn.spark, write_dimensions, builder.store_base)

    def write_film_table(name: str) -> None:
        write(name, star.FILM_TABLES[name](builder, dimensions))

    run_in_parallel(
        txn.spark, *(partial(write_film_table, name) for name in star.FILM_TABLES)
    )


def advance_gold(
    lake: Lake, bronze: Snapshot, now: datetime | None = None, rebuild: bool = False
) -> None:
    """Update the gold totals by adding new row versions and subtracting old ones. The result matches a full rebuild."""
    with lake.gold.next_edition() as txn:
        if changes := None if rebuild else bronze.changes_since(txn):
            txn.replace(
                GOLD_TOTALS,
                gold.update_totals(
                    txn.read(GOLD_TOTALS), changes.added, changes.removed
                ),
            )
        else:
            txn.replace(GOLD_TOTALS, gold.compute_bronze_totals(_films(bronze)))
        tables = gold.gold_tables(txn.read(GOLD_TOTALS))
        updated_at = run_timestamp(now)
        timestamped_tables = {
            name: df.withColumn("updated_at", updated_at) for name, df in tables.items()
        }
        run_in_parallel(
            lake.spark,
            *(
                partial(txn.replace, name, df)
                for name, df in timestamped_tables.items()
            ),
        )
        # Mark gold as synced only after the database write succeeds, so that the next run retries a failed write.
        if lake.database:
            lake.database.replace(lake.spark, {name: txn.read(name) for name in tables})
        txn.marks |= bronze.progress


def advance_keys(lake: Lake, bronze: Snapshot, rebuild: bool = False) -> None:
    with lake.keys.tables.next_edition() as txn:
        if changes := None if rebuild else bronze.changes_since(txn):
            keys.extend(txn, changes)
        else:
            keys.rebuild(txn, _films(bronze))
        txn.marks |= bronze.progress


def publish_gold(lake: Lake) -> None:
    """Overwrite both gold tables in the database with those stored in the lake, in a single transaction."""
    if lake.database is None:
        raise ValueError("The lake has no database to publish to")
    lake.database.replace(lake.spark, lake.read_gold())
