"""Queries that validate, preview and apply update and delete requests."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from filmlake.jobs import change, load, maintenance
from filmlake.jobs.refresh import GOLD, INDEX, SILVER, incremental_refresh
from filmlake.jobs.restore import restore_bronze
from filmlake.operators import changes, gold, preview
from filmlake.operators.history import field_changes
from filmlake.operators.keyed import union_all
from filmlake.operators.renames import follow_renames
from filmlake.operators.sieve import bloom_left_join
from filmlake.plans.staging import (
    SERVING_LAYERS,
    create_scratch_lake,
    create_seeded_lake,
)
from filmlake.schemas import FILM_FIELDS
from filmlake.search.postings import with_posting_counts
from filmlake.sources.inputs import read_bronze, read_input
from filmlake.sources.lake import Lake


def _requests(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_input(spark, data_dir, f"{operation}_requests")
        for operation in ("create", "update", "delete")
    ]


def _load_bronze_and_updates(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    bronze = read_bronze(spark, data_dir)
    entries = read_input(spark, data_dir, "update_requests")
    return bronze, changes.accepted_entries(changes.validate_updates(entries, bronze))


def validate_change_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result of each update and delete request, with its first invalid entry."""
    updates = read_input(spark, data_dir, "update_requests")
    validated = {
        "update": changes.validate_updates(updates, read_bronze(spark, data_dir)),
        "delete": changes.validate_ids(read_input(spark, data_dir, "delete_requests")),
    }
    return union_all(
        changes.request_verdicts(entries).select(lit(operation).alias("operation"), "*")
        for operation, entries in validated.items()
    )


def update_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome (updated, unchanged or not found) and resulting id for each id in the update batch."""
    return preview.preview_updates(*_load_bronze_and_updates(spark, data_dir))


def delete_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome (deleted or not found) and removed row count for each id in the delete batch."""
    entries = changes.accepted_entries(
        changes.validate_ids(read_input(spark, data_dir, "delete_requests"))
    )
    return changes.delete_outcomes(read_bronze(spark, data_dir), entries)


def change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run all pending requests and return counts by outcome."""
    return preview.dry_run(read_bronze(spark, data_dir), *_requests(spark, data_dir))


def update_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the update batch, refresh all layers, and return bronze with a flag on the rewritten rows."""
    lake = create_seeded_lake(spark, data_dir, [INDEX])
    now = datetime.now(timezone.utc)
    change.update_records(
        lake,
        read_input(spark, data_dir, "update_requests"),
        refresh=SERVING_LAYERS,
        now=now,
    )
    return lake.bronze.read().select(
        "seq", "uuid", *FILM_FIELDS, (col("updated_at") == now).alias("changed")
    )


def delete_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the delete batch, refresh all layers, and return the remaining bronze rows."""
    lake = create_seeded_lake(spark, data_dir, [INDEX])
    change.delete_records(
        lake, read_input(spark, data_dir, "delete_requests"), refresh=SERVING_LAYERS
    )
    return lake.bronze.read()


def _apply_period_changes(lake: Lake, data_dir: str, layers: Sequence[str]) -> None:
    """Apply inserts, updates and deletes in that order, refreshing ``layers`` after each step."""
    creates, updates, deletes = _requests(lake.spark, data_dir)
    load.create_records(lake, creates, refresh=layers)
    change.update_records(lake, updates, refresh=layers)
    change.delete_records(lake, deletes, refresh=layers)


def gold_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each gold metric before and after a full period of inserts, updates and deletes."""
    lake = create_seeded_lake(spark, data_dir, [GOLD])
    gold_before = lake.read_gold()
    _apply_period_changes(lake, data_dir, ())
    incremental_refresh(lake, [SILVER, GOLD])
    return gold.compare_versions(
        amount_before=gold_before, amount_after=lake.read_gold()
    )


def index_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search index documents after applying a full period of changes incrementally, without a rebuild."""
    lake = create_seeded_lake(spark, data_dir, [INDEX])
    _apply_period_changes(lake, data_dir, [INDEX])
    documents = with_posting_counts(
        lake.index.documents.read(), lake.index.postings.read()
    )
    return documents.select(
        "id", "name", "status", "release_date", "revenue", "score", "posting_count"
    )


def repair_stored_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite bronze rows with unnormalized text or a stale id, reindex their documents, and return those rows."""
    lake = create_seeded_lake(spark, data_dir, [INDEX])
    now = datetime.now(timezone.utc)
    change.repair_bronze(lake, refresh=[INDEX], now=now)
    return (
        lake.bronze.read()
        .filter(col("updated_at") == now)
        .select("seq", "uuid", *FILM_FIELDS)
    )


def merge_duplicate_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate films, refresh all layers, and return bronze with each film's source row count."""
    lake = create_seeded_lake(spark, data_dir, [INDEX])
    removed = maintenance.merge_duplicates(lake, refresh=SERVING_LAYERS)
    source_counts = (
        removed.groupBy("merged_into").agg(count("*") + 1).toDF("seq", "source_rows")
    )
    return bloom_left_join(
        lake.bronze.read().select("seq", "uuid", *FILM_FIELDS), source_counts, "seq"
    ).fillna(1, "source_rows")


def field_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each field change in the update log, excluding no-ops, with its old value, new value and next change."""
    return field_changes(*_load_bronze_and_updates(spark, data_dir))


def resolve_rename_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final id and titles of each stored row re-keyed by a chain of renames."""
    return follow_renames(*_load_bronze_and_updates(spark, data_dir))


def replay_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore bronze by replaying every request in the order received, and return the resulting rows."""
    backup = read_bronze(spark, data_dir)
    return restore_bronze(
        create_scratch_lake(spark), backup, *_requests(spark, data_dir), refresh=()
    )
