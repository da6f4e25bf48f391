"""Preview the outcomes of pending requests without modifying bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from filmlake.operators import changes, records
from filmlake.operators.admission import unseen_records
from filmlake.operators.cleaning import clean_records
from filmlake.operators.keyed import shared_keys, union_all
from filmlake.runtime import repartition_for_write, run_in_parallel, materialize

OUTCOMES = {
    "create": ("inserted", "skipped", "rejected"),
    "update": ("updated", "unchanged", "not_found", "rejected"),
    "delete": ("deleted", "not_found", "rejected"),
}


def preview_updates(bronze: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return the outcome that the accepted update entries would have for each id."""
    patches = materialize(changes.compact_patches(accepted))
    patched = changes.apply_patches(bronze, patches).select(
        "seq", "uuid", "_stored_uuid", "_changed"
    )
    patched = materialize(repartition_for_write(patched))
    return changes.update_outcomes(
        shared_keys(bronze, patched, "uuid"), patches, patched
    )


def dry_run(
    bronze: DataFrame, creates: DataFrame, updates: DataFrame, deletes: DataFrame
) -> DataFrame:
    """Count the outcomes each request type would have if applied independently, as (operation, outcome, total).

    Rejections count whole requests; other outcomes count records or distinct ids. Zero counts are included.
    """
    counts = run_in_parallel(
        bronze.sparkSession,
        lambda: _count_outcomes("create", _create_outcomes(bronze, creates)),
        lambda: _count_outcomes("update", _update_outcomes(bronze, updates)),
        lambda: _count_outcomes("delete", _delete_outcomes(bronze, deletes)),
    )
    return union_all(counts)


def _create_outcomes(bronze: DataFrame, requests: DataFrame) -> DataFrame:
    unpacked = records.request_records(
        records.check_create_requests(requests), keep_empty=True
    )
    cleaned = clean_records(unpacked).select(
        "request_id", "verdict", "record_no", "uuid"
    )
    verdicts, accepted = records.split_verdicts(materialize(cleaned))
    inserted = unseen_records(
        accepted, shared_keys(bronze, accepted, "uuid"), ["request_id"]
    )
    skipped = accepted.join(inserted, ["request_id", "record_no"], "left_anti")
    rejected = verdicts.filter(col("verdict") != records.ACCEPTED)
    return union_all(
        [
            _label_outcome("inserted", inserted),
            _label_outcome("skipped", skipped),
            _label_outcome("rejected", rejected),
        ]
    )


def _update_outcomes(bronze: DataFrame, entries: DataFrame) -> DataFrame:
    validated = materialize(changes.validate_updates(entries, bronze))
    outcomes = preview_updates(bronze, changes.accepted_entries(validated))
    return outcomes.select("outcome").union(
        _label_outcome("rejected", changes.rejected_requests(validated))
    )


def _delete_outcomes(bronze: DataFrame, entries: DataFrame) -> DataFrame:
    validated = changes.validate_ids(entries)
    outcomes = changes.delete_outcomes(bronze, changes.accepted_entries(validated))
    return outcomes.select("outcome").union(
        _label_outcome("rejected", changes.rejected_requests(validated))
    )


def _label_outcome(outcome: str, df: DataFrame) -> DataFrame:
    return df.select(lit(outcome).alias("outcome"))


def _count_outcomes(operation: str, outcomes: DataFrame) -> DataFrame:
    names = OUTCOMES[operation]
    counts = outcomes.agg(
        *(count_if(col("outcome") == name).alias(name) for name in names)
    )
    return counts.withColumn("operation", lit(operation)).unpivot(
        "operation", names, "outcome", "total"
    )
