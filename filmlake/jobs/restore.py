"""Restore the bronze table from a backup and the requests received since."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from filmlake.jobs.refresh import LAYERS, incremental_refresh
from filmlake.jobs.reporting import run_timestamp
from filmlake.operators import changes, records
from filmlake.operators.admission import as_bronze_rows, last_seq
from filmlake.operators.cleaning import clean_records
from filmlake.operators.keyed import union_all
from filmlake.operators.ordering import number_rows
from filmlake.operators.replay import replay
from filmlake.runtime import run_in_parallel, materialize
from filmlake.schemas import FILM_FIELDS
from filmlake.sources.lake import Lake


def restore_bronze(
    lake: Lake,
    backup: DataFrame,
    creates: DataFrame,
    updates: DataFrame,
    deletes: DataFrame,
    *,
    refresh: Sequence[str] = LAYERS,
    now: datetime | None = None,
) -> DataFrame:
    """Replay all valid requests on ``backup`` in arrival order and overwrite bronze with the result.

    Existing rows keep their ``seq``, and new rows are numbered after them. Returns each row's id and fields with its
    ``origin``: "stored" (``origin_id`` is its seq) or "created" (identified by its request id and ``record_no``).
    """
    cleaned_creates, validated_updates = run_in_parallel(
        lake.spark,
        lambda: materialize(
            clean_records(
                records.request_records(records.check_create_requests(creates))
            )
        ),
        lambda: materialize(changes.validate_updates(updates, backup)),
    )
    accepted_changes = changes.accepted_entries(
        validated_updates
    ), changes.accepted_entries(changes.validate_ids(deletes))
    replayed = replay(backup, cleaned_creates, *accepted_changes)

    restored_at = run_timestamp(now)
    is_created = col("_step") > 0
    updated_at = when(col("_changed"), restored_at).otherwise(col("updated_at"))
    existing_rows = (
        replayed.filter(~is_created)
        .withColumn("updated_at", updated_at)
        .to(backup.schema)
    )

    join_keys = ["request_id", "record_no"]
    new_rows = replayed.filter(is_created).selectExpr(
        "_request_id AS request_id",
        "_record_no AS record_no",
        "_step",
        "uuid",
        *FILM_FIELDS,
    )
    new_rows = new_rows.join(
        cleaned_creates.select(*join_keys, "created_at", "extras"), join_keys
    )
    new_rows, _ = number_rows(
        new_rows, ["_step", "record_no"], "seq", after=last_seq(backup)
    )

    lake.bronze.replace(
        union_all([existing_rows, as_bronze_rows(new_rows, restored_at)])
    )
    incremental_refresh(lake, refresh, now)
    return replayed.select(
        when(is_created, "created").otherwise("stored").alias("origin"),
        coalesce("seq", "_request_id").alias("origin_id"),
        coalesce("_record_no", lit(0)).alias("record_no"),
        "uuid",
        *FILM_FIELDS,
    )
