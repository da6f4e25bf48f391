"""Deduplication rules that decide which incoming records are loaded into bronze."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from filmlake import schemas
from filmlake.operators.keyed import flag_existing_keys, lookup
from filmlake.operators.sieve import should_use_bloom_filter, prefilter_by_key
from filmlake.runtime import materialize


def unseen_records(
    records: DataFrame, existing_ids: DataFrame, load_columns: Sequence[str]
) -> DataFrame:
    """Return the records whose ``uuid`` is neither in ``existing_ids`` nor in an earlier load.

    ``load_columns`` identify and order the loads. A record is kept only if its load is the first to contain its id,
    so a whole backlog can be processed at once. Duplicates within that load are all kept; to keep only the first, add
    the record's position to ``load_columns``. Large inputs are prefiltered so that few rejected records are shuffled.
    """
    first_loads = (
        records.groupBy("uuid")
        .agg(F.min(struct(*load_columns)).alias("load"))
        .select("uuid", "load.*")
    )
    new_keys = first_loads.join(existing_ids, "uuid", "left_anti")
    if should_use_bloom_filter(records):
        new_keys = materialize(new_keys)
        records = prefilter_by_key(records, new_keys, "uuid", *load_columns)
    return lookup(records, new_keys, ["uuid", *load_columns], "left_semi")


def last_seq(bronze: DataFrame) -> int:
    """Return the highest ``seq`` in bronze, or 0 if it is empty. New rows are numbered after it."""
    return bronze.agg(F.max("seq")).first()[0] or 0


def apply_title_rule(records: DataFrame, bronze: DataFrame) -> DataFrame:
    """Set ``outcome`` to skipped if bronze has a film with exactly the same name, otherwise to loaded.

    ``identity_known`` flags the records whose ``uuid`` is already in bronze, which the identity rule would skip.
    """
    flagged = flag_existing_keys(
        flag_existing_keys(records, bronze, "name", "name_known"),
        bronze,
        "uuid",
        "identity_known",
    )
    outcome = when(col("name_known"), "skipped").otherwise("loaded")
    return flagged.withColumn("outcome", outcome).drop("name_known")


def as_bronze_rows(records: DataFrame, loaded_at: Column) -> DataFrame:
    """Add audit timestamps to cleaned, sequenced records, preserving any supplied ``created_at`` and ``extras``."""
    source_created_at = (
        col("created_at").try_cast("timestamp")
        if "created_at" in records.columns
        else lit(None)
    )
    timestamps = coalesce(source_created_at, loaded_at).alias(
        "created_at"
    ), loaded_at.alias("updated_at")
    return records.select(
        "seq",
        "uuid",
        *schemas.FILM_FIELDS,
        *timestamps,
        *{"extras"} & set(records.columns),
    )
