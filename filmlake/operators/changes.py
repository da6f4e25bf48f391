"""Validate update and delete requests, and compute the effect of a batch of them on bronze.

A request is a group of entries. Each entry has an ``ordinal``, a ``request_id`` and a target ``uuid``.
An update entry also has a ``patch``, a list of (field, value) pairs in which a null value clears the field.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_except,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from filmlake import schemas
from filmlake.functions.arrays import literal_string_array
from filmlake.functions.identity import derive_film_id, normal_id
from filmlake.operators.cleaning import clean_field
from filmlake.operators.keyed import flag_existing_keys, lookup, semi_join


def validate_ids(entries: DataFrame) -> DataFrame:
    """Normalize ``uuid`` and add the error code ``fault``: missing_id, malformed_id or null."""
    error_code = when(isnull("uuid"), "missing_id").when(
        isnull("_normal"), "malformed_id"
    )
    normalized = entries.withColumn("_normal", normal_id("uuid"))
    return normalized.withColumns({"fault": error_code, "uuid": col("_normal")}).drop(
        "_normal"
    )


def validate_patches(entries: DataFrame, bronze: DataFrame) -> DataFrame:
    """Flag the entries that set an unknown field on an existing film. Expects the output of `validate_ids`."""
    allowed_fields = sorted({*schemas.FILM_FIELDS, *schemas.TITLE_ALIASES})
    patch_fields = array_compact("patch")["field"]
    has_unknown_field = (
        array_size(array_except(patch_fields, literal_string_array(allowed_fields))) > 0
    ).eqNullSafe(True)
    flagged = flag_existing_keys(
        entries.filter(has_unknown_field), bronze, "uuid", "_stored"
    )
    error_code = coalesce("fault", when(col("_stored"), "unknown_field"))
    return entries.filter(~has_unknown_field).unionByName(
        flagged.withColumn("fault", error_code).drop("_stored")
    )


def validate_updates(entries: DataFrame, bronze: DataFrame) -> DataFrame:
    """Validate update entries, normalizing ``uuid`` and recording any error in ``fault``."""
    return validate_patches(validate_ids(entries), bronze)


def request_verdicts(validated: DataFrame) -> DataFrame:
    """Summarize each request: its entry count, whether it is ``accepted``, and its first error's ordinal and reason."""
    invalid_ordinal = when(isnotnull("fault"), col("ordinal"))
    return validated.groupBy("request_id").agg(
        count("*").alias("entries"),
        (count("fault") == 0).alias("accepted"),
        F.min(invalid_ordinal).alias("bad_ordinal"),
        min_by("fault", invalid_ordinal).alias("reason"),
    )


def rejected_requests(validated: DataFrame) -> DataFrame:
    """Return (request_id, bad_ordinal, reason) for each request with an invalid entry."""
    return request_verdicts(validated.filter(isnotnull("fault"))).drop(
        "entries", "accepted"
    )


def accepted_entries(validated: DataFrame) -> DataFrame:
    """Return the entries of requests that have no validation errors."""
    rejected_ids = validated.filter(isnotnull("fault")).select("request_id").distinct()
    return lookup(validated.drop("fault"), rejected_ids, "request_id", "left_anti")


def parse_patches(
    entries: DataFrame, fields: Sequence[str] = schemas.FILM_FIELDS
) -> DataFrame:
    """Replace ``patch`` with one column per field: (ordinal, cleaned value) if the entry sets it, otherwise null.

    If a field is repeated, its last value is used. ``names`` is an alias for ``name``, which takes precedence.
    """

    def last_element_sql(field: str) -> str:
        return (
            f"try_element_at(filter(patch, element -> element.field = '{field}'), -1)"
        )

    elements = {field: last_element_sql(field) for field in fields}
    elements["name"] = (
        f"coalesce({last_element_sql('name')}, {last_element_sql('names')})"
    )
    extracted = entries.selectExpr(
        "*", *(f"{element} AS _{field}" for field, element in elements.items())
    )
    raw = extracted.selectExpr("*", *(f"_{field}.value AS {field}" for field in fields))
    return raw.withColumns({field: clean_field(field) for field in fields}).selectExpr(
        *entries.drop("patch").columns,
        *(
            f"if(_{field} IS NULL, null, struct(ordinal, {field} AS value)) AS {field}"
            for field in fields
        ),
    )


def compact_patches(entries: DataFrame) -> DataFrame:
    """Compact entries to one row per id, with the entry count, ``last_ordinal`` and the latest update to each field."""
    patches = parse_patches(entries).withColumns(
        {"entries": lit(1), "last_ordinal": col("ordinal")}
    )
    return combine_patches(patches)


def combine_patches(patches: DataFrame) -> DataFrame:
    """Merge `compact_patches` output from several batches into one row per id. Batch order does not matter."""
    latest = (
        expr(f"max({column}) AS {column}")
        for column in ("last_ordinal", *schemas.FILM_FIELDS)
    )
    return patches.groupBy("uuid").agg(F.sum("entries").alias("entries"), *latest)


def patched_value(patch_column: str, field: str) -> Column:
    """Return the value that the ``patch_column`` struct sets for a field, even if null, or else the current value."""
    return expr(
        f"if({patch_column}.{field} IS NULL, {field}, {patch_column}.{field}.value)"
    )


def apply_patches(bronze: DataFrame, patches: DataFrame) -> DataFrame:
    """Apply `compact_patches` output and return the matched bronze rows, recomputing ``uuid`` if a title changes.

    Adds ``_stored_uuid``, ``_changed`` and ``_last_ordinal``.
    """
    patch_structs = patches.select(
        "uuid",
        col("last_ordinal").alias("_last_ordinal"),
        struct(*schemas.FILM_FIELDS).alias("_patch"),
    )
    film = struct(*schemas.FILM_FIELDS)
    titles = struct(*schemas.TITLE_FIELDS)
    new_values = {
        field: patched_value("_patch", field) for field in schemas.FILM_FIELDS
    }
    before = {"_stored_uuid": col("uuid"), "_film": film, "_titles": titles}
    after = {
        "uuid": when(titles != col("_titles"), derive_film_id()).otherwise(col("uuid")),
        "_changed": film != col("_film"),
    }
    matched = lookup(bronze, patch_structs, "uuid")
    return (
        matched.withColumns({**new_values, **before})
        .withColumns(after)
        .drop("_patch", "_film", "_titles")
    )


def update_outcomes(
    existing_ids: DataFrame, patches: DataFrame, patched_rows: DataFrame
) -> DataFrame:
    """Return each patched id's outcome (updated, unchanged or not_found), its new id, and whether that id collides.

    ``patched_rows`` is the output of `apply_patches`; ``existing_ids`` holds those of its ids already in bronze.
    """
    update_stats = patched_rows.groupBy(col("_stored_uuid")).agg(
        count("*").alias("matched_rows"),
        count_if("_changed").alias("changed_rows"),
        min_by("uuid", "seq").alias("new_uuid"),
    )
    unpatched_ids = existing_ids.join(patches, "uuid", "left_anti")
    id_mapping = patched_rows.select("uuid", "_stored_uuid").union(
        unpatched_ids.select("uuid", "uuid")
    )
    collision_flags = id_mapping.groupBy(col("uuid").alias("new_uuid")).agg(
        (F.min("_stored_uuid") != F.max("_stored_uuid")).alias("shared")
    )
    per_id = patches.select("uuid", "entries").join(
        update_stats.withColumnRenamed("_stored_uuid", "uuid"), "uuid", "left"
    )
    outcome = when(col("changed_rows") > 0, "updated").when(
        col("matched_rows") > 0, "unchanged"
    )
    collides = (col("new_uuid") != col("uuid")) & col("shared")
    return lookup(per_id, collision_flags, "new_uuid", "left").select(
        "uuid",
        "entries",
        coalesce("matched_rows", lit(0)).alias("matched_rows"),
        coalesce("changed_rows", lit(0)).alias("changed_rows"),
        outcome.otherwise("not_found").alias("outcome"),
        "new_uuid",
        coalesce(collides, lit(False)).alias("collides"),
    )


def delete_outcomes(bronze: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the outcome (deleted or not_found) and removed row count for each id in accepted delete ``entries``."""
    requested_ids = entries.groupBy("uuid").agg(
        count("*").alias("entries"), F.min("ordinal").alias("first_ordinal")
    )
    match_counts = semi_join(
        bronze.groupBy("uuid").agg(count("*").alias("rows")), entries, "uuid"
    )
    return requested_ids.join(match_counts, "uuid", "left").select(
        "uuid",
        "entries",
        "first_ordinal",
        when(isnull("rows"), "not_found").otherwise("deleted").alias("outcome"),
        coalesce("rows", lit(0)).alias("removed_rows"),
    )
