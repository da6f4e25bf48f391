"""Build a field-level audit trail from the update log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    expr,
    inline,
    isnotnull,
    struct,
    when,
)

from filmlake import schemas
from filmlake.operators.changes import parse_patches
from filmlake.operators.keyed import first_per_key, lookup, semi_join
from filmlake.operators.ordering import Ordering, balanced_ranges
from filmlake.runtime import materialize

_BY_ORDINAL = Ordering(group=("uuid", "field"), ranges=("range",), by=("ordinal",))


def _to_cell(field: str, value_expr: str) -> Column:
    """Wrap a text or numeric value in a common struct type so that all fields fit in one column."""
    text, number = (
        ("string(null)", value_expr)
        if field in schemas.NUMBER_FIELDS
        else (value_expr, "double(null)")
    )
    return expr(
        f"struct('{field}' AS field, struct({text} AS text, {number} AS number) AS value)"
    )


def field_changes(bronze: DataFrame, entries: DataFrame) -> DataFrame:
    """Return one row per accepted entry and changed field of an existing id, with the old and new values.

    An id's history starts from its first stored row and stays under that id across renames. ``version``
    numbers the changes to a field, and ``next_ordinal`` is the ordinal of the next change.
    """
    fields = schemas.FILM_FIELDS
    cells = array_compact(
        array(*(when(isnotnull(f), _to_cell(f, f"{f}.value")) for f in fields))
    )
    assignments = materialize(
        parse_patches(entries).select("uuid", "ordinal", "received_at", inline(cells))
    )
    assignments = assignments.withColumn(
        "range", balanced_ranges(assignments, "ordinal")
    )

    matched = semi_join(bronze.select("uuid", "seq", *fields), assignments, "uuid")
    stored_cells = inline(array(*(_to_cell(field, field) for field in fields))).alias(
        "field", "stored"
    )
    stored = first_per_key(matched, "uuid", "seq").select("uuid", stored_cells)

    with_previous = _BY_ORDINAL.max_before(
        assignments, previous=struct("ordinal", "value")
    )
    compared = lookup(with_previous, stored, ["uuid", "field"])
    compared = compared.withColumn("old", coalesce("previous.value", "stored")).drop(
        "previous", "stored"
    )
    changes = materialize(compared.filter(col("old") != col("value")))

    versioned = _BY_ORDINAL.min_after(
        _BY_ORDINAL.rank(changes, "version"), next_ordinal=col("ordinal")
    )
    return versioned.select(
        "uuid",
        "field",
        col("version").cast("int"),
        "ordinal",
        col("received_at").alias("changed_at"),
        col("old.text").alias("old_text"),
        col("value.text").alias("new_text"),
        col("old.number").alias("old_number"),
        col("value.number").alias("new_number"),
        "next_ordinal",
    )
