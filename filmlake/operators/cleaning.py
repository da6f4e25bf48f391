"""Clean raw records for bronze: standardize column names, trim text, parse numbers and derive the film id."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, when

from filmlake import schemas
from filmlake.functions.identity import derive_film_id
from filmlake.functions.numbers import to_number
from filmlake.functions.text import strip

# Placeholder that spreadsheet tools write for a missing value in a list column.
_MISSING_LIST = "nan"


class MissingColumnsError(ValueError):
    """Raised when a table is missing a required film column."""


def require_columns(columns: Iterable[str]) -> None:
    """Raise `MissingColumnsError` unless both a title column and a date column are present, under any alias."""
    present = set(columns)
    for label, aliases in (
        ("title", schemas.TITLE_ALIASES),
        ("date", schemas.DATE_ALIASES),
    ):
        if present.isdisjoint(aliases):
            raise MissingColumnsError(
                f"No {label} column: expected one of {', '.join(aliases)}"
            )


def standardize_columns(records: DataFrame) -> DataFrame:
    """Rename the title and date columns to their standard names, and add missing film fields as null.

    The ``name`` column takes precedence over ``names`` for the whole table. Date aliases are coalesced per row.
    """
    columns = records.columns
    require_columns(columns)
    title_columns = [alias for alias in schemas.TITLE_ALIASES if alias in columns]
    date_columns = [alias for alias in schemas.DATE_ALIASES if alias in columns]
    missing_columns = {
        field: lit(None).cast("double" if field in schemas.NUMBER_FIELDS else "string")
        for field in schemas.FILM_FIELDS
        if field not in columns
    }
    standardized = records.withColumns(
        {
            **missing_columns,
            "name": col(title_columns[0]),
            "date_x": coalesce(*date_columns),
        }
    )
    return standardized.drop(*schemas.TITLE_ALIASES[1:], *schemas.DATE_ALIASES[1:])


def clean_field(field: str) -> Column:
    """Clean a raw string column: parse numeric fields and trim text and list fields. Missing lists become empty."""
    if field in schemas.NUMBER_FIELDS:
        return to_number(field)
    if field in schemas.LIST_FIELDS:
        return when(col(field) != _MISSING_LIST, strip(field)).otherwise("")
    return strip(field) if field in schemas.TEXT_FIELDS else col(field)


def clean_records(records: DataFrame) -> DataFrame:
    """Clean the twelve film fields and set ``uuid`` to the derived film id. Other columns pass through."""
    standardized = standardize_columns(records)
    non_string_fields = [
        name
        for name, dtype in standardized.dtypes
        if name in schemas.FILM_FIELDS and dtype != "string"
    ]
    stringified = standardized.withColumns(
        {field: col(field).cast("string") for field in non_string_fields}
    )
    return stringified.withColumns(
        {
            **{field: clean_field(field) for field in schemas.FILM_FIELDS},
            "uuid": derive_film_id(),
        }
    )


def clean_feed(feed: DataFrame) -> DataFrame:
    """Deduplicate redelivered feed rows by ``row_id``, then apply `clean_records`."""
    return clean_records(feed.dropDuplicates(["row_id"]))


def renormalize(bronze: DataFrame) -> DataFrame:
    """Clean stored rows again and recompute their ids. Adds ``_stored_uuid`` and ``_text_changed``."""
    fields = (*schemas.TEXT_FIELDS, *schemas.LIST_FIELDS)
    cleaned = {field: clean_field(field) for field in fields}
    tracking_columns = {
        "_stored_uuid": col("uuid"),
        "_text_changed": array(*fields) != array(*cleaned.values()),
    }
    return bronze.withColumns({**cleaned, "uuid": derive_film_id(), **tracking_columns})
