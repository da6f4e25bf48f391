"""Detect duplicate films in bronze, regardless of id, by release date and the tokens of both titles and overview."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    min_by,
    sha2,
    size,
    struct,
    to_json,
    unhex,
    unix_date,
    when,
)

from filmlake.functions.dates import release_date
from filmlake.functions.text import terms
from filmlake.operators.keyed import lookup
from filmlake.operators.sieve import prefilter_by_key
from filmlake.runtime import repartition_for_write, materialize
from filmlake.schemas import FILM_FIELDS

_COMPARED_TEXTS = ("name", "orig_title", "overview")
MERGED_FIELDS = tuple(
    field for field in FILM_FIELDS if field not in (*_COMPARED_TEXTS, "date_x")
)


def find_duplicate_films(bronze: DataFrame) -> DataFrame:
    """Return all rows of each duplicate group, with the group's lowest ``seq`` as ``merged_into``.

    Case and punctuation are ignored. A row with no date, or no tokens in its name or overview, is never treated as a
    duplicate. Rows are compared by hash to avoid shuffling the text.
    """
    tokenized = bronze.select(
        "seq",
        release_date().alias("released"),
        *(terms(field).alias(field) for field in _COMPARED_TEXTS),
    )
    is_comparable = isnotnull("released") & (size("name") > 0) & (size("overview") > 0)
    digest = unhex(sha2(to_json(struct(unix_date("released"), *_COMPARED_TEXTS)), 256))
    hashed = materialize(
        tokenized.select("seq", when(is_comparable, digest).alias("film"))
    ).dropna()
    duplicate_groups = (
        hashed.groupBy("film")
        .agg(F.min("seq").alias("merged_into"), count("*").alias("rows"))
        .filter("rows > 1")
    )
    duplicates = materialize(
        repartition_for_write(
            lookup(hashed, duplicate_groups, "film").select("seq", "merged_into")
        )
    )
    return prefilter_by_key(bronze, duplicates, "seq").join(duplicates, "seq")


def fill_from_duplicates(duplicates: DataFrame) -> DataFrame:
    """Fill null `MERGED_FIELDS` in each duplicate group's first row with the group's earliest non-null values.

    Expects the output of `find_duplicate_films` and returns only the rows that change.
    """
    first_non_null = (
        min_by(field, when(isnotnull(field), col("seq"))).alias(field)
        for field in MERGED_FIELDS
    )
    merged = (
        duplicates.groupBy("merged_into")
        .agg(struct(*first_non_null))
        .toDF("seq", "_merged")
    )
    rows_to_update = duplicates.join(merged, "seq").filter(
        struct(*MERGED_FIELDS) != col("_merged")
    )
    return rows_to_update.withColumns(
        {field: col("_merged")[field] for field in MERGED_FIELDS}
    ).drop("_merged")
