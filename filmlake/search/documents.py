"""Search documents: one fourteen-field record per film id, without nulls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat_ws,
    equal_null,
    expr,
    isnull,
    lit,
    replace,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from filmlake import schemas
from filmlake.functions.dates import (
    UNKNOWN,
    format_date,
    iso_date,
    lenient_date,
    release_date,
)
from filmlake.functions.lists import (
    complete_credits,
    crew_credits,
    genre_tokens,
    plain_tokens,
)
from filmlake.functions.numbers import is_profitable, profit
from filmlake.operators.keyed import first_per_key, last_per_key
from filmlake.operators.sieve import should_use_bloom_filter, might_contain_key
from filmlake.runtime import materialize

_BRONZE_COLUMN_RENAMES = {"uuid": "id", "orig_lang": "language", "budget_x": "budget"}

# Default value for each document field, as a SQL expression.
_DEFAULTS = {
    "name": "''",
    "orig_title": "coalesce(name, '')",
    "overview": "''",
    "status": f"'{UNKNOWN}'",
    "release_date": f"'{UNKNOWN}'",
    "genres": "array()",
    "crew": "array()",
    "country": "''",
    "language": "''",
    "budget": "0",
    "revenue": "0",
    "score": "0",
    "is_deleted": "false",
}


def fill_defaults(documents: DataFrame) -> DataFrame:
    """Replace null document fields with their defaults. ``orig_title`` falls back to ``name``."""
    return documents.withColumns(
        {name: expr(f"coalesce({name}, {value})") for name, value in _DEFAULTS.items()}
    )


def _shape(
    films: DataFrame,
    date: Column,
    genres: Column,
    crew: Column,
    extra_cols: tuple[str, ...],
) -> DataFrame:
    parsed_cols = {
        "release_date": format_date(date),
        "genres": genres,
        "crew": crew,
        "is_deleted": lit(False),
    }
    documents = fill_defaults(
        films.withColumns(parsed_cols).withColumnsRenamed(_BRONZE_COLUMN_RENAMES)
    )
    return documents.selectExpr("id", *extra_cols, *schemas.DOCUMENT_FIELDS)


def build_documents(films: DataFrame, *extra_cols: str) -> DataFrame:
    """Build one document per ``uuid`` from its latest bronze row, passing through ``extra_cols``."""
    latest_df = last_per_key(
        films.selectExpr("uuid", *{"seq", *extra_cols}, *schemas.FILM_FIELDS),
        "uuid",
        "seq",
    )
    return _shape(latest_df, release_date(), genre_tokens(), crew_credits(), extra_cols)


def build_catalogue_documents(films: DataFrame) -> DataFrame:
    """Build documents for an entire stored table. Most ids are unique, so only possible duplicates are shuffled."""
    if not should_use_bloom_filter(films):
        return build_documents(films)
    duplicate_ids = materialize(
        films.groupBy("uuid").count().filter("count > 1").select("uuid")
    )
    maybe_duplicate = might_contain_key(films, duplicate_ids, "uuid")
    unique_films = films.filter(~maybe_duplicate).select("uuid", *schemas.FILM_FIELDS)
    unique_documents = _shape(
        unique_films, release_date(), genre_tokens(), crew_credits(), ()
    )
    return unique_documents.unionByName(build_documents(films.filter(maybe_duplicate)))


def build_lenient_documents(films: DataFrame) -> DataFrame:
    """Build documents from hand-edited rows, accepting ISO dates and dropping blank or unpaired crew tokens.

    Uses the earliest row for each id. Jobs always use `build_documents` instead, so that an incrementally
    maintained index matches a full rebuild.
    """
    earliest_df = first_per_key(
        films.selectExpr("uuid", "seq", *schemas.FILM_FIELDS), "uuid", "seq"
    )
    return _shape(
        earliest_df, lenient_date(), plain_tokens("genre"), complete_credits(), ()
    )


def to_film_records(documents: DataFrame) -> DataFrame:
    """Convert documents to the serving format, with ``release_date`` parsed as a date (null if unknown)."""
    return documents.withColumn("release_date", iso_date("release_date"))


def to_json_lines(documents: DataFrame) -> DataFrame:
    """Serialize each film and its profit as a JSON line, returning (id, profit, is_profitable, json_line)."""
    json_line = to_json(
        struct(*schemas.DOCUMENT_FIELDS, "profit"), {"ignoreNullFields": "false"}
    )
    # JSON allows these three line separators unescaped, but some line-based readers split on them.
    for separator in (0x85, 0x2028, 0x2029):
        json_line = replace(json_line, lit(chr(separator)), lit(f"\\u{separator:04x}"))
    films = documents.withColumns(
        {
            "release_date": iso_date("release_date").cast("string"),
            "profit": profit(budget="budget"),
        }
    )
    profitable = is_profitable(budget="budget").alias("is_profitable")
    return films.select("id", "profit", profitable, json_line.alias("json_line"))


def detect_drift(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return the ids of mismatched documents, classified as missing, orphan, or different in the listed ``fields``.

    Large collections are compared by hash first, so that only mismatched documents are shuffled.
    """
    document_struct = struct(*schemas.DOCUMENT_FIELDS)
    if should_use_bloom_filter(actual):
        row_hash = unhex(sha2(to_json(document_struct), 256))
        expected_hashes = expected.select("id", row_hash.alias("due"))
        actual_hashes = actual.select("id", row_hash.alias("held"))
        mismatched_ids = materialize(
            expected_hashes.join(actual_hashes, "id", "full")
            .filter(~equal_null("due", "held"))
            .select("id")
        )
        maybe_mismatched = might_contain_key(actual, mismatched_ids, "id")
        expected = expected.filter(maybe_mismatched)
        actual = actual.filter(maybe_mismatched)
    joined_df = expected.select("id", document_struct.alias("expected")).join(
        actual.select("id", document_struct.alias("actual")), "id", "full"
    )
    drift_type = (
        when(isnull("actual"), "missing")
        .when(isnull("expected"), "orphan")
        .otherwise("different")
    )
    diff_fields = (
        expr(f"if(expected.{f} <=> actual.{f}, null, '{f}')")
        for f in sorted(schemas.DOCUMENT_FIELDS)
    )
    return joined_df.filter(~equal_null("expected", "actual")).select(
        "id",
        drift_type.alias("drift"),
        when(drift_type == "different", concat_ws(",", *diff_fields)).alias("fields"),
    )
