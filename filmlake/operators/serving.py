"""Catalogue read queries. Each function processes a whole DataFrame of requests in one pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode_outer,
    expr,
    isnotnull,
    isnull,
    lit,
    sequence,
    stack,
    struct,
    when,
)

from filmlake.functions.identity import normal_id
from filmlake.operators.keyed import (
    SMALL_KEY_SET_SIZE,
    collect_pushdown_values,
    pushdown_predicate,
    lookup,
    shared_keys,
    union_all,
)
from filmlake.operators.ordering import ArrivalOrder, range_of

DEFAULT_PAGE_SIZE = 10
MAX_PAGE_SIZE = 100


def has_valid_paging() -> Column:
    """Check that page_limit is at least 1 and page_offset is non-negative. Nulls are valid and use the defaults."""
    return expr("(page_limit < 1 OR page_offset < 0) IS NOT TRUE")


def valid_pages(requests: DataFrame) -> DataFrame:
    """Convert page_offset and page_limit to ``skip`` and ``take``, dropping requests with invalid values."""
    skip = coalesce("page_offset", lit(0)).cast("bigint")
    take = coalesce("page_limit", lit(DEFAULT_PAGE_SIZE)).cast("bigint")
    valid_requests = requests.filter(has_valid_paging()).withColumns(
        {"skip": skip, "take": take}
    )
    return valid_requests.drop("page_offset", "page_limit")


def requested_keys(requests: DataFrame) -> DataFrame:
    """Return each distinct identifier with its request_count, lookup column (``matched_by``) and lookup ``key``."""
    requested = requests.filter(isnotnull("identifier")).groupBy("identifier")
    requested = requested.agg(count("*").alias("request_count")).withColumn(
        "normal", normal_id("identifier")
    )
    matched_by = when(isnull("normal"), "name").otherwise("uuid").alias("matched_by")
    return requested.select(
        "identifier",
        matched_by,
        "request_count",
        coalesce("normal", "identifier").alias("key"),
    )


def find_records(bronze: DataFrame, requests: DataFrame) -> DataFrame:
    """Look up bronze rows for each distinct identifier: by id if it is a valid id, otherwise by exact title.

    Returns identifier, matched_by, request_count and ``record``, which is null if nothing matches.
    """
    requested = requested_keys(requests)
    join_keys = ["matched_by", "key"]
    key_values = collect_pushdown_values(requested, "key", SMALL_KEY_SET_SIZE)
    stacked_keys = stack(lit(2), lit("uuid"), "uuid", lit("name"), "name").alias(
        *join_keys
    )
    stored = bronze.filter(
        pushdown_predicate("uuid", key_values) | pushdown_predicate("name", key_values)
    )
    stored = stored.select(struct("*").alias("record"), stacked_keys)
    # Union an inner join with the unmatched requests, because an outer join could not broadcast the requests.
    unmatched = requested.join(
        shared_keys(stored, requested, *join_keys), join_keys, "left_anti"
    )
    return union_all([lookup(stored, requested, join_keys), unmatched]).select(
        "identifier", "matched_by", "request_count", "record"
    )


def page_records(bronze: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each valid request's page of bronze in arrival order, with totals, ``row_no`` and ``record``.

    A page past the end still returns one row with the totals. Rows are counted per ``seq`` range, and only
    ranges that contain a requested row are read and sorted.
    """
    order = ArrivalOrder(bronze)
    offsets = order.measure()["rows"]
    pages = requests.select(
        "request_id",
        coalesce("page", lit(1)).alias("page"),
        coalesce("page_size", lit(DEFAULT_PAGE_SIZE)).alias("page_size"),
        lit(offsets[-1]).cast("bigint").alias("total_records"),
    ).filter(f"page >= 1 AND page_size BETWEEN 1 AND {MAX_PAGE_SIZE}")
    pages = pages.withColumn(
        "total_pages", expr("(total_records + page_size - 1) div page_size")
    )
    first = expr("(page - 1L) * page_size + 1")
    last = expr("least(1L * page * page_size, total_records)")
    requested = pages.withColumn(
        "row_no", explode_outer(when(first <= last, sequence(first, last)))
    )

    ranges = (
        requested.dropna(subset="row_no")
        .agg(collect_set(range_of(col("row_no"), offsets[1:])))
        .first()[0]
    )
    records = bronze.filter(order.in_ranges(ranges)).select(
        "seq", order.range, struct("*").alias("record")
    )
    return lookup(
        requested,
        records.select(order.position().alias("row_no"), "record"),
        "row_no",
        "left",
    )
