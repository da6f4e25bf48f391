"""Build request DataFrames from Python values, for callers with a single request rather than a table of them."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from filmlake import schemas
from filmlake.operators.serving import MAX_PAGE_SIZE

Records = Mapping[str, Any] | Sequence[Mapping[str, Any]]


def _build_request(
    spark: SparkSession, table_name: str, entries: Sequence[Mapping[str, Any]]
) -> DataFrame:
    common_fields = {"request_id": 1, "received_at": datetime.now(timezone.utc)}
    rows = [
        {**common_fields, "ordinal": ordinal, **entry}
        for ordinal, entry in enumerate(entries, start=1)
    ]
    # The limit drops no rows; it only gives the optimizer a row count estimate.
    return spark.createDataFrame(rows, schemas.INPUTS[table_name]).limit(len(rows))


def _check_range(
    name: str, value: int | None, min_value: int, max_value: int = 2**31 - 1
) -> int | None:
    if value is not None and not min_value <= value <= max_value:
        raise ValueError(
            f"The {name} must lie between {min_value} and {max_value}, not {value}"
        )
    return value


def _validate_paging(limit: int | None, offset: int | None) -> dict[str, int | None]:
    return {
        "page_limit": _check_range("limit", limit, 1),
        "page_offset": _check_range("offset", offset, 0),
    }


def create_request(spark: SparkSession, records: Records) -> DataFrame:
    """Build a request to insert one record or a list of records."""
    return _build_request(
        spark, "create_requests", [{"body": json.dumps(records, default=str)}]
    )


def update_request(spark: SparkSession, updates: Records) -> DataFrame:
    """Build a request to apply one update or a list of updates, each with a ``uuid`` and the fields to set."""

    def build_entry(update: Mapping[str, Any]) -> dict[str, Any]:
        patch = {
            field: None if value is None else str(value)
            for field, value in update.items()
        }
        return {"uuid": patch.pop("uuid", None), "patch": list(patch.items())}

    update_list = [updates] if isinstance(updates, Mapping) else updates
    return _build_request(
        spark, "update_requests", [build_entry(update) for update in update_list]
    )


def delete_request(spark: SparkSession, ids: str | Sequence[str]) -> DataFrame:
    """Build a request to delete one id or a list of ids."""
    id_list = [ids] if isinstance(ids, str) else ids
    return _build_request(
        spark, "delete_requests", [{"uuid": record_id} for record_id in id_list]
    )


def lookup_request(spark: SparkSession, identifier: str) -> DataFrame:
    """Build a request to look up records by id or title."""
    return _build_request(spark, "lookup_requests", [{"identifier": identifier}])


def page_request(
    spark: SparkSession, page: int | None = None, page_size: int | None = None
) -> DataFrame:
    """Build a request for one page of bronze records."""
    entry = {
        "page": _check_range("page", page, 1),
        "page_size": _check_range("size", page_size, 1, MAX_PAGE_SIZE),
    }
    return _build_request(spark, "page_requests", [entry])


def search_request(
    spark: SparkSession,
    query_text: str,
    limit: int | None = None,
    offset: int | None = None,
) -> DataFrame:
    """Build a request for one page of search results."""
    return _build_request(
        spark,
        "search_requests",
        [{"query_text": query_text, **_validate_paging(limit, offset)}],
    )


def filter_request(
    spark: SparkSession,
    limit: int | None = None,
    offset: int | None = None,
    **filters: Any,
) -> DataFrame:
    """Build a request to filter films by any of country, language, min_score, start_date and end_date."""
    unknown_filters = filters.keys() - {
        "country",
        "language",
        "min_score",
        "start_date",
        "end_date",
    }
    if unknown_filters:
        raise TypeError(f"Unknown filters: {', '.join(sorted(unknown_filters))}")
    if filters.get("min_score") is not None:
        filters["min_score"] = float(filters["min_score"])
    return _build_request(
        spark, "filter_requests", [filters | _validate_paging(limit, offset)]
    )
