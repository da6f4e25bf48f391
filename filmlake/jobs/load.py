"""Ingest films into bronze from uploaded files, raw record feeds and insert requests.

Loads are idempotent: films whose derived id already exists are skipped. Each job then refreshes the layers
listed in ``refresh``; omitted layers are brought up to date by a later job.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from filmlake import schemas
from filmlake.functions.numbers import finite_or_null
from filmlake.jobs.refresh import LAYERS, incremental_refresh
from filmlake.jobs.reporting import report, run_timestamp
from filmlake.operators import admission, records
from filmlake.operators.cleaning import (
    MissingColumnsError,
    clean_records,
    standardize_columns,
)
from filmlake.operators.extras import as_extras
from filmlake.operators.keyed import lookup
from filmlake.operators.ordering import number_rows
from filmlake.runtime import run_in_parallel, materialize
from filmlake.sources.bulk import OVERLONG
from filmlake.sources.lake import Lake
from filmlake.sources.uploads import Uploads, read_uploads

log = logging.getLogger(__name__)

FILE_ORDER = ("file_id", "file_name")
_FEED_COLUMNS = ("batch_id", "row_id", "sent_at", OVERLONG)


@dataclass(frozen=True)
class LoadResult:
    """Result of a load: the ``added`` records with ``seq`` and source, their ``count``, and any ``refused`` inputs."""

    added: DataFrame
    count: int
    refused: DataFrame | None = None


def register_bronze_table(lake: Lake, path: str) -> None:
    """Register existing Parquet data with the bronze columns as the bronze table, without copying or modifying it.

    Data with other column names is copied with standardized names. It must still have ``seq`` and ``uuid``; use
    `load_batches` for anything else.
    """
    source_df = lake.spark.read.parquet(path)
    if set(schemas.BRONZE_COLUMNS) <= set(source_df.columns):
        lake.bronze.adopt(path)
    elif {"seq", "uuid"} <= set(source_df.columns):
        numeric_cols = {
            field: finite_or_null(col(field)) for field in schemas.NUMBER_FIELDS
        }
        lake.bronze.replace(standardize_columns(source_df).withColumns(numeric_cols))
    else:
        raise MissingColumnsError(
            f"{path} is no stored catalogue: it lacks seq or uuid"
        )


def append_new_records(
    lake: Lake,
    cleaned_df: DataFrame,
    batch_cols: Sequence[str],
    position_col: str,
    *,
    first_only: bool = False,
    now: datetime | None = None,
) -> LoadResult:
    """Append the cleaned records whose derived id is new, ordered by ``batch_cols`` and ``position_col``.

    Records that share a new id within a batch are all appended, unless ``first_only`` is set. Rows that also
    share a position are redeliveries and are deduplicated. ``cleaned_df`` is read several times and should be
    materialized. Nothing is written if there are no new records.
    """
    order_cols = [*batch_cols, position_col]
    last_seq = lake.bronze.snapshot().last_seq
    new_df = admission.unseen_records(
        cleaned_df,
        lake.keys.known_among(cleaned_df),
        order_cols if first_only else batch_cols,
    )
    added_df, count = number_rows(new_df, order_cols, "seq", after=last_seq)
    log.info("%d new records", count)
    if count:
        lake.bronze.append(
            admission.as_bronze_rows(added_df, run_timestamp(now)), last_seq + count
        )
    return LoadResult(added_df, count)


def load_batches(
    lake: Lake,
    feed_df: DataFrame,
    *,
    first_only: bool = False,
    refresh: Sequence[str] = LAYERS,
    now: datetime | None = None,
) -> LoadResult:
    """Load raw records, batched by ``batch_id``. Redelivered rows are deduplicated by ``row_id``.

    Columns outside the film schema are kept as strings. If a batch from `filmlake.sources.bulk.read_csv` has a row
    with more fields than its header, the entire batch is rejected and recorded in the ``refused_batches`` report.
    """
    standardized_df = standardize_columns(feed_df)
    extra_cols = [
        name
        for name in standardized_df.columns
        if name not in (*schemas.BRONZE_COLUMNS, *_FEED_COLUMNS)
    ]
    if extra_cols:
        extras = as_extras(extra_cols).alias("extras")
        standardized_df = standardized_df.select(
            *(name for name in standardized_df.columns if name not in extra_cols),
            extras,
        )
    cleaned_df = materialize(clean_records(standardized_df))
    rejected_df = None
    if OVERLONG in cleaned_df.columns:
        rejected_df = (
            cleaned_df.filter(OVERLONG)
            .groupBy("batch_id")
            .agg(F.count("*").alias("overlong_rows"))
        )
        report(lake, "refused_batches", rejected_df)
        cleaned_df = lookup(cleaned_df, rejected_df, "batch_id", "left_anti")
    result = append_new_records(
        lake, cleaned_df, ["batch_id"], "row_id", first_only=first_only, now=now
    )
    incremental_refresh(lake, refresh, now)
    return replace(result, refused=rejected_df)


def load_files(lake: Lake, folder: str, **options: Any) -> LoadResult:
    """Load the files in a landing folder using `load_uploads`."""
    return load_uploads(lake, read_uploads(lake.spark, folder), **options)


def load_uploads(
    lake: Lake,
    uploads: Uploads,
    *,
    first_only: bool = False,
    refresh: Sequence[str] = LAYERS,
    now: datetime | None = None,
) -> LoadResult:
    """Load records from CSV and JSON files, treating each file as one batch.

    Invalid files do not fail the job. They are recorded with the rejection reason in the ``refused_files`` report.
    """
    files_df = uploads.files
    cleaned_df = materialize(clean_records(uploads.records))
    rejected_df = files_df.filter(col("verdict") != records.OK).select(
        *FILE_ORDER, col("verdict").alias("reason")
    )
    result, _ = run_in_parallel(
        lake.spark,
        lambda: append_new_records(
            lake, cleaned_df, FILE_ORDER, "record_no", first_only=first_only, now=now
        ),
        lambda: report(lake, "refused_files", rejected_df),
    )
    incremental_refresh(lake, refresh, now)
    return replace(result, refused=rejected_df)


def create_records(
    lake: Lake,
    requests_df: DataFrame,
    *,
    refresh: Sequence[str] = LAYERS,
    now: datetime | None = None,
) -> LoadResult:
    """Insert records from JSON requests. An entire request is rejected if any record lacks one of the twelve fields.

    Rejected requests are recorded with the reason in the ``rejected_creates`` report.
    """
    records_df = records.request_records(
        records.check_create_requests(requests_df), keep_empty=True
    )
    validation_df, cleaned_df = records.split_verdicts(
        materialize(clean_records(records_df))
    )
    rejected_df = validation_df.filter(col("verdict") != records.ACCEPTED).select(
        "request_id", col("verdict").alias("reason"), "bad_record", "missing_keys"
    )
    result, _ = run_in_parallel(
        lake.spark,
        lambda: append_new_records(
            lake, cleaned_df, ["request_id"], "record_no", now=now
        ),
        lambda: report(lake, "rejected_creates", rejected_df),
    )
    incremental_refresh(lake, refresh, now)
    return replace(result, refused=rejected_df)
