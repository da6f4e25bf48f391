"""Queries that read, clean, validate and load incoming films."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from filmlake.functions.numbers import to_number
from filmlake.jobs import load
from filmlake.jobs.refresh import INDEX
from filmlake.operators import admission, cleaning, records
from filmlake.operators.extras import extra_cells
from filmlake.operators.keyed import last_per_key
from filmlake.plans.staging import (
    SERVING_LAYERS,
    prepare_lake_and_uploads,
    stage_uploads,
    read_repartitioned_bronze,
    create_seeded_lake,
)
from filmlake.runtime import repartition_if_needed
from filmlake.schemas import FILM_FIELDS, NUMBER_FIELDS
from filmlake.sources.inputs import read_bronze, read_input
from filmlake.sources.lake import Lake
from filmlake.sources.uploads import read_uploads


def check_uploaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file type, validation status and record count of each upload."""
    files = records.check_uploads(read_input(spark, data_dir, "upload_files"))
    return files.selectExpr("file_id", "file_type", "verdict AS status", "records")


def _read_uploaded_records(
    spark: SparkSession, data_dir: str, file_type: str
) -> DataFrame:
    rows = read_uploads(spark, stage_uploads(spark, data_dir), [file_type]).records
    return rows.select("file_id", "record_no", *FILM_FIELDS)


def read_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all valid CSV uploads as raw strings, using each file's own header."""
    return _read_uploaded_records(spark, data_dir, "csv")


def read_json_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all valid JSON uploads, parsing numeric fields and leaving text uncleaned."""
    return _read_uploaded_records(spark, data_dir, "json").withColumns(
        {c: to_number(c) for c in NUMBER_FIELDS}
    )


def clean_raw_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the raw feed to the bronze format, with one row per distinct ``row_id``."""
    return cleaning.clean_feed(read_input(spark, data_dir, "raw_movies")).select(
        "row_id", "uuid", *FILM_FIELDS
    )


def renormalize_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reapply the cleaning rules to bronze and flag rows whose ID or text changed."""
    normalized = cleaning.renormalize(read_repartitioned_bronze(spark, data_dir))
    flags = "uuid != _stored_uuid AS id_changed", "_text_changed AS text_changed"
    return normalized.selectExpr("seq", "uuid", *FILM_FIELDS, "created_at", *flags)


def skip_existing_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each feed row would be loaded or skipped based on its title, and whether its UUID exists."""
    feed = cleaning.clean_feed(read_input(spark, data_dir, "raw_movies")).select(
        "row_id", "name", "uuid"
    )
    return admission.apply_title_rule(feed, read_bronze(spark, data_dir)).select(
        "row_id", "name", "uuid", "outcome", "identity_known"
    )


def validate_create_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each insert request's validation status, with the first incomplete record and its missing keys."""
    validated = records.check_create_requests(
        repartition_if_needed(
            read_input(spark, data_dir, "create_requests"), "request_id"
        )
    )
    return validated.selectExpr(
        "request_id", "verdict AS status", "records", "bad_record", "missing_keys"
    )


def _read_added_rows(
    lake: Lake, load_result: load.LoadResult, *lineage_cols: str
) -> DataFrame:
    """Read the inserted rows back from bronze and attach their lineage columns."""
    bronze = lake.bronze.snapshot()
    appended = bronze.read().filter(f"seq > {bronze.last_seq - load_result.count}")
    joined = load_result.added.select("seq", *lineage_cols).join(
        appended.select("seq", "uuid", *FILM_FIELDS), "seq"
    )
    return joined.select(*lineage_cols, "seq", "uuid", *FILM_FIELDS)


def seed_files_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploads into bronze and return the inserted rows."""
    lake, uploads = prepare_lake_and_uploads(spark, data_dir)
    return _read_added_rows(
        lake, load.load_uploads(lake, uploads, refresh=()), "file_id", "record_no"
    )


def append_extra_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploads and return the values of the columns added to bronze by schema evolution."""
    lake, uploads = prepare_lake_and_uploads(spark, data_dir)
    lineage = load.load_uploads(lake, uploads, refresh=()).added.select(
        "seq", "file_id", "record_no"
    )
    return lineage.join(extra_cells(lake.bronze.read()), "seq").drop("seq")


def ingest_raw_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the backlog of raw batches into bronze and return the inserted rows."""
    lake = create_seeded_lake(spark, data_dir)
    load_result = load.load_batches(
        lake, read_input(spark, data_dir, "raw_movies"), refresh=()
    )
    return _read_added_rows(lake, load_result, "row_id", "batch_id")


def create_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the insert requests, refresh all layers, and return the inserted rows."""
    lake = create_seeded_lake(spark, data_dir, [INDEX])
    load_result = load.create_records(
        lake, read_input(spark, data_dir, "create_requests"), refresh=SERVING_LAYERS
    )
    return _read_added_rows(lake, load_result, "request_id", "record_no")


def index_only_inserted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the insert requests and return the newly indexed documents with their lineage columns."""
    lake = create_seeded_lake(spark, data_dir, [INDEX])
    existing_docs = lake.index.documents.read()
    load_result = load.create_records(
        lake, read_input(spark, data_dir, "create_requests"), refresh=[INDEX]
    )
    lineage = load_result.added.select(
        col("uuid").alias("id"), "seq", "request_id", "record_no"
    )
    new_docs = lake.index.documents.read().join(existing_docs, "id", "left_anti")
    return last_per_key(lineage, "id", "seq").drop("seq").join(new_docs, "id", "right")
