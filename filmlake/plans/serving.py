"""Queries that serve read requests and export the catalogue."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from filmlake.jobs.change import delete_records, update_records
from filmlake.jobs.indexing import export_films
from filmlake.jobs.load import load_batches
from filmlake.jobs.refresh import KEYS, SILVER, incremental_refresh
from filmlake.jobs.serving import look_up, query_warehouse
from filmlake.operators import serving
from filmlake.operators.filtering import filter_films
from filmlake.plans.staging import (
    FailingTableSet,
    InjectedWriteError,
    create_seeded_lake,
)
from filmlake.runtime import scratch_path
from filmlake.search.documents import build_documents
from filmlake.sources.inputs import read_bronze, read_input
from filmlake.sources.lake import Lake

_LOOKUP_COLUMNS = ("seq", "uuid", "name", "orig_title", "date_x", "score", "revenue")


def lookup_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up bronze records by ID if the requested identifier is a UUID, and by exact title otherwise."""
    bronze = read_bronze(spark, data_dir).select(*_LOOKUP_COLUMNS)
    results = serving.find_records(
        bronze, read_input(spark, data_dir, "lookup_requests")
    )
    return results.select("*", "record.*").drop("record")


def lookup_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw feed, apply the updates, then serve the `lookup_records` requests via the refreshed key tables."""
    lake = create_seeded_lake(spark, data_dir, [KEYS])
    load_batches(lake, read_input(spark, data_dir, "raw_movies"), refresh=[KEYS])
    update_records(lake, read_input(spark, data_dir, "update_requests"), refresh=[KEYS])
    results = look_up(lake, read_input(spark, data_dir, "lookup_requests"))
    return results.select("*", *(f"record.{name}" for name in _LOOKUP_COLUMNS)).drop(
        "record"
    )


def page_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested pages of bronze in ``seq`` order, with total record and page counts."""
    bronze = read_bronze(spark, data_dir).select("seq", "uuid", "name")
    pages = serving.page_records(bronze, read_input(spark, data_dir, "page_requests"))
    return pages.select("*", "record.*").drop("record")


def filter_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one page of films per request, with optional filters on market, score and release date."""
    return filter_films(
        read_bronze(spark, data_dir), read_input(spark, data_dir, "filter_requests")
    )


def serve_stored_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve filter requests from the stored star schema after a ``failed`` rebuild and again once it is ``rebuilt``.

    The deletes are committed to bronze, but the rebuild fails on the fact table, so the first results still include
    the deleted films.
    """
    lake = create_seeded_lake(spark, data_dir, [SILVER])
    requests = read_input(spark, data_dir, "filter_requests")

    def serve_requests(stage: str) -> DataFrame:
        return query_warehouse(lake, requests).select(lit(stage).alias("stage"), "*")

    failing_lake = Lake(spark, lake.root)
    failing_lake.silver = FailingTableSet(lake.silver, refused="fact_movie_performance")
    with suppress(InjectedWriteError):
        delete_records(
            failing_lake,
            read_input(spark, data_dir, "delete_requests"),
            refresh=[SILVER],
        )
    after_failure = serve_requests("failed")
    incremental_refresh(lake, [SILVER])
    return after_failure.union(serve_requests("rebuilt"))


def export_movies_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalogue as JSON Lines, and return each line with its film's profit."""
    return export_films(
        build_documents(read_bronze(spark, data_dir)), scratch_path(spark, "export")
    )
