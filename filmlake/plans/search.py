"""Queries that build, update and search the index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from filmlake.jobs import indexing
from filmlake.jobs.refresh import INDEX, full_refresh
from filmlake.operators.cleaning import renormalize
from filmlake.operators.sieve import bloom_left_join, prefilter_by_key
from filmlake.plans.staging import create_scratch_lake, create_seeded_lake
from filmlake.schemas import DOCUMENT_FIELDS, DOCUMENT_NUMBER_FIELDS
from filmlake.search import documents, imports, postings, ranking
from filmlake.search.ranking import Collection
from filmlake.search.relevance import search_by_relevance
from filmlake.sources.inputs import read_bronze, read_input
from filmlake.sources.lake import Lake


def _build_indexed_lake(spark: SparkSession, data_dir: str) -> Lake:
    return create_seeded_lake(spark, data_dir, [INDEX])


def _load_index_and_requests(
    spark: SparkSession, data_dir: str
) -> tuple[Collection, DataFrame]:
    index = _build_indexed_lake(spark, data_dir).index
    return Collection.stored_in(index), read_input(spark, data_dir, "search_requests")


def _read_import_lines(spark: SparkSession, data_dir: str, action: str) -> DataFrame:
    return read_input(spark, data_dir, "document_imports").filter(
        col("action") == action
    )


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one search document per ID from its latest bronze row."""
    return documents.build_documents(read_bronze(spark, data_dir))


def search_documents_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one search document per bronze ID, using lenient parsing for manually edited rows."""
    return documents.build_lenient_documents(read_bronze(spark, data_dir))


def search_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the index and read back its postings."""
    return _build_indexed_lake(spark, data_dir).index.postings.read()


def rebuild_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the index from renormalized bronze and return each document's lineage and posting counts."""
    lake = create_seeded_lake(spark, data_dir)
    full_refresh(lake, [INDEX])
    lineage = renormalize(lake.bronze.read()).groupBy(col("uuid").alias("id"))
    lineage = lineage.agg(
        F.max("seq").alias("source_seq"), count("*").alias("source_rows")
    )
    indexed_docs = lineage.join(
        lake.index.documents.read().select("id", "name", "release_date"), "id", "right"
    )
    return postings.with_posting_counts(indexed_docs, lake.index.postings.read())


def search_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one page of exact-match hits per request, ranked by field weight."""
    collection, requests = _load_index_and_requests(spark, data_dir)
    hits = ranking.with_films(
        collection, ranking.search(collection, requests, fuzzy=False)
    )
    return hits.select("request_id", "hit_rank", "id", "name", "weight", "total_hits")


def search_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one page of fuzzy hits per request, closest first, with prefix matching on the last word."""
    return ranking.search(*_load_index_and_requests(spark, data_dir))


def search_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one page of full film records per request, matched as in `search_fuzzy`."""
    films = indexing.answer_searches(
        _build_indexed_lake(spark, data_dir),
        read_input(spark, data_dir, "search_requests"),
    )
    return films.select("request_id", "hit_rank", *DOCUMENT_FIELDS)


def search_live_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Soft-delete the requested films, then search the remaining documents as in `search_fuzzy`."""
    lake = _build_indexed_lake(spark, data_dir)
    indexing.mark_deleted(lake, read_input(spark, data_dir, "delete_requests"))
    active_collection = Collection.stored_in(lake.index).without_deleted()
    return ranking.search(
        active_collection, read_input(spark, data_dir, "search_requests")
    )


def search_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute genre, language, country and release year facets over all exact-match hits of each request."""
    return ranking.compute_facets(*_load_index_and_requests(spark, data_dir))


def search_server_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one page of hits per request, using proximity ranking, token dropping and limited typo candidates."""
    return search_by_relevance(*_load_index_and_requests(spark, data_dir))


def conform_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each import line's validation status and typed values, and write rejected lines to a report."""
    validated = indexing.check_lines(
        create_scratch_lake(spark), read_input(spark, data_dir, "document_imports")
    )
    return validated.select(
        "line_id",
        "id",
        "verdict",
        *DOCUMENT_NUMBER_FIELDS,
        "is_deleted",
        "dropped_values",
    )


def assign_fallback_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the upserted documents, assigning a random ID where it is missing, and return each line's ID."""
    lake = create_scratch_lake(spark)
    lines = indexing.identify_lines(_read_import_lines(spark, data_dir, imports.UPSERT))
    indexing.import_documents(lake, lines)
    indexed_lines = lines.join(lake.index.documents.read().select("id"), "id")
    return indexed_lines.select("line_id", "given_id", "assigned", "id", "name")


def upsert_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the upsert lines and return all documents, labeled as kept, replaced or inserted."""
    lake = _build_indexed_lake(spark, data_dir)
    outcomes = indexing.import_documents(
        lake, _read_import_lines(spark, data_dir, imports.UPSERT)
    )
    outcome = (
        when(col("existed"), "replaced")
        .when(~col("existed"), "inserted")
        .otherwise("kept")
    )
    joined = bloom_left_join(
        lake.index.documents.read(),
        outcomes.select("id", "existed", "last_line_id"),
        "id",
    )
    return joined.select(
        "id",
        outcome.alias("outcome"),
        col("last_line_id").alias("line_id"),
        *DOCUMENT_FIELDS,
    )


def update_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the update lines and return each target ID with its stored document, if one exists."""
    lake = _build_indexed_lake(spark, data_dir)
    outcomes = indexing.import_documents(
        lake, _read_import_lines(spark, data_dir, imports.UPDATE)
    )
    targets = outcomes.select("id", "line_count", col("existed").alias("succeeded"))
    return targets.join(
        prefilter_by_key(lake.index.documents.read(), targets, "id"), "id", "left"
    )


def delete_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the delete lines and return the vocabulary of the remaining index."""
    lake = _build_indexed_lake(spark, data_dir)
    indexing.import_documents(lake, _read_import_lines(spark, data_dir, imports.DELETE))
    return postings.build_vocabulary(lake.index.postings.read())


def soft_delete_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Soft-delete the requested films and return every document with its ``is_deleted`` flag."""
    lake = _build_indexed_lake(spark, data_dir)
    indexing.mark_deleted(lake, read_input(spark, data_dir, "delete_requests"))
    return lake.index.documents.read().select(
        "id", "name", "release_date", "revenue", "is_deleted"
    )


def index_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all import lines and return the IDs for which the index has drifted from bronze."""
    lake = _build_indexed_lake(spark, data_dir)
    indexing.import_documents(lake, read_input(spark, data_dir, "document_imports"))
    return indexing.audit_index(lake)
