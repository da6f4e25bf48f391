"""Searches and changes shuffle only the relevant rows, even when neither side of a join can be broadcast."""

from __future__ import annotations

import hashlib
import json

import pyarrow.parquet as pq
import pytest

from filmlake.analytics.network import influence
from filmlake.functions.lists import crew_credits
from filmlake.jobs.refresh import INDEX, SILVER, incremental_refresh
from filmlake.jobs.serving import query_warehouse
from filmlake.operators.admission import unseen_records
from filmlake.operators.ordering import bitmap_rank
from filmlake.operators.sieve import might_contain_key
from filmlake.operators.star import FILM_TABLES, StarBuilder
from filmlake.plans import changes, ingest, search
from filmlake.plans.staging import create_seeded_lake
from filmlake.runtime import materialize, session_settings
from filmlake.schemas import FILM_FIELDS
from filmlake.search.documents import build_documents, build_catalogue_documents
from filmlake.search.index import _DOCUMENT_PARQUET_OPTIONS
from filmlake.search.matching import deduplicate_queries
from filmlake.search.postings import build_postings
from filmlake.search.ranking import Collection, find_hits
from filmlake.search.relevance import _first_successful_attempt
from filmlake.sources.inputs import read_bronze
from tests.executions import (
    capture_plans,
    capture_scans,
    capture_shuffle_columns,
    capture_shuffle_row_counts,
)
from tests.support import (
    make_change_entry,
    make_bronze_row,
    make_df,
    id_for_title,
    collect_sorted_tuples,
    write_inputs,
)

NUM_FILMS = 12_000
IMPORTS = [
    {
        "line_id": 1,
        "action": "upsert",
        "id": id_for_title("Film 1"),
        "name": "Replaced",
    },
    {"line_id": 2, "action": "upsert", "id": "guest", "name": "Guest"},
    {"line_id": 3, "action": "update", "id": id_for_title("Film 3"), "score": "1"},
    {"line_id": 4, "action": "delete", "id": id_for_title("Film 4")},
]


def make_overview(seq: int) -> str:
    """Generate text that compresses poorly, so the test tables reach a few megabytes."""
    return " ".join(
        hashlib.sha512(f"{seq} {word_index}".encode()).hexdigest()
        for word_index in range(3)
    )


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    films = [
        make_bronze_row(seq, f"Film {seq}", overview=make_overview(seq))
        for seq in range(NUM_FILMS)
    ]
    input_dir = tmp_path_factory.mktemp("catalogue")
    updates = [make_change_entry(1, id_for_title("Film 6"), overview="A storm")]
    return write_inputs(
        input_dir,
        bronze_movies=films,
        document_imports=IMPORTS,
        update_requests=updates,
    )


@pytest.fixture(scope="module")
def documents(spark, data_dir):
    return materialize(build_documents(read_bronze(spark, data_dir)))


@pytest.fixture
def indexed(spark, data_dir, monkeypatch):
    """Yield an indexed lake with size thresholds set so that no table is treated as small."""
    monkeypatch.setattr("filmlake.operators.sieve._LEAST_SIFTED_BYTES", 2**14)
    lake = create_seeded_lake(spark, data_dir, [INDEX])
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield lake


def read_stored_result(spark, query_fn, data_dir):
    """Materialize and return a query's result, asserting that doing so does not shuffle the catalogue."""
    result_df = query_fn(spark, data_dir)
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), capture_shuffle_row_counts(spark) as shuffles:
        materialized_df = materialize(result_df)
    assert max(shuffles) < NUM_FILMS / 10
    return materialized_df


def digest(df) -> tuple:
    return tuple(
        df.selectExpr(
            "count(*)", f"bit_xor(xxhash64({', '.join(sorted(df.columns))}))"
        ).first()
    )


def test_postings_for_term_shared_by_queries_are_shuffled_once(spark, documents):
    collection = Collection.of(documents)
    search_requests = [{"request_id": i, "query_text": f"drama {i}"} for i in range(30)]
    queries_df, _ = deduplicate_queries(
        materialize(make_df(spark, "search_requests", search_requests))
    )
    with capture_shuffle_row_counts(spark) as shuffles:
        hits = collect_sorted_tuples(
            find_hits(collection, queries_df, fuzzy=False), "query_id", "cost", "weight"
        )
    assert hits == [(i, 0, 3 + 5) for i in range(30)] and sum(shuffles) < 2 * NUM_FILMS


def test_index_build_does_not_shuffle_postings(spark, lake, documents):
    with capture_shuffle_row_counts(spark) as shuffles:
        lake.index.replace(documents)
    assert sum(shuffles) - lake.index.terms.read().count() < 1.1 * NUM_FILMS
    assert lake.index.postings.read().count() == build_postings(documents).count()


def test_key_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).selectExpr("int(nullif(id, 7)) AS key")
    keys_df = spark.range(0, 20_000, 7).selectExpr("nullif(id, 7) AS key")
    might_match = might_contain_key(df, keys_df, "key")
    candidates_df = df.filter(might_match)
    assert (
        keys_df.subtract(candidates_df).isEmpty()
        and candidates_df.count() < 1.2 * keys_df.count()
    )
    assert candidates_df.count() + df.filter(~might_match).count() == 20_000
    assert df.filter(might_contain_key(df, keys_df.limit(0), "key")).isEmpty()


def test_document_build_shuffles_only_rows_with_duplicate_ids(spark, data_dir):
    duplicates = [
        make_bronze_row(NUM_FILMS, "Film 1", score=1.0),
        make_bronze_row(-1, "Film 2", score=2.0),
    ]
    films_df = materialize(
        read_bronze(spark, data_dir).unionByName(
            make_df(spark, "bronze_movies", duplicates)
        )
    )
    documents_df = build_catalogue_documents(films_df)
    with capture_shuffle_row_counts(spark) as shuffles:
        actual_digest = digest(documents_df)
    assert max(shuffles) < NUM_FILMS / 10 and actual_digest == digest(
        build_documents(films_df)
    )


def test_dimension_members_are_extracted_in_one_scan(spark, data_dir):
    builder = StarBuilder(read_bronze(spark, data_dir))
    with capture_scans(spark) as scans:
        builder.dimensions("dim_genre", "dim_crew")
    assert (
        sum(scan.rows for scan in scans if "crew" in scan.description.split("]")[0])
        == NUM_FILMS
    )


def test_upsert_lists_unchanged_documents_without_shuffling_them(spark, data_dir):
    outcomes_df = (
        read_stored_result(spark, search.upsert_documents, data_dir)
        .groupBy("outcome")
        .count()
    )
    assert collect_sorted_tuples(outcomes_df, "outcome", "count") == [
        ("inserted", 1),
        ("kept", NUM_FILMS - 1),
        ("replaced", 1),
    ]


def test_deduplication_lists_unique_films_without_shuffling_them(spark, tmp_path):
    films = [
        make_bronze_row(
            seq, f"Film {seq % NUM_FILMS}", overview=make_overview(seq % NUM_FILMS)
        )
        for seq in range(NUM_FILMS + 2)
    ]
    merged_df = read_stored_result(
        spark,
        changes.merge_duplicate_films,
        write_inputs(tmp_path, bronze_movies=films),
    )
    assert dict(merged_df.groupBy("source_rows").count().collect()) == {
        1: NUM_FILMS - 2,
        2: 2,
    }


def test_pagerank_iteration_does_not_shuffle_a_row_per_actor(spark):
    num_actors = 3_000
    ring_df = spark.range(num_actors).selectExpr(
        f"concat(id, ', a, ', (id + 1) % {num_actors}, ', b') AS crew"
    )
    shuffle_totals = []
    for iterations in (1, 4):
        with capture_shuffle_row_counts(spark) as shuffles:
            ranks = [row.influence for row in influence(ring_df, iterations).collect()]
        assert ranks == pytest.approx([1 / num_actors] * num_actors)
        shuffle_totals.append(sum(shuffles))
    assert shuffle_totals[1] - shuffle_totals[0] < num_actors


def test_reading_updated_documents_does_not_shuffle_unchanged_documents(
    spark, data_dir
):
    assert collect_sorted_tuples(
        read_stored_result(spark, search.update_documents, data_dir), "name", "score"
    ) == [("Film 3", 1)]


def test_failed_search_attempts_are_dropped_without_shuffling_them(spark):
    df = spark.range(NUM_FILMS).selectExpr(
        "md5(string(id)) AS id", "id % 2 AS query_id", "id AS attempt", "0 AS typos"
    )
    attempts_df = materialize(df)
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}
    ), capture_shuffle_row_counts(spark) as shuffles:
        assert collect_sorted_tuples(
            _first_successful_attempt(attempts_df), "query_id", "attempt"
        ) == [(0, 0), (1, 1)]
    assert max(shuffles) < NUM_FILMS / 10


def test_change_log_replay_does_not_shuffle_unaffected_rows(spark, data_dir):
    replayed_df = read_stored_result(spark, changes.replay_change_log, data_dir)
    assert replayed_df.count() == NUM_FILMS and collect_sorted_tuples(
        replayed_df.filter("overview = 'A storm'"), "origin_id"
    ) == [(6,)]


def test_bitmap_rank_is_exact_or_returns_none(spark):
    def compute_ranks(seqs):
        df = make_df(spark, "seq bigint", [{"seq": seq} for seq in seqs])
        rank_col = bitmap_rank(df, "seq")
        return None if rank_col is None else dict(df.select("seq", rank_col).collect())

    seqs = [*range(-70, 200), *range(1_000, 140_000, 37)]
    assert compute_ranks(seqs[::-1]) == {seq: rank for rank, seq in enumerate(seqs, 1)}
    assert [
        compute_ranks(unsupported)
        for unsupported in ([], [1, 1, 2], [1, None], [-(2**63), 2**63 - 1])
    ] == [None] * 4


def test_large_index_is_built_from_files_without_shuffling_text(
    spark, lake, documents, monkeypatch
):
    monkeypatch.setitem(_DOCUMENT_PARQUET_OPTIONS, "parquet.block.size", 2**17)
    original_max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    with capture_shuffle_columns(spark) as shuffles:
        lake.index.replace(documents.coalesce(1))
    assert {"term"} in shuffles and not any(
        "overview" in columns for columns in shuffles
    )
    postings_df = lake.index.postings.read()
    assert sum("term_bucket=0" in file for file in postings_df.inputFiles()) > 1
    assert digest(postings_df) == digest(build_postings(documents))
    assert (
        spark.conf.get("spark.sql.files.maxPartitionBytes")
        == original_max_partition_bytes
    )


def test_repeated_load_does_not_shuffle_skipped_records(spark, data_dir):
    records_df = read_bronze(spark, data_dir).withColumnRenamed("seq", "batch_id")
    new_df = unseen_records(
        records_df, records_df.filter("batch_id > 1").select("uuid"), ["batch_id"]
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), capture_shuffle_row_counts(spark) as shuffles:
        assert collect_sorted_tuples(new_df, "name") == [("Film 0",), ("Film 1",)]
    assert max(shuffles) < NUM_FILMS / 10


def test_excluding_deleted_documents_adds_no_postings_shuffle(spark, documents):
    flagged_df = documents.withColumn("is_deleted", documents.name == "Film 1")
    collection = Collection.of(flagged_df)
    search_requests = [{"request_id": i, "query_text": f"drama {i}"} for i in range(3)]
    queries_df, _ = deduplicate_queries(
        materialize(make_df(spark, "search_requests", search_requests))
    )
    shuffle_totals = []
    for target_collection, expected in (
        (collection, [(0,), (1,), (2,)]),
        (collection.without_deleted(), [(0,), (2,)]),
    ):
        with session_settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
        ), capture_shuffle_row_counts(spark) as shuffles:
            assert (
                collect_sorted_tuples(
                    find_hits(target_collection, queries_df, fuzzy=False), "query_id"
                )
                == expected
            )
        shuffle_totals.append(sum(shuffles))
    assert shuffle_totals[1] - shuffle_totals[0] < NUM_FILMS / 10


def test_paginated_warehouse_query_does_not_shuffle_all_actors(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("filmlake.operators.sieve._LEAST_SIFTED_BYTES", 2**14)
    edge_cases = [
        None,
        "",
        ", ",
        ", , ",
        "Ann",
        "Ann, Zoë",
        "Ann, Zoë, Bo",
        "Ann,Bo, ,, Cy, ",
        "Ann, One, Ann, Two",
    ]
    casts = [
        *edge_cases,
        *(
            ", ".join(f"Actor {seq} {i}, Extra" for i in range(100))
            for seq in range(NUM_FILMS // 100)
        ),
    ]
    films = [
        make_bronze_row(seq, f"Film {seq}", crew=cast) for seq, cast in enumerate(casts)
    ]
    lake = create_seeded_lake(
        spark, write_inputs(tmp_path, bronze_movies=films), [SILVER]
    )
    page_df = query_warehouse(
        lake, make_df(spark, "filter_requests", [{"request_id": 1, "page_limit": 10}])
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), capture_shuffle_row_counts(spark) as shuffles:
        crew_by_film = dict(page_df.select("name", "crew").collect())
    assert crew_by_film == dict(
        lake.bronze.read().filter("seq < 10").select("name", crew_credits()).collect()
    )
    assert max(shuffles) < NUM_FILMS / 10
    bridge_ids = collect_sorted_tuples(
        lake.silver["bridge_movie_crew"].read(), "movie_crew_id"
    )
    assert bridge_ids == [(i + 1,) for i in range(NUM_FILMS + 11)]


def test_incremental_refresh_tokenizes_new_text_once(spark, indexed):
    new_df = make_df(
        spark,
        "bronze_movies",
        [make_bronze_row(NUM_FILMS, "Latecomer", overview="A squall")],
    )
    indexed.bronze.append(new_df, NUM_FILMS)
    with capture_plans(spark) as plans:
        incremental_refresh(indexed, [INDEX])
    assert sum("lower(" in plan for plan in plans) == 1
    assert digest(indexed.index.terms.read()) == digest(
        indexed.index.postings.read().select("term").distinct()
    )


def test_postings_stay_sorted_when_buckets_are_written_concurrently(
    spark, lake, documents, monkeypatch
):
    monkeypatch.setitem(_DOCUMENT_PARQUET_OPTIONS, "parquet.block.size", 2**17)
    with capture_plans(spark) as plans:
        lake.index.replace(documents)
    sort_lines = [
        line
        for plan in plans
        for line in plan.splitlines()
        if "term#" in line and "ASC NULLS" in line
    ]
    assert sort_lines and not any("term_bucket" in line for line in sort_lines)
    for file in lake.index.postings.read().inputFiles():
        terms = (
            pq.ParquetFile(file.removeprefix("file://"))
            .read(["term"])["term"]
            .to_pylist()
        )
        assert terms == sorted(terms)


def test_reading_created_records_does_not_shuffle_catalogue(spark, tmp_path):
    films = [make_bronze_row(seq, f"Film {seq}") for seq in range(NUM_FILMS // 5)]
    body = json.dumps(
        [
            dict.fromkeys(FILM_FIELDS, "1") | {"name": name}
            for name in ("First", "Second")
        ]
    )
    input_dir = write_inputs(
        tmp_path, bronze_movies=films, create_requests=[{"request_id": 1, "body": body}]
    )
    created_df = read_stored_result(spark, ingest.create_records, input_dir)
    assert collect_sorted_tuples(created_df, "seq", "name") == [
        (len(films), "First"),
        (len(films) + 1, "Second"),
    ]
