"""Tests for search matching, ranking and direct index updates."""

from __future__ import annotations

import random
import uuid

import pytest

from filmlake import Lake
from filmlake.plans.search import assign_fallback_ids
from filmlake.search.documents import build_documents
from filmlake.search.matching import find_fuzzy_matches
from filmlake.search.postings import FIELD_WEIGHTS, WEIGHTS_WITH_STATUS, build_postings
from filmlake.search.ranking import Collection, search
from filmlake.search.relevance import search_by_relevance
from tests import awkward
from tests.support import (
    assert_same_rows,
    make_bronze_row,
    make_df,
    collect_rows,
    collect_sorted_tuples,
    write_inputs,
)

FILMS = [
    make_bronze_row(1, "Alpha", overview="A boxer returns again"),
    make_bronze_row(
        2,
        "Beta",
        overview="Two boxers open a bakery",
        genre="Comedy",
        status="Rumoured",
    ),
    make_bronze_row(3, "Gamma", overview="Alpha wolves at home"),
]


def make_collection(spark, films, weights=FIELD_WEIGHTS) -> Collection:
    return Collection.of(
        build_documents(make_df(spark, "bronze_movies", films)), weights
    )


def collect_hits(
    collection: Collection, search_fn, queries, *columns: str, **options
) -> dict[str, list[tuple]]:
    """Return each query's hits in rank order, as tuples of the film name and the given columns."""
    requests = [
        {"request_id": request_id, "query_text": query}
        for request_id, query in enumerate(queries)
    ]
    hits = search_fn(
        collection,
        make_df(collection.documents.sparkSession, "search_requests", requests),
        **options,
    )
    named_hits = hits.drop("name").join(collection.documents.select("id", "name"), "id")
    rows = collect_sorted_tuples(named_hits, "request_id", "hit_rank", "name", *columns)
    return {
        query: [row[2:] for row in rows if row[0] == request_id]
        for request_id, query in enumerate(queries)
    }


def edit_distance(word: str, term: str) -> int:
    row = list(range(len(term) + 1))
    for word_char in word:
        prev_row, row = row, [row[0] + 1]
        for index, term_char in enumerate(term):
            row.append(
                min(
                    prev_row[index] + (word_char != term_char),
                    prev_row[index + 1] + 1,
                    row[index] + 1,
                )
            )
    return row[-1]


def test_fuzzy_matching_agrees_with_brute_force(spark):
    rng = random.Random(9)
    vocabulary = sorted(
        {"".join(rng.choices("abé𝔞", k=rng.randrange(1, 10))) for _ in range(2_000)}
    )
    words = [
        {"word": word, "is_last": rng.random() < 0.5}
        for word in rng.sample(vocabulary, 80)
    ]
    matches = find_fuzzy_matches(
        make_df(spark, "word string, is_last boolean", words),
        make_df(spark, "term string", [{"term": term} for term in vocabulary]),
    )

    expected = []
    for word, is_last in (row.values() for row in words):
        for term in vocabulary:
            if term == word or (is_last and term.startswith(word)):
                expected.append((word, term, int(term != word)))
            elif (distance := edit_distance(word, term)) <= (len(word) >= 4) + (
                len(word) >= 7
            ):
                expected.append((word, term, 1 + distance))
    assert {cost for *_, cost in expected} == {0, 1, 2, 3}
    assert collect_sorted_tuples(matches, "word", "term", "cost") == sorted(expected)


@pytest.mark.parametrize("pushed_terms", [1, 5_000])
def test_ranking_by_cost_then_weight(spark, monkeypatch, pushed_terms):
    monkeypatch.setattr("filmlake.operators.keyed.MAX_PUSHED_VALUES", pushed_terms)
    expected = {
        "alpha": [("Alpha", 0, 5), ("Gamma", 0, 4)],
        "boxer": [("Alpha", 0, 4), ("Beta", 1, 4)],
        "bakary": [("Beta", 2, 4)],
        "drama home": [("Gamma", 0, 7)],
        "rumoured": [],
        "*": [
            (row["name"], 0, 0) for row in sorted(FILMS, key=lambda row: row["uuid"])
        ],
    }
    assert (
        collect_hits(make_collection(spark, FILMS), search, expected, "cost", "weight")
        == expected
    )


def test_searchable_fields_are_configurable(spark):
    collection = make_collection(spark, FILMS, {"name": 9, "status": 1})
    expected = {"rumoured beta": [("Beta", 10)], "boxer": []}
    assert collect_hits(collection, search, expected, "weight", fuzzy=False) == expected


def test_relevance_ranks_by_term_proximity_and_progressively_relaxes_query(spark):
    films = [
        make_bronze_row(1, "Apart", overview="river and then at last night"),
        make_bronze_row(2, "Near", overview="night falls and a river at night"),
        make_bronze_row(3, "Night River"),
        make_bronze_row(4, "Night River Two"),
        make_bronze_row(5, "River", overview="night"),
        make_bronze_row(6, "Rivet"),
    ]
    hits = collect_hits(
        make_collection(spark, films),
        search_by_relevance,
        ["night river", "rivet", "apatt", "apart zzz", "zzz apart", "zzz"],
        "dropped_words",
        "typos",
        "gap",
    )
    assert [(name, gap) for name, *_, gap in hits.pop("night river")] == [
        ("Night River", 0),
        ("Night River Two", 0),
        ("Near", 1),
        ("Apart", 4),
        ("River", None),
    ]
    assert hits == {
        "rivet": [("Rivet", 0, 0, 0)],
        "apatt": [("Apart", 0, 1, 0)],
        "apart zzz": [("Apart", 1, 0, 0)],
        "zzz apart": [("Apart", 1, 0, 0)],
        "zzz": [],
    }


@pytest.mark.parametrize(
    ("alternatives", "names"),
    [(2, {"Starc", "Stard"}), (None, {"Starb", "Starc", "Stard"})],
)
def test_relevance_expands_prefix_to_most_frequent_terms(spark, alternatives, names):
    titles = ["Starb", "Starc", "Starc", "Stard", "Stard"]
    films = [
        make_bronze_row(seq, title, orig_title=str(seq))
        for seq, title in enumerate(titles)
    ]
    hits = collect_hits(
        make_collection(spark, films),
        search_by_relevance,
        ["sta"],
        alternatives=alternatives,
    )
    assert {name for (name,) in hits["sta"]} == names


def test_import_lines_without_id_get_unique_random_uuids(spark, tmp_path):
    lines = awkward.IMPORTS + [line for line in awkward.IMPORTS if not line["id"]]
    result = assign_fallback_ids(spark, write_inputs(tmp_path, document_imports=lines))
    rows = collect_rows(result)

    assert collect_sorted_tuples(result, "line_id", "given_id") == [
        (3, "new"),
        (8, awkward.GAMMA),
        (9, None),
        (10, None),
    ]
    assert all(row["assigned"] == (row["id"] != row["given_id"]) for row in rows)
    generated_ids = {row["id"] for row in rows if row["assigned"]}
    assert len(generated_ids) == 2 and all(
        str(uuid.UUID(doc_id, version=4)) == doc_id for doc_id in generated_ids
    )
    assert_same_rows(result.select("*"), rows)


def test_stored_index_with_status_ranks_by_its_six_field_weights(spark, lake):
    films = [
        make_bronze_row(1, "Planned Escape", status="Released"),
        make_bronze_row(2, "Escape", status="Planned"),
        make_bronze_row(3, "Harbour", status="Planned", overview="An escape"),
        make_bronze_row(4, "Escapade", status=None),
    ]
    lake_with_status = Lake(spark, lake.root, search_weights=WEIGHTS_WITH_STATUS)
    lake_with_status.index.replace(
        build_documents(make_df(spark, "bronze_movies", films))
    )
    requests = [
        {"request_id": 1, "query_text": "planned escape"},
        {"request_id": 2, "query_text": " UNKNOWN escap"},
    ]
    hits = search(
        Collection.stored_in(lake.index), make_df(spark, "search_requests", requests)
    )
    assert collect_sorted_tuples(
        hits, "request_id", "hit_rank", "id", "cost", "weight"
    ) == [
        (1, 1, films[0]["uuid"], 0, 6 + 6),
        (1, 2, films[1]["uuid"], 0, 1 + 6),
        (1, 3, films[2]["uuid"], 0, 1 + 5),
        (2, 1, films[3]["uuid"], 1, 1 + 6),
    ]
