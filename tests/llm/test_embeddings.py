"""Tests for embedding deduplication and nearest-neighbour search against a brute-force baseline."""

from __future__ import annotations

from collections import defaultdict

import duckdb
import numpy as np
import pytest

from filmlake.llm import embedding_dedup, queries, queries_sql
from filmlake.llm.neighbours import (
    RandomProjectionForest,
    NeighbourIndex,
    find_top_k_neighbours,
)
from tests.llm.support import (
    reference_connected_components,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_tuples, write_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"
INVALID_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("inf"), 1.0],
]
WRONG_DIMENSION_VECTOR = [1.0, 0.0, 0.0]


def make_clustered_vectors(count: int, dimensions: int, noise: float) -> np.ndarray:
    """Generate vectors of varying norm in 40 clusters, one holding a third of them. Some are exact duplicates."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, dimensions))
    vectors = centres[np.where(np.arange(count) % 3, rng.integers(40, size=count), 0)]
    vectors = (vectors + rng.normal(0, noise, vectors.shape)) * rng.uniform(
        0.5, 2, (count, 1)
    )
    vectors[-40:] = vectors[0]
    return vectors.astype(np.float32).astype(float)


@pytest.mark.parametrize("tile_rows", [16, 4096])
def test_near_duplicates_match_brute_force(spark, tile_rows):
    vectors = make_clustered_vectors(900, 40, 0.15)
    labels = np.arange(900) % 2
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(900, dtype=bool)
    )
    components = reference_connected_components(
        range(900), zip(*map(np.ndarray.tolist, np.nonzero(adjacency)))
    )
    df = spark.createDataFrame(
        list(zip(range(900), vectors.tolist(), labels.tolist())), EMBEDDINGS_SCHEMA
    )
    actual = embedding_dedup.find_near_duplicates(
        df, 0.98, label_column="label", tile_rows=tile_rows
    )
    expected = [
        (
            vec_id,
            adjacency[vec_id].sum(),
            components[vec_id],
            components[vec_id] == vec_id,
        )
        for vec_id in range(900)
    ]
    assert (
        collect_sorted_tuples(actual, "vec_id", "n_links", "component_id", "kept")
        == expected
    )


def test_dedup_query_matches_reference_sql(spark, data_dir, tmp_path):
    rows = read_table_rows(data_dir, "embeddings")
    perturbed = [
        [value + 0.012 * (-1) ** i for i, value in enumerate(row["embedding"])]
        for row in rows[:60]
    ]
    rows += [
        row | {"vec_id": -1 - row["vec_id"], "embedding": vector}
        for row, vector in zip(rows, perturbed)
    ]
    with duckdb.connect() as connection:
        connection.read_parquet(
            write_rows(tmp_path / "embeddings.parquet", EMBEDDINGS_SCHEMA, rows)
        ).create_view("embeddings")
        expected = (
            connection.sql(queries_sql.EMBEDDING_COMPONENTS)
            .to_arrow_table()
            .to_pylist()
        )
    assert sum(not row["kept"] for row in expected) >= 60
    assert_same_rows(queries.deduplicate_embeddings(spark, str(tmp_path)), expected)


def test_cosine_threshold_is_inclusive_and_invalid_vectors_never_match(spark):
    valid_rows = [
        (1, [1.0, 0.0], 0),
        (2, [3.0, 4.0], 0),
        (3, [1.0, 0.0], None),
        (4, [1.0, 0.0], None),
        (5, [1.0, 0.0], 1),
    ]
    rows = [
        *valid_rows,
        valid_rows[-1],
        (None, [1.0, 0.0], 0),
        *((10 + n, vector, 0) for n, vector in enumerate(INVALID_VECTORS * 2)),
    ]
    rows = with_conflicting_columns(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA), "vector", "n_links", "kept"
    )
    actual = embedding_dedup.find_near_duplicates(rows, 0.6, label_column="label")
    actual = collect_sorted_tuples(actual, "vec_id", "n_links", "component_id")
    assert actual[:7] == [
        (None, 0, None),
        (1, 1, 1),
        (2, 1, 1),
        (3, 0, 3),
        (4, 0, 4),
        (5, 1, 5),
        (5, 1, 5),
    ]
    assert actual[7:] == [
        (vec_id, 0, vec_id) for vec_id in range(10, 10 + 2 * len(INVALID_VECTORS))
    ]


@pytest.mark.parametrize("tile_rows", [2, 4096])
def test_vectors_of_less_common_dimension_match_each_other(spark, tile_rows):
    vectors_2d = [[1.0, 0.0], [0.0, 1.0], [-1.0, 0.0], [0.0, -1.0], [1.0, 1.0]]
    vectors = [
        *vectors_2d,
        WRONG_DIMENSION_VECTOR,
        WRONG_DIMENSION_VECTOR,
        [2.0, 0.1, 0.0],
        [0.0, 0.0, 1.0],
        [3.0],
        [5.0],
    ]
    df = spark.createDataFrame(
        [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors)],
        EMBEDDINGS_SCHEMA,
    )
    actual = embedding_dedup.find_near_duplicates(
        df, 0.98, label_column="label", tile_rows=tile_rows
    )
    expected_other_dims = [
        (5, 2, 5),
        (6, 2, 5),
        (7, 2, 5),
        (8, 0, 8),
        (9, 1, 9),
        (10, 1, 9),
    ]
    assert (
        collect_sorted_tuples(actual, "vec_id", "n_links", "component_id")
        == [(vec_id, 0, vec_id) for vec_id in range(5)] + expected_other_dims
    )


def compute_recall(
    results: list[tuple],
    ids: np.ndarray,
    vectors: np.ndarray,
    query_ids: list[int],
    k: int,
) -> float:
    """Return recall@k for (query_id, rank, id, score) rows, asserting that scores are exact and correctly ranked."""
    neighbours_by_query = defaultdict(list)
    index_by_id = {vec_id: i for i, vec_id in enumerate(ids)}
    hits = 0
    for query_id, *result in results:
        neighbours_by_query[query_id].append(result)
    assert list(neighbours_by_query) == query_ids
    for query_id, result in neighbours_by_query.items():
        scores = (vectors * vectors[index_by_id[query_id]]).sum(axis=1)
        assert [rank for rank, _, _ in result] == list(range(1, k + 1))
        assert [score for _, _, score in result] == pytest.approx(
            [scores[index_by_id[vec_id]] for _, vec_id, _ in result], 1e-12
        )
        assert result == sorted(result, key=lambda row: (-row[2], row[1]))
        true_neighbours = [
            vec_id for vec_id in ids[np.lexsort((ids, -scores))] if vec_id != query_id
        ][:k]
        hits += len(set(true_neighbours) & {vec_id for _, vec_id, _ in result})
    return hits / (k * len(query_ids))


def test_neighbour_query_meets_target_recall(spark, data_root):
    rows = read_table_rows(str(data_root / "sf0.1"), "embeddings")
    ids = np.array([row["vec_id"] for row in rows])
    vectors = np.array([row["embedding"] for row in rows])
    actual = queries.find_nearest_neighbours(spark, str(data_root / "sf0.1"))
    actual = collect_sorted_tuples(actual, "query_id", "rank", "vec_id", "score")
    assert (
        compute_recall(actual, ids, vectors, sorted(ids[ids % 20 == 0].tolist()), 20)
        >= 0.9
    )


def test_neighbour_query_searches_only_vectors_of_same_dimension(spark, tmp_path):
    spaces = {
        range(60): make_clustered_vectors(60, 8, 0.4),
        range(60, 100): make_clustered_vectors(40, 4, 0.4),
    }
    rows = [
        {"vec_id": vec_id, "embedding": vector}
        for ids, vectors in spaces.items()
        for vec_id, vector in zip(ids, vectors)
    ]
    write_rows(
        tmp_path / "embeddings.parquet", "vec_id long, embedding array<double>", rows
    )
    actual = collect_sorted_tuples(
        queries.find_nearest_neighbours(spark, str(tmp_path)),
        "query_id",
        "rank",
        "vec_id",
        "score",
    )
    for ids, vectors in spaces.items():
        assert (
            compute_recall(
                [row for row in actual if row[0] in ids],
                np.array(ids),
                vectors,
                [*ids[::20]],
                20,
            )
            == 1
        )


def test_calibrated_effort_generalizes_and_short_results_are_filled_to_k(spark):
    ids = np.arange(3000)
    vectors = make_clustered_vectors(3000, 24, 0.4)
    df = spark.createDataFrame(
        [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())],
        EMBEDDINGS_SCHEMA,
    )
    index = NeighbourIndex(df, leaf_rows=16, sample_rows=500)
    effort = index.effort(df.filter("vec_id % 10 = 1"), 10, 0.96)
    assert effort.recall >= 0.96 and effort.leaves < index.forest.leaf_count / 8

    calibrated_results = index.search(
        df.filter("vec_id % 10 = 0"), 10, leaves=effort.leaves
    )
    assert (
        compute_recall(
            collect_sorted_tuples(
                calibrated_results, "query_id", "rank", "vec_id", "score"
            ),
            ids,
            vectors,
            [*ids[::10]],
            10,
        )
        >= 0.9
    )
    single_leaf_results = index.search(df.filter("vec_id % 100 = 0"), 12, leaves=1)
    assert (
        compute_recall(
            collect_sorted_tuples(
                single_leaf_results, "query_id", "rank", "vec_id", "score"
            ),
            ids,
            vectors,
            [*ids[::100]],
            12,
        )
        < 0.9
    )


def test_forest_walk_starts_at_query_leaves_and_visits_each_leaf_once():
    vectors = make_clustered_vectors(200, 8, 0.4)
    forest = RandomProjectionForest.fit(vectors[:128], trees=3, depth=5, seed=0)
    visited_leaves = list(forest.walk(vectors[150]))
    assert visited_leaves[:3] == forest.leaves(vectors)[150].tolist() and sorted(
        visited_leaves
    ) == list(range(3 * 32))


def test_search_handles_ties_few_candidates_and_invalid_vectors(spark):
    rows = [
        (1, [1.0, 0.0]),
        (3, [2.0, 0.0]),
        (3, [2.0, 0.0]),
        (2, [2.0, 5.0]),
        (4, [-1.0, 0.0]),
        (None, [9.0, 0.0]),
    ]
    rows = spark.createDataFrame(
        [*rows, *enumerate([*INVALID_VECTORS, WRONG_DIMENSION_VECTOR], 10)],
        "vec_id long, embedding array<float>",
    )
    rows = with_conflicting_columns(rows, "vector", "leaves", "score")
    actual = NeighbourIndex(rows).search(rows.filter("vec_id = 1 OR vec_id >= 10"), 20)
    assert collect_sorted_tuples(actual, "query_id", "rank", "vec_id", "score") == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1.0),
    ]


def test_search_over_many_duplicates_returns_lowest_ids_excluding_query(spark):
    df = spark.range(30_000).selectExpr(
        "id AS vec_id", "if(id % 3 = 0, array(2d, 0), array(sin(id), cos(id))) AS v"
    )
    actual = NeighbourIndex(df, vector_column="v").search(
        df.filter("vec_id % 3 = 0"), 2
    )
    assert collect_sorted_tuples(actual, "query_id", "rank", "vec_id") == [
        (query_id, rank, vec_id)
        for query_id in range(0, 30_000, 3)
        for rank, vec_id in enumerate(
            [vec_id for vec_id in (0, 3, 6) if vec_id != query_id][:2], start=1
        )
    ]


def test_empty_input_returns_no_rows(spark):
    df = spark.createDataFrame([], EMBEDDINGS_SCHEMA)
    assert (
        embedding_dedup.find_near_duplicates(df, 0.98, label_column="label").collect()
        == []
    )
    assert find_top_k_neighbours(df, df, 20).collect() == []
