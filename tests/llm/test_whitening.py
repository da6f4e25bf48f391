from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col, transform

from filmlake.llm import queries, whitening
from tests.llm.support import read_table_rows, with_conflicting_columns
from tests.support import collect_rows, write_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTORS = [
    None,
    [],
    [1.0, None, 2.0],
    [float("nan")] * 3,
    [0.0, float("-inf"), 0.0],
]


def run_whitening_query(spark, data_dir, vectors) -> list[dict]:
    rows = [
        {"vec_id": vec_id, "embedding": vector} for vec_id, vector in enumerate(vectors)
    ]
    write_rows(data_dir / "embeddings.parquet", EMBEDDINGS_SCHEMA, rows)
    return collect_rows(
        queries.whiten_embeddings(spark, str(data_dir)).orderBy("vec_id", "component")
    )


@pytest.mark.parametrize(("rows", "dimensions"), [(200, 33), (9, 20), (5, 1), (1, 4)])
def test_orthogonalized_cholesky_columns_are_eigenvectors(rows, dimensions):
    data = np.random.default_rng(rows).normal(size=(rows, dimensions))
    scatter = data.T @ data
    factor = whitening.pivoted_cholesky(scatter, 1e-12 * np.diag(scatter))
    assert factor.shape[1] == min(rows, dimensions) and np.allclose(
        factor @ factor.T, scatter
    )
    assert np.count_nonzero(factor, axis=0).tolist() == [
        dimensions - rank for rank in range(factor.shape[1])
    ]

    columns = whitening.orthogonalize_columns(factor)
    squared_norms = (columns**2).sum(axis=0)
    assert np.allclose(
        np.sort(squared_norms),
        np.linalg.eigvalsh(scatter)[-len(squared_norms) :],
        rtol=1e-11,
    )
    assert np.allclose(scatter @ columns, columns * squared_norms, atol=1e-9)


def test_whitens_dimensions_with_extreme_scales_and_large_offset(spark):
    rng = np.random.default_rng(0)
    scales = 10.0 ** np.arange(-12, 12, 2)
    data = (rng.normal(size=(500, 12)) @ rng.normal(size=(12, 12)) + 1e6) * scales
    embeddings_df = spark.createDataFrame(
        list(enumerate(data.tolist())), EMBEDDINGS_SCHEMA
    )
    bases = whitening.fit(embeddings_df)
    result_df = embeddings_df.orderBy("vec_id").select(
        whitening.whitened(spark, col("embedding"), bases)
    )
    whitened = np.array([row[0] for row in result_df.collect()])
    assert np.abs(np.cov(whitened.T, bias=True) - np.eye(12)).max() < 1e-9
    assert whitening.identity_errors(embeddings_df, bases)[12] < 1e-9
    assert np.allclose(bases[12].restore(whitened) / scales, data / scales, rtol=1e-12)

    doubled_df = embeddings_df.withColumn(
        "embedding", transform("embedding", lambda x: 2 * x)
    )
    assert whitening.identity_errors(doubled_df, bases)[12] > 2


def test_handles_invalid_rows_duplicates_and_conflicting_columns(spark):
    vectors = [[0.0, 0.0], [2.0, 0.0], [2.0, 0.0], [0.0, 0.0], [7.0], *INVALID_VECTORS]
    rows = [(None if i < 2 else 1, vector) for i, vector in enumerate(vectors)]
    embeddings_df = with_conflicting_columns(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA), "length", "line", "sums"
    )
    bases = whitening.fit(embeddings_df)
    assert {
        length: (basis.count, basis.eigenvalues.tolist())
        for length, basis in bases.items()
    } == {
        1: (1, []),
        2: (4, [1.0]),
    }
    whitened = embeddings_df.select(
        whitening.whitened(spark, col("embedding"), bases)
    ).collect()
    assert [row[0] for row in whitened] == [
        [-1.0],
        [1.0],
        [1.0],
        [-1.0],
        [],
        *[None] * len(INVALID_VECTORS),
    ]
    assert whitening.identity_errors(embeddings_df, bases) == {1: 0.0, 2: 0.0}
    assert (
        whitening.fit(embeddings_df.limit(0))
        == {}
        == whitening.identity_errors(embeddings_df, {})
    )


def test_whiten_embeddings_matches_numpy_eigendecomposition(spark, data_dir):
    rows = sorted(
        read_table_rows(data_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    x = (
        np.floor(64 * np.array([row["embedding"] for row in rows])).astype(np.int64)
        + 1_000_000
    )
    scaled_deviations = len(x) * x - x.sum(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.cov((scaled_deviations / len(x)).T, bias=True)
    )
    expected = (
        scaled_deviations
        / len(x)
        @ eigenvectors[:, :-33:-1]
        / np.sqrt(eigenvalues[:-33:-1])
    )

    result_df = queries.whiten_embeddings(spark, data_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "double",
        "double",
        "double",
    ]
    actual = result_df.orderBy("vec_id", "component").toArrow()
    actual = {
        name: actual[name].to_numpy().reshape(len(x), 32)
        for name in actual.column_names
    }
    assert (actual["component"] == np.arange(1, 33)).all() and (
        actual["n"] == len(x)
    ).all()
    assert (
        actual["deviation"] == (scaled_deviations**2).sum(axis=1, keepdims=True)
    ).all()
    assert np.allclose(
        actual["whitened"] * np.sign(np.vecdot(actual["whitened"].T, expected.T)),
        expected,
        atol=1e-10,
    )
    assert np.allclose(
        actual["explained"], eigenvalues[:-33:-1] / eigenvalues.sum(), rtol=1e-12
    )
    assert (
        len(np.unique(actual["identity_error"])) == 1
        and actual["identity_error"].max() < 1e-12
    )


def test_handles_repeated_eigenvalues_and_mixed_vector_lengths(spark, tmp_path):
    square_vertices = [
        [1.0, 0.0, 5.0],
        [-1.0, 0.0, 5.0],
        [0.0, 1.0, 5.0],
        [0.0, -1.0, 5.0],
    ]
    rows = run_whitening_query(
        spark, tmp_path, [*square_vertices, [0.0], [1e15], [1e300], *INVALID_VECTORS]
    )
    assert [(row["vec_id"], row["component"], row["n"]) for row in rows] == [
        *((vec_id, component, 4) for vec_id in range(4) for component in (1, 2)),
        (4, 1, 2),
        (5, 1, 2),
    ]
    assert [row["deviation"] for row in rows] == [256**2] * 8 + [None] * 2
    assert [row["explained"] for row in rows] == pytest.approx([0.5] * 8 + [1.0] * 2)
    assert max(row["identity_error"] for row in rows) < 1e-14


@pytest.mark.parametrize("vectors", [[], INVALID_VECTORS, [[0.3, 0.1]] * 3])
def test_empty_invalid_or_zero_variance_input_returns_no_rows(spark, tmp_path, vectors):
    assert run_whitening_query(spark, tmp_path, vectors) == []
