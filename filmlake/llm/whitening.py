"""PCA whitening of embeddings, with components that stay accurate even for very small eigenvalues.

Spark computes the mean in one pass and the scatter matrix of the centred vectors in a second. The size of that matrix
depends only on the vector length, not on the row count. The driver factors it as L L' by pivoted Cholesky decomposition
and orthogonalizes the columns of L with one-sided Jacobi rotations. Their squared norms are then the eigenvalues
and their directions the components (Veselić and Hari, "A note on a one-sided Jacobi algorithm", 1989).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, forall, lit, size, when

from filmlake.llm.tasks import slice_batches
from filmlake.llm.vectors import to_matrix

# Residual scatter at or below this fraction of a dimension's total is rounding noise and is not used as a pivot.
_RANK_TOLERANCE = 1e-12
_MAX_SWEEPS = 60


@dataclass(frozen=True)
class PcaBasis:
    """The principal components of ``count`` equal-length vectors, stored as columns by descending eigenvalue.

    Covariances are normalized by ``count``, and ``variance`` is their trace. The mean is stored as ``origin + offset``
    to preserve precision when the vectors are far from zero.
    """

    count: int
    origin: np.ndarray
    offset: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.eigenvalues / (self.variance or 1.0)

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.origin - self.offset) @ (
            self.components / np.sqrt(self.eigenvalues)
        )

    def restore(self, whitened: np.ndarray) -> np.ndarray:
        """Invert the whitening transform. Information in discarded components is not recovered."""
        return (
            (whitened * np.sqrt(self.eigenvalues)) @ self.components.T
            + self.offset
            + self.origin
        )


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-null, non-empty and has only finite, non-null entries. Never returns null."""
    all_finite = forall(
        vector, lambda value: F.abs(value.cast("double")) < float("inf")
    )
    return coalesce(all_finite & (size(vector) > 0), lit(False))


def fit(
    embeddings: DataFrame,
    max_components: int | None = None,
    vector_column: str = "embedding",
) -> dict[int, PcaBasis]:
    """Fit a `PcaBasis` with up to ``max_components`` for each vector length, in two passes over the data.

    Uses every vector that passes `is_finite`, including zero vectors and duplicates. Zero-variance directions cannot
    be whitened and are dropped, so rank-deficient input yields fewer components. Repeated eigenvalues get an arbitrary
    orthogonal basis of their eigenspace, and each component's largest-magnitude entry is positive. Other columns are
    ignored, and empty input yields an empty dict.
    """
    vector = col(vector_column)
    totals = _sum_matrices_by_length(
        embeddings,
        vector,
        lambda rows: np.stack([rows.sum(axis=0), np.full(rows.shape[1], len(rows))]),
    )
    origins = {length: sums / counts for length, (sums, counts) in totals.items()}
    moments = _sum_matrices_by_length(
        embeddings, vector, lambda rows: _moment_matrix(rows - origins[rows.shape[1]])
    )
    return {
        length: _basis_from_moments(origins[length], matrix, max_components)
        for length, matrix in moments.items()
    }


def whitened(
    spark: SparkSession, vector: Column, bases: Mapping[int, PcaBasis]
) -> Column:
    """Whiten a vector column. The result is null if the vector fails `is_finite` or its length has no basis."""
    broadcast_bases = spark.sparkContext.broadcast(
        {length: vars(basis) for length, basis in bases.items()}
    )

    @arrow_udf("array<double>")
    def whiten(vectors: pa.Array) -> pa.Array:
        results = [None] * len(vectors)
        for indices, rows in _group_by_length(vectors):
            if basis_fields := broadcast_bases.value.get(rows.shape[1]):
                for index, result in zip(
                    indices, PcaBasis(**basis_fields).whiten(rows)
                ):
                    results[index] = result
        return pa.array(results, pa.list_(pa.float64()))

    return whiten(when(is_finite(vector), vector))


def identity_errors(
    embeddings: DataFrame,
    bases: Mapping[int, PcaBasis],
    vector_column: str = "embedding",
) -> dict[int, float]:
    """Return the maximum absolute deviation of the whitened covariance from the identity matrix, per vector length.

    On the training data this measures rounding error. On other data it measures embedding drift.
    """
    sc = embeddings.sparkSession.sparkContext
    broadcast_bases = sc.broadcast(
        {length: vars(basis) for length, basis in bases.items()}
    )

    def compute_whitened_moments(rows: np.ndarray) -> np.ndarray:
        return _moment_matrix(
            PcaBasis(**broadcast_bases.value[rows.shape[1]]).whiten(rows)
        )

    errors, vector = {}, col(vector_column)
    for length, moments in _sum_matrices_by_length(
        embeddings.filter(size(vector).isin(*bases)), vector, compute_whitened_moments
    ).items():
        count, _, scatter = _center_moments(moments)
        errors[length] = float(
            np.abs(scatter / count - np.eye(len(scatter))).max(initial=0.0)
        )
    return errors


def _group_by_length(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (indices, matrix of row vectors) for each vector length, skipping null and empty vectors."""
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    for length in np.unique(lengths[lengths > 0]):
        indices = np.flatnonzero(lengths == length)
        yield indices, to_matrix(vectors.take(indices), length)


def _moment_matrix(rows: np.ndarray) -> np.ndarray:
    """Compute the Gram matrix after appending a column of ones, so it also holds the column sums and row count."""
    augmented = np.column_stack([rows, np.ones(len(rows))])
    return augmented.T @ augmented


def _center_moments(moments: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Derive the count, mean and scatter matrix from the `_moment_matrix` of rows with a near-zero mean."""
    count = moments[-1, -1]
    mean = moments[-1, :-1] / count
    return int(count), mean, moments[:-1, :-1] - count * np.outer(mean, mean)


def _sum_matrices_by_length(
    df: DataFrame, vector: Column, matrix_fn: Callable[[np.ndarray], np.ndarray]
) -> dict[int, np.ndarray]:
    """Apply ``matrix_fn`` to batches of finite vectors and sum the resulting matrices per vector length.

    Each task emits one partial matrix per length. Its rows are shuffled to different tasks for the final sum, so that
    neither a single task nor the driver receives a full matrix from every task.
    """
    schema = "length long, line long, sums array<double>"

    def sum_by_key(pairs: Iterable[tuple[object, np.ndarray]]) -> dict:
        totals = {}
        for key, value in pairs:
            totals[key] = totals.get(key, 0) + value
        return totals

    def to_record_batch(
        matrix_rows: Mapping[tuple[int, int], np.ndarray],
    ) -> pa.RecordBatch:
        lengths, row_indices = zip(*matrix_rows)
        return pa.record_batch(
            {"length": lengths, "line": row_indices, "sums": list(matrix_rows.values())}
        )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrices = (
            matrix
            for batch in slice_batches(batches)
            for _, matrix in _group_by_length(batch[0])
        )
        for length, total in sum_by_key(
            (matrix.shape[1], matrix_fn(matrix)) for matrix in matrices
        ).items():
            yield to_record_batch(
                {(length, row_index): row for row_index, row in enumerate(total)}
            )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrix_rows = (
            ((length.as_py(), row_index.as_py()), sums.values.to_numpy())
            for batch in batches
            for length, row_index, sums in zip(*batch.columns)
        )
        if totals := sum_by_key(matrix_rows):
            yield to_record_batch(totals)

    partial_sums = (
        df.filter(is_finite(vector))
        .select(vector)
        .mapInArrow(compute_partial_sums, schema)
    )
    matrix_rows = (
        partial_sums.repartition("length", "line")
        .mapInArrow(merge_partial_sums, schema)
        .toArrow()
        .sort_by("line")
    )
    by_length = {
        length.as_py(): matrix_rows["sums"].filter(
            pc.equal(matrix_rows["length"], length)
        )
        for length in matrix_rows["length"].unique()
    }
    return {length: to_matrix(sums, len(sums[0])) for length, sums in by_length.items()}


def _basis_from_moments(
    origin: np.ndarray, moments: np.ndarray, max_components: int | None
) -> PcaBasis:
    if not np.isfinite(moments).all():
        raise OverflowError(
            "The squares of these vectors exceed double precision; scale them down first"
        )
    count, offset, scatter = _center_moments(moments)
    columns = orthogonalize_columns(
        pivoted_cholesky(scatter, _RANK_TOLERANCE * np.diag(moments)[:-1])
    )
    norms = np.linalg.norm(columns, axis=0)
    top_indices = np.argsort(-norms, kind="stable")[:max_components]
    directions = columns[:, top_indices] / norms[top_indices]
    directions *= np.sign(
        directions[np.abs(directions).argmax(axis=0), np.arange(len(top_indices))]
    )
    return PcaBasis(
        count,
        origin,
        offset,
        directions,
        norms[top_indices] ** 2 / count,
        max(float(scatter.trace()), 0.0) / count,
    )


def pivoted_cholesky(
    scatter: np.ndarray, tolerance: np.ndarray | float = 0.0
) -> np.ndarray:
    """Compute L such that L L' = ``scatter``, with one column per pivot. L is lower triangular in pivot order.

    Each step pivots on the largest residual diagonal entry, until none exceeds its ``tolerance``.
    """
    factor = np.zeros_like(scatter)
    residual = np.diag(scatter).copy()
    unused, rank = np.ones(len(scatter), bool), 0
    while (eligible := unused & (residual > tolerance)).any():
        pivot = np.argmax(np.where(eligible, residual, -np.inf))
        unused[pivot] = False
        column = (
            (scatter[:, pivot] - factor[:, :rank] @ factor[pivot, :rank])
            * unused
            / np.sqrt(residual[pivot])
        )
        column[pivot] = np.sqrt(residual[pivot])
        factor[:, rank] = column
        residual -= column**2
        rank += 1
    return factor[:, :rank]


def orthogonalize_columns(factor: np.ndarray) -> np.ndarray:
    """Apply one-sided Jacobi rotations until the columns of ``factor`` are orthogonal to double precision.

    Rotations preserve L L'. Column pairs follow a round-robin schedule, so each step rotates many disjoint pairs at
    once. Whitening amplifies any overlap of a small-norm column with a large-norm one, so their inner product must be
    negligible relative to the smaller squared norm, or else within its own rounding error.
    """
    columns = factor.T.copy()
    tolerance = np.finfo(float).eps * max(np.sqrt(len(factor)), 4)
    schedule = list(_round_robin_pairs(len(columns)))
    for _ in range(_MAX_SWEEPS):
        rotations = 0
        for left, right in schedule:
            x, y = columns[left], columns[right]
            x_norm_sq, y_norm_sq, inner_product = (
                np.vecdot(*pair) for pair in ((x, x), (y, y), (x, y))
            )
            scale = np.maximum(
                np.minimum(x_norm_sq, y_norm_sq), np.abs(x * y).sum(axis=1)
            )
            needs_rotation = np.abs(inner_product) > tolerance * scale
            cot_2theta = (y_norm_sq - x_norm_sq)[needs_rotation] / (
                2 * inner_product[needs_rotation]
            )
            tangent = (
                np.copysign(1.0, cot_2theta)
                / (np.abs(cot_2theta) + np.hypot(1.0, cot_2theta))
            )[:, None]
            cosine = 1 / np.hypot(1.0, tangent)
            columns[left[needs_rotation]] = cosine * (
                x[needs_rotation] - tangent * y[needs_rotation]
            )
            columns[right[needs_rotation]] = cosine * (
                y[needs_rotation] + tangent * x[needs_rotation]
            )
            rotations += len(tangent)
        if not rotations:
            return columns.T
    raise ArithmeticError(f"The columns are not orthogonal after {_MAX_SWEEPS} sweeps")


def _round_robin_pairs(num_columns: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield rounds of disjoint index pairs that together cover every pair exactly once."""
    indices = np.arange(num_columns + num_columns % 2)
    for _ in range(len(indices) - 1):
        left = indices[: len(indices) // 2]
        right = indices[len(indices) // 2 :][::-1]
        in_bounds = np.maximum(left, right) < num_columns
        yield left[in_bounds], right[in_bounds]
        indices[1:] = np.roll(indices[1:], 1)
