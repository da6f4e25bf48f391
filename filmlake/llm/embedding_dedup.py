"""Find near-duplicate embeddings by exact cosine similarity, computed in tiles along the principal axes.

Vectors are rotated so that the highest-variance axes come first. Each tile accumulates its dot products a few axes at
a time. The remaining axes can contribute at most the product of the two suffix norms, so a vector is pruned from the
tile once none of its pairs can reach the threshold, and most tiles finish after the first step.

The same axes determine the tiles. Each label is bisected along the leading axes into cells of about half a tile, and
a vector probes only the cells within its search radius. No match is missed, so the less the variance is concentrated
in the leading axes, the more cells are probed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_repeat,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    explode,
    greatest,
    isnotnull,
    lit,
    log2,
    when,
)

from filmlake.llm.components import LocalUnionFind, connected_components
from filmlake.llm.groups import SaltedGroups
from filmlake.llm.tiles import Tiles, compare_in_tiles
from filmlake.llm.vectors import (
    VectorSpace,
    is_valid_vector,
    to_matrix,
    paired_dot_products,
    l2_normalize,
)
from filmlake.runtime import materialize

_AXES_PER_STEP = 16
_PROBE_BATCH_SIZE = 256
# A cell id has one bit per axis and must fit in a bigint.
_MAX_DEPTH = 62
# Bounds are relaxed by this amount, which far exceeds any floating-point rounding error.
_TOLERANCE = 1e-9


def find_near_duplicates(
    embeddings: DataFrame,
    threshold: float,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = None,
    tile_rows: int = 4096,
) -> DataFrame:
    """Link rows with cosine similarity >= ``threshold``; return their id, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts directly linked rows, ``component_id`` is the smallest id in the connected component, and
    ``kept`` marks the row with that id. With a ``label_column``, only rows with the same label are linked. A row is
    never linked if its id or label is null, or if its vector is null, zero, or has a null or non-finite element.
    Vectors whose length differs from the most common one are compared with others of the same length, without
    rotation. Duplicate rows are linked to each other. Other columns are ignored. Empty input returns no rows.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("The threshold is a cosine, from -1 to 1")
    vector = col("vector")
    label = col(label_column) if label_column else lit(0)
    df = embeddings.select(col(id_column).cast("bigint"), vector_column, label).toDF(
        "id", "vector", "label"
    )
    space = VectorSpace.of(df, vector)
    is_valid = is_valid_vector(vector) & isnotnull("id") & isnotnull("label")

    duplicate_groups = SaltedGroups(
        df.filter(is_valid),
        ["label", "vector"],
        "id",
        first=F.min("id"),
        copies=count("*"),
    )
    unique_vectors = materialize(duplicate_groups.table)
    tile_links = materialize(
        _link_similar_vectors(
            unique_vectors.withColumnRenamed("first", "id"),
            space.dimensions,
            threshold,
            tile_rows,
        )
    )
    link_counts = tile_links.groupBy("id").agg(F.sum("links").alias("links"))
    link_counts = link_counts.join(
        connected_components(tile_links.select("id", "root")), "id", "left"
    )

    linked = duplicate_groups.attach(
        unique_vectors.join(
            link_counts.withColumnRenamed("id", "first"), "first", "left"
        )
    )
    linked = linked.select(
        "id", coalesce("links", lit(0)) + col("copies") - 1, coalesce("root", "first")
    )
    result = linked.union(df.filter(~is_valid).select("id", lit(0), "id"))
    result = result.toDF(id_column, "n_links", "component_id")
    return result.withColumn("kept", equal_null(id_column, "component_id"))


@dataclass(frozen=True)
class PrincipalAxes:
    """The principal axes of unit vectors, as the columns of a rotation matrix, and the mean projected onto them."""

    rotation: np.ndarray
    centre: np.ndarray

    @staticmethod
    def of(df: DataFrame, dimensions: int) -> PrincipalAxes:
        """Fit PCA on the ``vector`` column of all rows. Each task contributes one moment matrix."""
        size = dimensions + 1

        def compute_moments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((size, size))
            for batch in batches:
                points = np.column_stack(
                    [
                        np.ones(batch.num_rows),
                        l2_normalize(to_matrix(batch["vector"], dimensions)),
                    ]
                )
                sums += points.T @ points
            yield pa.record_batch({"sums": [sums.ravel()]})

        partial_sums = df.select("vector").mapInArrow(
            compute_moments, "sums array<double>"
        )
        partial_sums = partial_sums.union(
            df.sparkSession.range(1).select(array_repeat(lit(0.0), size * size))
        )
        sums = (
            partial_sums.agg(Summarizer.sum(array_to_vector("sums")))
            .first()[0]
            .toArray()
            .reshape(size, size)
        )
        moments = sums / max(sums[0, 0], 1)
        mean = moments[0, 1:]
        rotation = (
            np.linalg.eigh(moments[1:, 1:] - np.outer(mean, mean))
            .eigenvectors[:, ::-1]
            .copy()
        )
        return PrincipalAxes(rotation, mean @ rotation)


def _link_similar_vectors(
    unique_vectors: DataFrame, dimensions: int, threshold: float, tile_rows: int
) -> DataFrame:
    """Return (id, links, root) for each linked vector in each tile. Link counts include all ``copies`` of a match."""
    axes = PrincipalAxes.of(
        unique_vectors.filter(F.size("vector") == dimensions), dimensions
    )
    axes_bc = unique_vectors.sparkSession.sparkContext.broadcast(
        (axes.rotation, axes.centre)
    )
    cell_assignments = materialize(
        _with_cells(unique_vectors, axes_bc, threshold, tile_rows)
    )
    members = cell_assignments.withColumn("cell", col("home")).drop("cells")
    probes = cell_assignments.withColumn("cell", explode("cells")).drop("cells")

    def link_tiles(tiles: Tiles) -> Iterator[pa.RecordBatch]:
        for tile in tiles:
            yield _link_tile(*tile, axes_bc.value[0], threshold)

    tile_shape = tile_rows, 4 * tile_rows
    return compare_in_tiles(
        members,
        probes,
        ["cell", "part"],
        tile_shape,
        link_tiles,
        "id long, links long, root long",
    )


def _with_cells(
    unique_vectors: DataFrame, axes_bc: Broadcast, threshold: float, tile_rows: int
) -> DataFrame:
    """Add each vector's (label, length) group id as ``part``, its ``home`` cell, and the ``cells`` it probes.

    Vectors whose length does not match the axes share one cell per group, which is split into tiles like any other.
    """
    dimensions = len(axes_bc.value[1])
    has_expected_length = col("length") == dimensions
    depth = greatest(ceil(log2(2 * count_if(has_expected_length) / tile_rows)), lit(0))
    df = unique_vectors.select(
        "id", "vector", "copies", "label", F.size("vector").alias("length")
    )
    label_groups = SaltedGroups(
        df, ["label", "length"], "id", part=F.min("id"), depth=depth
    )

    @arrow_udf("array<bigint>")
    def get_probe_cells(vectors: pa.Array, depths: pa.Array) -> pa.Array:
        rotation, centre = axes_bc.value
        margins = (
            l2_normalize(to_matrix(vectors, len(centre))) @ rotation[:, :_MAX_DEPTH]
            - centre[:_MAX_DEPTH]
        )
        return _find_probe_cells(
            margins, depths.to_numpy(), 2 - 2 * threshold + _TOLERANCE
        )

    point = when(has_expected_length, col("vector")).otherwise(
        array_repeat(lit(1.0), dimensions)
    )
    cell_assignments = label_groups.attach().select(
        "id", "vector", "copies", "part", get_probe_cells(point, "depth").alias("cells")
    )
    return cell_assignments.withColumn("home", array_min("cells"))


def _find_probe_cells(
    margins: np.ndarray, depths: np.ndarray, max_sq_dist: float
) -> pa.Array:
    """Return each row's home cell and all cells with a higher id within a squared distance of ``max_sq_dist``.

    Bit i of a cell id is its side of the split on axis i. Lower cells are skipped, as their vectors probe this one.
    """
    axes = np.arange(min(depths.max(initial=0), margins.shape[1]))
    home_cell = (
        ((margins[:, axes] > 0) & (axes < depths[:, None])).astype(np.int64) << axes
    ).sum(axis=1)
    row = np.arange(len(home_cell))
    cell = home_cell
    sq_dist = np.zeros(len(home_cell))
    for axis in axes[::-1]:
        next_sq_dist = sq_dist + margins[row, axis] ** 2
        should_probe = (
            (axis < depths[row])
            & (next_sq_dist <= max_sq_dist)
            & (cell ^ (1 << axis) > home_cell[row])
        )
        row = np.concatenate([row, row[should_probe]])
        cell = np.concatenate([cell, cell[should_probe] ^ (1 << axis)])
        sq_dist = np.concatenate([sq_dist, next_sq_dist[should_probe]])
    offsets = np.concatenate([[0], np.cumsum(np.bincount(row))])
    return pa.ListArray.from_arrays(offsets, cell[np.argsort(row, kind="stable")])


def _link_tile(
    members: pa.Table, probes: pa.Table, rotation: np.ndarray, threshold: float
) -> pa.RecordBatch:
    member_ids = members["id"].to_numpy()
    probe_ids = probes["id"].to_numpy()
    member_copies = members["copies"].to_numpy()
    probe_copies = probes["copies"].to_numpy()
    is_cross_cell = probes["home"].to_numpy() != probes["cell"].to_numpy()
    union_find = LocalUnionFind(member_ids, probe_ids)
    member_nodes = union_find.places(member_ids)
    probe_nodes = union_find.places(probe_ids)
    link_counts = np.zeros(len(union_find.ids), np.int64)

    dimensions = len(members["vector"][0])
    matrices = (to_matrix(table["vector"], dimensions) for table in (probes, members))
    for probe_rows, member_rows in find_similar_pairs(
        *matrices, rotation if dimensions == len(rotation) else None, threshold
    ):
        dedup_mask = is_cross_cell[probe_rows] | (
            probe_ids[probe_rows] > member_ids[member_rows]
        )
        probe_rows = probe_rows[dedup_mask]
        member_rows = member_rows[dedup_mask]
        np.add.at(link_counts, probe_nodes[probe_rows], member_copies[member_rows])
        np.add.at(link_counts, member_nodes[member_rows], probe_copies[probe_rows])
        union_find.link(probe_nodes[probe_rows], member_nodes[member_rows])
    return pa.record_batch(
        {"id": union_find.ids, "links": link_counts, "root": union_find.roots()}
    ).filter(link_counts > 0)


def find_similar_pairs(
    left: np.ndarray, right: np.ndarray, rotation: np.ndarray | None, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (left, right) row indices for pairs whose cosine similarity is at least ``threshold``.

    The few pairs within rounding error of the threshold are rechecked using the original vectors.
    """
    rotated_left, rotated_right = (
        l2_normalize(side) if rotation is None else l2_normalize(side) @ rotation
        for side in (left, right)
    )
    left_suffix_norms = _suffix_norms(rotated_left)
    right_suffix_norms = _suffix_norms(rotated_right)
    for start in range(0, len(left), _PROBE_BATCH_SIZE):
        rows = np.arange(start, min(start + _PROBE_BATCH_SIZE, len(left)))
        columns = np.arange(len(right))
        scores = np.zeros((len(rows), len(columns)))
        for step, first_axis in enumerate(range(0, left.shape[1], _AXES_PER_STEP)):
            axes = slice(first_axis, first_axis + _AXES_PER_STEP)
            scores += rotated_left[rows, axes] @ rotated_right[columns, axes].T
            is_candidate = (
                scores
                + np.outer(
                    left_suffix_norms[rows, step], right_suffix_norms[columns, step]
                )
                >= threshold - _TOLERANCE
            )
            row_mask = is_candidate.any(axis=1)
            column_mask = is_candidate.any(axis=0)
            rows = rows[row_mask]
            columns = columns[column_mask]
            scores = scores[np.ix_(row_mask, column_mask)]
            if not scores.size:
                break
        candidates = np.nonzero(scores >= threshold - _TOLERANCE)
        rows = rows[candidates[0]]
        columns = columns[candidates[1]]
        is_match = scores[candidates] >= threshold + _TOLERANCE
        is_match[~is_match] = (
            _cosine_similarities(left, right, rows[~is_match], columns[~is_match])
            >= threshold
        )
        yield rows[is_match], columns[is_match]


def _suffix_norms(vectors: np.ndarray) -> np.ndarray:
    """Return, for each vector and step, the L2 norm of the components after that step."""
    step_sq_norms = np.add.reduceat(
        vectors**2, np.arange(0, vectors.shape[1], _AXES_PER_STEP), axis=1
    )
    suffix_sq_norms = np.cumsum(step_sq_norms[:, ::-1], axis=1)[:, ::-1]
    return np.sqrt(np.column_stack([suffix_sq_norms[:, 1:], np.zeros(len(vectors))]))


def _cosine_similarities(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    sq_norm_products = paired_dot_products(
        left, left, rows, rows
    ) * paired_dot_products(right, right, columns, columns)
    return paired_dot_products(left, right, rows, columns) / np.sqrt(sq_norm_products)
