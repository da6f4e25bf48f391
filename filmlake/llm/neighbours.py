"""Approximate nearest neighbour search by inner product, using a forest of random-projection trees.

Every vector is assigned to one leaf per tree. A query traverses all trees through one priority queue, nearest leaf
first, is routed to the leaves it reaches, and is scored exactly against their vectors.

The number of leaves to probe depends on the data: few if the vectors are clustered, many if they are spread evenly.
That number is therefore calibrated: a sample of the queries is also answered by brute force, and all queries then
probe as many leaves as the sample needed to reach the target recall.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    dense_rank,
    desc,
    explode,
    isnotnull,
    size,
)

from filmlake.llm.groups import bounded_sample
from filmlake.llm.tiles import Tiles, compare_in_tiles
from filmlake.llm.vectors import (
    VectorSpace,
    is_valid_vector,
    to_matrix,
    paired_dot_products,
    l2_normalize,
)
from filmlake.operators.keyed import union_all
from filmlake.runtime import materialize

_CANDIDATES_SCHEMA = "query_id long, id long, score double"
_SAMPLES_PER_SPLIT = 32
_SCORES_PER_BATCH = 2**18
_MAX_BUFFERED_CANDIDATES = 2**20
_TOLERANCE = 1e-12


@dataclass(frozen=True)
class RandomProjectionForest:
    """Trees over L2-normalized vectors. Each level of a tree projects onto one random direction and splits at medians.

    Below the levels that the sample is large enough to fit, nodes share the median of their last fitted ancestor,
    which keeps the model small at any depth. A leaf id is the tree index followed by one bit per level.
    """

    directions: np.ndarray
    medians: list[list[list[float]]]
    fitted_levels: int

    @staticmethod
    def fit(
        sample: np.ndarray, trees: int, depth: int, seed: int
    ) -> RandomProjectionForest:
        dimensions = sample.shape[1]
        rng = np.random.default_rng(seed)
        basis_size = min(dimensions, trees * depth + 1)
        bases = [
            np.linalg.qr(rng.normal(size=(dimensions, basis_size))).Q.T
            for _ in range(trees * depth // basis_size + 1)
        ]
        directions = np.concatenate(bases)[: trees * depth].reshape(
            trees, depth, dimensions
        )
        fitted_levels = max((len(sample) // _SAMPLES_PER_SPLIT).bit_length() - 1, 0)

        medians = [[] for _ in range(trees)]
        for tree, projections in enumerate(directions @ l2_normalize(sample).T):
            nodes = np.zeros(len(sample), np.int64)
            for level, projection in enumerate(projections):
                node_values = (
                    projection[nodes == node]
                    for node in range(2 ** min(level, fitted_levels))
                )
                medians[tree].append(
                    [
                        float(np.median(values)) if len(values) else 0.0
                        for values in node_values
                    ]
                )
                if level < fitted_levels:
                    nodes = 2 * nodes + (
                        projection > np.array(medians[tree][level])[nodes]
                    )
        return RandomProjectionForest(directions, medians, fitted_levels)

    @property
    def leaf_count(self) -> int:
        return len(self.directions) << self.directions.shape[1]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id in each tree."""
        trees, depth, _ = self.directions.shape
        nodes = np.zeros((trees, len(vectors)), np.int64)
        for tree, projections in enumerate(self.directions @ l2_normalize(vectors).T):
            for level, projection in enumerate(projections):
                thresholds = np.array(self.medians[tree][level])[
                    nodes[tree] >> max(level - self.fitted_levels, 0)
                ]
                nodes[tree] = 2 * nodes[tree] + (projection > thresholds)
        return nodes.T + (np.arange(trees) << depth)

    def walk(self, vector: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids, ordered by the summed squared margins of the splits separating each from the vector."""
        trees, depth, _ = self.directions.shape
        projections = (self.directions @ l2_normalize(vector[None])[0]).tolist()
        queue = [(0.0, tree, 0, 0) for tree in range(trees)]
        while queue:
            distance, tree, start_level, node = heapq.heappop(queue)
            tree_projections = projections[tree]
            medians = self.medians[tree]
            for level in range(start_level, depth):
                margin = (
                    tree_projections[level]
                    - medians[level][node >> max(level - self.fitted_levels, 0)]
                )
                node = 2 * node + (margin > 0)
                heapq.heappush(
                    queue, (distance + margin * margin, tree, level + 1, node ^ 1)
                )
            yield (tree << depth) + node


@dataclass(frozen=True)
class SearchBudget:
    """The number of leaves to probe per query, and the recall this achieved on the sampled queries."""

    leaves: int
    recall: float


def find_top_k_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Run `NeighbourIndex.search` for each valid query against the embeddings of the same length."""
    vector = col(vector_column)
    lengths = (
        queries.filter(is_valid_vector(vector))
        .select(size(vector))
        .distinct()
        .collect()
    )
    return union_all(
        NeighbourIndex(
            embeddings.filter(size(vector) == length), id_column, vector_column
        ).search(queries, k)
        for (length,) in sorted(lengths) or [(0,)]
    )


class NeighbourIndex:
    """An index of equal-length vectors, backed by a `RandomProjectionForest` fitted on at most ``sample_rows`` of them.

    Only the most common length is indexed; `find_top_k_neighbours` builds one index per length. Rows with a null id,
    a null or zero vector, or a null or non-finite component are excluded from both candidates and queries. Duplicate
    rows count once. Other columns are ignored, and the result is empty if there are no embeddings or no queries.
    """

    def __init__(
        self,
        embeddings: DataFrame,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        trees: int = 8,
        leaf_rows: int = 512,
        sample_rows: int = 8192,
        seed: int = 0,
    ):
        self._columns = id_column, vector_column
        self._leaf_rows = leaf_rows
        self._space = VectorSpace.of(
            embeddings.filter(isnotnull(id_column)), col(vector_column)
        )
        valid_df = self._taking_part(embeddings)
        sample = bounded_sample(
            valid_df, "id", sample_rows, self._space.vectors
        ).toArrow()["vector"]
        depth = math.ceil(math.log2(max(self._space.vectors / leaf_rows, 1)))
        self.forest = RandomProjectionForest.fit(
            to_matrix(sample, self._space.dimensions), trees, depth, seed
        )
        self._filed = materialize(
            valid_df.withColumn("leaves", _assign_leaves(self.forest))
        )
        self._contenders_by_k: dict[int, DataFrame] = {}

    def search(
        self,
        queries: DataFrame,
        k: int,
        target_recall: float = 0.96,
        leaves: int | None = None,
    ) -> DataFrame:
        """Return (query_id, rank, id, score) for the top ``k`` found per query, or all vectors if there are fewer.

        Scores are exact, ties go to the smaller id, and a query never matches its own id. ``leaves`` is the number of
        leaves to probe, calibrated by `effort` if omitted. Queries with too few results are retried with more leaves.
        """
        leaves = leaves or self.effort(queries, k, target_recall).leaves
        pending_df = self._taking_part(queries)
        results = []
        while True:
            top_k_df = materialize(
                _rank_candidates(self._candidates(pending_df, k, leaves), k)
            )
            if leaves >= self.forest.leaf_count:
                break
            completed_df = top_k_df.filter(col("rank") == k).select("query_id")
            pending_df = pending_df.join(completed_df.toDF("id"), "id", "left_anti")
            if pending_df.isEmpty():
                break
            results.append(top_k_df.join(completed_df, "query_id", "left_semi"))
            leaves *= 4
        return union_all([*results, top_k_df]).withColumnRenamed("id", self._columns[0])

    def effort(
        self, queries: DataFrame, k: int, target_recall: float, sample_size: int = 200
    ) -> SearchBudget:
        """Find the fewest leaves, no fewer than the tree count, that reach ``target_recall`` on a query sample."""
        sample = bounded_sample(self._taking_part(queries), "id", sample_size).toArrow()
        vectors = to_matrix(sample["vector"], self._space.dimensions)
        traversals = {
            query_id: self.forest.walk(vector)
            for query_id, vector in zip(sample["id"].to_pylist(), vectors)
        }
        ground_truth = (
            self._filed.join(broadcast(self._brute_force(sample, k)), "id")
            .select("query_id", "leaves")
            .collect()
        )
        neighbours_by_probe = defaultdict(list)
        for index, (query_id, leaf_ids) in enumerate(ground_truth):
            for leaf_id in leaf_ids:
                neighbours_by_probe[query_id, leaf_id].append(index)

        probe_count, hits = 0, set()
        for next_leaves in zip(*traversals.values()):
            probe_count += 1
            hits.update(
                index
                for probe in zip(traversals, next_leaves)
                for index in neighbours_by_probe.get(probe, ())
            )
            if probe_count >= len(self.forest.directions) and len(
                hits
            ) >= target_recall * len(ground_truth):
                break
        return SearchBudget(
            max(probe_count, 1), len(hits) / len(ground_truth) if ground_truth else 1.0
        )

    def _taking_part(self, df: DataFrame) -> DataFrame:
        df = df.select(col(self._columns[0]).cast("bigint"), self._columns[1]).toDF(
            "id", "vector"
        )
        return df.filter(isnotnull("id") & self._space.holds(col("vector")))

    def _contenders(self, k: int) -> DataFrame:
        """Keep the ``k + 1`` smallest ids per distinct vector, as tie-breaking excludes the rest from any top ``k``."""
        if k not in self._contenders_by_k:
            ranked_df = self._filed.withColumn(
                "turn", dense_rank().over(Window.partitionBy("vector").orderBy("id"))
            )
            self._contenders_by_k[k] = materialize(
                ranked_df.filter(col("turn") <= k + 1).drop("turn")
            )
        return self._contenders_by_k[k]

    def _brute_force(self, queries: pa.Table, k: int) -> DataFrame:
        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _rerank(((batch, queries) for batch in batches if batch.num_rows), k)

        return materialize(
            _rank_candidates(
                self._contenders(k)
                .select("id", "vector")
                .mapInArrow(score_partition, _CANDIDATES_SCHEMA),
                k,
            )
        )

    def _candidates(self, queries: DataFrame, k: int, leaves: int) -> DataFrame:
        routed_df = materialize(
            queries.withColumn("leaves", _find_nearest_leaves(self.forest, leaves))
        )
        columns = "id", "vector", explode("leaves").alias("leaf")
        join_sides = self._contenders(k).select(*columns), routed_df.select(*columns)
        tile_shape = 4 * self._leaf_rows, 16 * self._leaf_rows
        return compare_in_tiles(
            *join_sides,
            ["leaf"],
            tile_shape,
            lambda tiles: _rerank(tiles, k),
            _CANDIDATES_SCHEMA,
        )


def _assign_leaves(forest: RandomProjectionForest) -> Column:
    @arrow_udf("array<bigint>")
    def assign_leaves_udf(vectors: pa.Array) -> pa.Array:
        leaves = forest.leaves(to_matrix(vectors, forest.directions.shape[2]))
        return pa.ListArray.from_arrays(
            np.arange(len(leaves) + 1) * leaves.shape[1], leaves.ravel()
        )

    return assign_leaves_udf("vector")


def _find_nearest_leaves(forest: RandomProjectionForest, probe_count: int) -> Column:
    @arrow_udf("array<bigint>")
    def find_nearest_leaves_udf(vectors: pa.Array) -> pa.Array:
        traversals = map(forest.walk, to_matrix(vectors, forest.directions.shape[2]))
        return pa.array(
            [
                np.fromiter(islice(traversal, probe_count), np.int64)
                for traversal in traversals
            ],
            pa.list_(pa.int64()),
        )

    return find_nearest_leaves_udf("vector")


def _rerank(tiles: Tiles, k: int) -> Iterator[pa.RecordBatch]:
    """Score each tile's queries against its vectors, merging results within the task before emitting the top ``k``."""
    buffer, buffered_count = [], 0
    for vectors, queries in tiles:
        for batch in _top_k_in_tile(vectors, queries, k):
            buffer.append(batch)
            buffered_count += len(batch[0])
            if buffered_count >= _MAX_BUFFERED_CANDIDATES:
                yield _top_k_per_query(buffer, k)
                buffer, buffered_count = [], 0
    if buffered_count:
        yield _top_k_per_query(buffer, k)


def _top_k_in_tile(
    vectors: pa.Table, queries: pa.Table, k: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (query ids, ids, scores) for each query's top ``k``, plus any within rounding error of the k-th score."""
    dimensions = len(vectors["vector"][0])
    ids, first_rows = np.unique(vectors["id"].to_numpy(), return_index=True)
    vector_matrix = to_matrix(vectors["vector"], dimensions)[first_rows]
    query_matrix = to_matrix(queries["vector"], dimensions)
    query_ids = queries["id"].to_numpy()
    kth_index = max(len(ids) - k, 0)
    tolerances = (
        _TOLERANCE * np.abs(vector_matrix).max() * np.abs(query_matrix).sum(axis=1)
    )

    batch_size = max(_SCORES_PER_BATCH // len(ids), 1)
    for start in range(0, len(query_matrix), batch_size):
        batch = slice(start, start + batch_size)
        non_self_mask = query_ids[batch, None] != ids
        scores = np.where(non_self_mask, query_matrix[batch] @ vector_matrix.T, -np.inf)
        thresholds = (
            np.partition(scores, kth_index, axis=1)[:, kth_index] - tolerances[batch]
        )
        rows, columns = np.nonzero(non_self_mask & (scores >= thresholds[:, None]))
        yield query_ids[start + rows], ids[columns], paired_dot_products(
            query_matrix, vector_matrix, start + rows, columns
        )


def _top_k_per_query(
    batches: Iterable[tuple[np.ndarray, ...]], k: int
) -> pa.RecordBatch:
    query_ids, ids, scores = map(np.concatenate, zip(*batches))
    order = np.lexsort((ids, -scores, query_ids))
    order = order[
        np.concatenate(
            [[True], (np.diff(query_ids[order]) != 0) | (np.diff(ids[order]) != 0)]
        )
    ]
    order = order[
        np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order]) < k
    ]
    return pa.record_batch(
        {"query_id": query_ids[order], "id": ids[order], "score": scores[order]}
    )


def _rank_candidates(candidates: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k``. A candidate found by several trees gets one dense rank and is deduplicated."""
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return (
        candidates.select("query_id", rank.alias("rank"), "id", "score")
        .filter(col("rank") <= k)
        .distinct()
    )
