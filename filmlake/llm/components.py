"""Connected components: a spanning forest within each task, then hooking and pointer jumping across tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from filmlake.runtime import IterationResults, partition_count


class LocalUnionFind:
    """Union-find over the ids of one tile. Stores one parent pointer per id, regardless of the number of edges."""

    def __init__(self, *ids: np.ndarray):
        self.ids = np.unique(np.concatenate(ids))
        self._root = np.arange(len(self.ids))

    def places(self, ids: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.ids, ids)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union pairs of ids, given as the indices returned by `places`."""
        while True:
            left, right = self._root[left], self._root[right]
            roots_differ = left != right
            if not roots_differ.any():
                return
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(self._root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._root[self._root], self._root
            ):
                self._root = grandparents

    def roots(self) -> np.ndarray:
        """Return the smallest id in the component of each of `ids`."""
        return self.ids[self._root]


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (id, root) for each non-root id, where the root is the smallest id in its connected component.

    ``edges`` has the columns id and root; either may be the larger. Each iteration advances every id one hop past its
    smallest neighbour and reattaches its other edges to that neighbour, so path lengths halve and the edge count
    never grows. The joins are salted so that the root of a huge component does not become a hot key.
    """
    iterations = IterationResults()
    edges = iterations.replace(
        _canonicalize_edges(edges.withColumn("moved", lit(True)))
    )
    while not edges.filter("moved").isEmpty():
        edges = iterations.replace(_hook_and_jump(edges))
    return edges.drop("moved")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = greatest("id", "root").alias("id"), least("id", "root").alias("root")
    return (
        edges.filter("id != root")
        .groupBy(*endpoints)
        .agg(bool_or("moved").alias("moved"))
    )


def _hook_and_jump(edges: DataFrame) -> DataFrame:
    salt = pmod(xxhash64("id", "root"), partition_count(edges.sparkSession))
    salted = edges.select("id", "root", salt.alias("salt"))
    endpoints = salted.withColumn("id", explode(array("id", "root")))
    min_neighbours = endpoints.groupBy("id").agg(
        F.min("root").alias("lowest"), collect_set("salt").alias("salts")
    )
    min_neighbours = min_neighbours.select("id", explode("salts"), "lowest")

    joined = salted.join(min_neighbours.toDF("id", "salt", "of_id"), ["id", "salt"])
    joined = joined.join(
        min_neighbours.toDF("root", "salt", "of_root"), ["root", "salt"]
    )
    is_min_neighbour = col("root") == col("of_id")
    return _canonicalize_edges(
        joined.select(
            when(is_min_neighbour, col("id")).otherwise(col("of_id")).alias("id"),
            col("of_root").alias("root"),
            (~is_min_neighbour | (col("of_root") != col("root"))).alias("moved"),
        )
    )
