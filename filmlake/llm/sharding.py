"""Assign indivisible groups of rows to shards using best-fit-decreasing bin packing.

Spark computes the group sizes and sorts by them. Groups of equal size are interchangeable, so packing needs only a
size histogram: the best-fitting shard takes as many groups as it can hold, which matches placing them one at a time.
A total of n bytes has at most sqrt(2n) distinct sizes, or 14 million for 100 TB, and far fewer in practice. The
result is a few index ranges of the sorted groups per shard, which Spark joins back to the rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    struct,
)

from filmlake.llm.groups import SaltedGroups
from filmlake.operators.ordering import number_rows
from filmlake.runtime import materialize

_BLOCK_BITS = 12


class _Node(NamedTuple):
    key: tuple[int, int]
    left: _Node | None
    right: _Node | None
    height: int


class ShardCapacityTree:
    """An AVL tree of shards keyed by (free capacity, shard)."""

    def __init__(self) -> None:
        self._root: _Node | None = None

    @property
    def height(self) -> int:
        return _height(self._root)

    def add(self, free_capacity: int, shard: int) -> None:
        self._root = _insert(self._root, (free_capacity, shard))

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the smallest (free capacity, shard) entry that fits ``size``, breaking ties by lowest shard id."""
        best_fit, self._root = _pop_ceiling(self._root, size)
        return best_fit

    def take_roomiest(self) -> tuple[int, int]:
        node = self._root
        while node.right:
            node = node.right
        return self.take_tightest(node.key[0])


def _height(node: _Node | None) -> int:
    return node.height if node else 0


def _make_node(key: tuple[int, int], left: _Node | None, right: _Node | None) -> _Node:
    return _Node(key, left, right, max(_height(left), _height(right)) + 1)


def _rebalance(key: tuple[int, int], left: _Node | None, right: _Node | None) -> _Node:
    if _height(left) > _height(right) + 1:
        if _height(left.left) >= _height(inner := left.right):
            return _make_node(left.key, left.left, _make_node(key, inner, right))
        return _make_node(
            inner.key,
            _make_node(left.key, left.left, inner.left),
            _make_node(key, inner.right, right),
        )
    if _height(right) > _height(left) + 1:
        if _height(right.right) >= _height(inner := right.left):
            return _make_node(right.key, _make_node(key, left, inner), right.right)
        return _make_node(
            inner.key,
            _make_node(key, left, inner.left),
            _make_node(right.key, inner.right, right.right),
        )
    return _make_node(key, left, right)


def _insert(node: _Node | None, key: tuple[int, int]) -> _Node:
    if not node:
        return _make_node(key, None, None)
    if key < node.key:
        return _rebalance(node.key, _insert(node.left, key), node.right)
    return _rebalance(node.key, node.left, _insert(node.right, key))


def _pop_ceiling(
    node: _Node | None, min_capacity: int
) -> tuple[tuple[int, int] | None, _Node | None]:
    if not node:
        return None, None
    if node.key[0] < min_capacity:
        ceiling_key, right = _pop_ceiling(node.right, min_capacity)
        return ceiling_key, _rebalance(node.key, node.left, right)
    ceiling_key, left = _pop_ceiling(node.left, min_capacity)
    if ceiling_key:
        return ceiling_key, _rebalance(node.key, left, node.right)
    successor, right = _pop_ceiling(node.right, min_capacity)
    return node.key, _rebalance(successor, left, right) if successor else left


@dataclass(frozen=True)
class ShardPlan:
    """Shard assignments as inclusive, zero-based [first, last, shard] ranges over groups sorted by descending size."""

    stretches: list[list[int]]
    shards: int


def best_fit_decreasing(
    sizes: np.ndarray, counts: np.ndarray, capacity: int
) -> ShardPlan:
    """Pack groups given their descending ``sizes`` and ``counts``. A group above ``capacity`` gets its own shard."""
    tree = ShardCapacityTree()
    ranges = []
    num_shards = 0
    for size, remaining in zip(map(int, sizes), map(int, counts)):
        while remaining:
            free_capacity, shard = tree.take_tightest(size) or (capacity, num_shards)
            num_assigned = (
                min(max(free_capacity // size, 1), remaining) if size else remaining
            )
            tree.add(free_capacity - num_assigned * size, shard)
            _extend_ranges(ranges, num_assigned, shard)
            num_shards = max(num_shards, shard + 1)
            remaining = remaining - num_assigned
    return ShardPlan(ranges, num_shards)


def pack_fixed_shards(sizes: np.ndarray, counts: np.ndarray, shards: int) -> ShardPlan:
    """Run best-fit-decreasing with all ``shards`` open from the start, using the average load as their capacity.

    A group that fits nowhere goes to the least-loaded shard and closes it, lowering the target load of the others.
    """
    # All open shards have the same target load, so the tree omits it from the free capacity and stores the negated load.
    tree = ShardCapacityTree()
    ranges = []
    total_open_load = int(sizes @ counts)
    open_shards = shards
    for shard in range(shards):
        tree.add(0, shard)
    for size, remaining in zip(map(int, sizes), map(int, counts)):
        while remaining:
            target_load = total_open_load // open_shards
            negated_load, shard = (
                tree.take_tightest(size - target_load) or tree.take_roomiest()
            )
            num_assigned = (
                min(max((target_load + negated_load) // size, 1), remaining)
                if size
                else remaining
            )
            if (
                load := num_assigned * size - negated_load
            ) > target_load and open_shards > 1:
                total_open_load = total_open_load - load
                open_shards = open_shards - 1
            else:
                tree.add(-load, shard)
            _extend_ranges(ranges, num_assigned, shard)
            remaining -= num_assigned
    return ShardPlan(ranges, len({shard for *_, shard in ranges}))


def _extend_ranges(ranges: list[list[int]], num_groups: int, shard: int) -> None:
    """Assign the next ``num_groups`` groups to ``shard``."""
    if not ranges or ranges[-1][2] != shard:
        start = ranges[-1][1] + 1 if ranges else 0
        ranges.append([start, start - 1, shard])
    ranges[-1][1] += num_groups


def assign_shards(
    df: DataFrame,
    size: Column,
    group_key: Column,
    capacity: int | None = None,
    shards: int | None = None,
    id_column: str = "doc_id",
) -> DataFrame:
    """Add ``shard`` and ``slot`` (position within the shard) columns, both zero-based and contiguous.

    Pass ``capacity`` to pack into few shards of at most that size, or ``shards`` to get at most that many shards of
    nearly equal size. Rows with the same ``group_key``, including null, get consecutive slots in one shard, ordered
    by id. Null or negative sizes count as 0, and each duplicate row gets its own slot. Existing shard and slot columns
    are replaced, and empty input yields empty output. All columns are shuffled, so pass a digest instead of long text.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError("Give either a capacity or a number of shards, of at least 1")
    size = greatest(size.cast("bigint"), lit(0))
    items_df = df.select(
        struct("*"), id_column, size, group_key, monotonically_increasing_id()
    )
    items_df = materialize(items_df.toDF("row", "id", "size", "group", "item"))

    groups = SaltedGroups(items_df, ["group"], "item", falling_size=-F.sum("size"))
    ranked_df, _ = number_rows(
        groups.table, ["falling_size", "group"], "turn", after=-1
    )
    histogram = (
        ranked_df.groupBy("falling_size").count().toArrow().sort_by("falling_size")
    )
    sizes = -histogram["falling_size"].to_numpy()
    counts = histogram["count"].to_numpy()
    plan = (
        pack_fixed_shards(sizes, counts, shards)
        if shards
        else best_fit_decreasing(sizes, counts, capacity)
    )

    assigned_df = groups.attach(_with_shards(ranked_df, plan)).select(
        "row", "shard", "turn", "id", "item"
    )
    numbered_df, _ = number_rows(assigned_df, ["shard", "turn", "id", "item"], "number")
    with_offsets_df = SaltedGroups(
        numbered_df, ["shard"], "number", first=F.min("number")
    ).attach()
    input_columns = [
        col("row")[name].alias(name) for name in df.drop("shard", "slot").columns
    ]
    return with_offsets_df.select(
        *input_columns, "shard", (col("number") - col("first")).alias("slot")
    )


def _with_shards(ranked_df: DataFrame, plan: ShardPlan) -> DataFrame:
    """Range-join each group to its shard, using blocks of 4,096 group indices as the join key to avoid skew."""
    columns = np.array(plan.stretches, np.int64).reshape(-1, 3).T
    ranges_df = ranked_df.sparkSession.createDataFrame(
        pa.table(list(columns), ["first", "last", "shard"])
    )
    blocks = sequence(shiftright("first", _BLOCK_BITS), shiftright("last", _BLOCK_BITS))
    joined_df = ranked_df.withColumn("block", shiftright("turn", _BLOCK_BITS)).join(
        ranges_df.withColumn("block", explode(blocks)), "block"
    )
    return joined_df.filter("turn BETWEEN first AND last").withColumn(
        "shard", col("shard").cast("int")
    )


def write_shards(
    docs_df: DataFrame,
    assignments_df: DataFrame,
    output_path: str,
    id_column: str = "doc_id",
) -> None:
    """Write documents as Parquet, partitioned by shard and sorted by slot. Document ids must be unique.

    A large shard is written by multiple tasks, and its file names sort in slot order.
    """
    sharded_df = docs_df.drop("shard", "slot").join(
        assignments_df.select(id_column, "shard", "slot"), id_column
    )
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_path)
