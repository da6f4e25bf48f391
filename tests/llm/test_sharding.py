from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from filmlake.llm import queries, sharding
from tests.llm.support import EDGE_CASE_TEXTS, read_table_rows, with_conflicting_columns
from tests.support import write_rows


def reference_best_fit(sizes: list[int], capacity: int) -> list[int]:
    """Return the best-fit decreasing shard assignment for each size, largest first."""
    free_space, assignments = [], []
    for size in sorted(sizes, reverse=True):
        shard = min(
            (n for n, free in enumerate(free_space) if free >= size),
            key=free_space.__getitem__,
            default=len(free_space),
        )
        free_space += [capacity] * (shard == len(free_space))
        free_space[shard] -= size
        assignments.append(shard)
    return assignments


def reference_balanced_loads(sizes: list[int], num_shards: int) -> list[int]:
    """Return each shard's load after balancing the sizes across a fixed number of shards."""
    loads = [0] * num_shards
    open_shards = list(range(num_shards))
    for size in sorted(sizes, reverse=True):
        target_load = (
            sum(sizes) - sum(loads) + sum(loads[i] for i in open_shards)
        ) // len(open_shards)
        candidates = [i for i in open_shards if loads[i] + size <= target_load]
        shard = max(
            candidates,
            key=loads.__getitem__,
            default=min(open_shards, key=loads.__getitem__),
        )
        loads[shard] += size
        if not candidates:
            open_shards.remove(shard)
    return loads


def get_shard_loads(rows: list) -> dict[int, int]:
    """Return the total size of each shard, asserting that its slots are contiguous from 0."""
    slots_by_shard = defaultdict(list)
    loads = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        loads[row.shard] += max(row.size or 0, 0)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return loads


@pytest.mark.parametrize("seed", range(10))
def test_histogram_packing_matches_per_item_packing(seed):
    rng = random.Random(seed)
    sizes = [int(rng.expovariate(1 / 30)) for _ in range(500)]
    distinct_sizes, counts = (
        array[::-1] for array in np.unique(sizes, return_counts=True)
    )
    plan = sharding.best_fit_decreasing(distinct_sizes, counts, 100)
    assignments = [
        shard for first, last, shard in plan.stretches for _ in range(first, last + 1)
    ]
    assert assignments == reference_best_fit(sizes, 100)
    assert all(
        sharding.pack_fixed_shards(distinct_sizes, counts, num_shards).shards
        <= num_shards
        for num_shards in (1, 7, 200, 1000)
    )


def test_shard_capacity_tree_stays_balanced():
    tree = sharding.ShardCapacityTree()
    for capacity in range(4096):
        tree.add(capacity, capacity)
    assert [tree.take_tightest(1000) for _ in range(2072)] == [
        (capacity, capacity) for capacity in range(1000, 3072)
    ]
    assert tree.height <= 15 and tree.take_tightest(4096) is None


def test_shard_documents_balances_24_shards_and_colocates_duplicates(spark, data_dir):
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_table_rows(data_dir, "documents")
    }
    rows = queries.shard_documents(spark, data_dir).collect()
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes")
        for doc_id, text in sorted(texts.items())
    ]
    assert sorted(row[:4] for row in rows) == expected
    loads = get_shard_loads(rows)
    assert sorted(loads) == list(range(24)) and max(loads.values()) < 1.02 * min(
        loads.values()
    )
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    group_sizes = [
        (len(text) + 8) * count for text, count in Counter(texts.values()).items()
    ]
    assert [loads[shard] for shard in range(24)] == reference_balanced_loads(
        group_sizes, 24
    )


@pytest.mark.parametrize("groups", [5, 24, 25, 47, 100, 241])
def test_equal_size_groups_are_distributed_evenly_across_shards(groups):
    plan = sharding.pack_fixed_shards(np.array([100]), np.array([groups]), 24)
    counts = Counter(
        shard for first, last, shard in plan.stretches for _ in range(first, last + 1)
    )
    assert counts.total() == groups and {counts[shard] for shard in range(24)} <= {
        groups // 24,
        groups // 24 + 1,
    }


def test_shard_documents_handles_equal_size_null_empty_and_long_texts(spark, tmp_path):
    texts = [None, "", EDGE_CASE_TEXTS[-1], *(f"{i:092d}" for i in range(100))]
    docs = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    write_rows(tmp_path / "documents.parquet", "doc_id long, text string", docs)
    rows = sorted(queries.shard_documents(spark, str(tmp_path)).collect())
    loads = get_shard_loads(rows)
    assert rows[0].shard == rows[1].shard and loads.pop(rows[2].shard) == rows[2].size
    assert len(loads) == 23 and set(loads.values()) == {400, 416, 500}


def test_hot_key_gets_dedicated_shard_and_others_stay_balanced(spark):
    rows = [(n, 10 + n % 7, None if n % 3 == 0 else n) for n in range(15_000)]
    rows += [rows[1], (None, None, -1), (-2, -5, -2)]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, size int, group long"),
        "shard",
        "item",
    )
    actual = sharding.assign_shards(
        docs_df, col("size"), col("group"), shards=6
    ).collect()
    assert (
        Counter(row[:3] for row in actual) == Counter(rows)
        and actual[0].item == "clash"
    )
    assert all((row.shard == 0) == (row.group is None) for row in actual)
    other_loads = [load for shard, load in get_shard_loads(actual).items() if shard]
    assert len(other_loads) == 5 and max(other_loads) < 1.01 * min(other_loads)


def test_fixed_capacity_shards_are_written_in_slot_order(spark, tmp_path):
    sizes = [(n * 37) % 90 + 1 for n in range(60)]
    docs_df = spark.createDataFrame(list(enumerate(sizes)), "doc_id long, size long")
    assignments_df = sharding.assign_shards(
        docs_df, col("size"), col("doc_id"), capacity=500
    )
    loads = get_shard_loads(assignments_df.collect())
    assert (
        max(loads.values()) <= 500
        and len(loads) == max(reference_best_fit(sizes, 500)) + 1
    )
    sharding.write_shards(docs_df, assignments_df, str(tmp_path / "shards"))
    for shard, load in loads.items():
        shard_data = pq.read_table(tmp_path / "shards" / f"shard={shard}").to_pydict()
        assert (
            shard_data["slot"] == list(range(len(shard_data["slot"])))
            and sum(shard_data["size"]) == load
        )


def test_assign_shards_handles_empty_input_and_rejects_conflicting_options(spark):
    docs_df = spark.createDataFrame([], "doc_id long")
    assert (
        sharding.assign_shards(docs_df, lit(1), col("doc_id"), shards=3).collect() == []
    )
    with pytest.raises(ValueError):
        sharding.assign_shards(docs_df, lit(1), col("doc_id"), capacity=5, shards=3)
