"""Tests for caching, salted groups, sampling, tiled comparison and connected components."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql.functions import col, count, expr, spark_partition_id, when

from filmlake.llm.components import connected_components
from filmlake.llm.groups import SaltedGroups, bounded_sample
from filmlake.llm.tasks import BoundedCache
from filmlake.llm.tiles import compare_in_tiles
from filmlake.runtime import session_settings
from tests.llm.support import reference_connected_components
from tests.support import collect_sorted_tuples, values


def test_cache_is_bounded_and_skips_long_keys():
    cache = BoundedCache(len, size=3)
    assert [cache["x" * length] for length in (*range(10), 1000)] == [*range(10), 1000]
    assert len(cache) <= 3 and 1000 not in cache.values()


def test_salted_join_spreads_hot_key_across_tasks_without_aqe_or_broadcast(spark):
    df = spark.range(9000).withColumn("key", when(col("id") % 3 == 0, col("id")))
    with session_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        joined = (
            SaltedGroups(df, ["key"], "id", size=count("*"))
            .attach()
            .withColumn("task", spark_partition_id())
        )
        joined = joined.collect()
    assert Counter(row.size for row in joined) == {6000: 6000, 1: 3000}
    assert max(Counter(row.task for row in joined).values()) < 4000


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    df = spark.range(5000)
    sampled_ids = values(bounded_sample(df, "id", 100), "id")
    assert len(sampled_ids) == 100 and sampled_ids == values(
        bounded_sample(df.repartition(3), "id", 100), "id"
    )
    assert bounded_sample(df, "id", 5000).count() == 5000


def test_skewed_cell_is_split_into_small_tiles_covering_each_pair_once(spark):
    def list_tile_ids(tiles):
        for left, right in tiles:
            yield pa.record_batch(
                {
                    "members": [left["id"].to_pylist()],
                    "visitors": [right["id"].to_pylist()],
                }
            )

    df = spark.range(300).withColumn("cell", expr("if(id < 200, 0, id div 2)"))
    tiles = compare_in_tiles(
        df,
        df,
        ["cell"],
        (20, 50),
        list_tile_ids,
        "members array<long>, visitors array<long>",
    ).collect()
    pairs = sorted(
        (left_id, right_id)
        for tile in tiles
        for left_id in tile.members
        for right_id in tile.visitors
    )
    assert pairs == [
        (a, b)
        for a in range(300)
        for b in range(300)
        if max(a, b) < 200 or a // 2 == b // 2
    ]
    assert (
        max(len(tile.members) for tile in tiles) <= 40
        and max(len(tile.visitors) for tile in tiles) <= 100
    )


def test_connected_components_on_long_path_star_and_random_edges(spark):
    rng = random.Random(1)
    path = rng.sample(range(-100, 100), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 700)),
        (7, 7),
        (2000, 2000),
    ]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(200)
    ] * 2
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(spark.createDataFrame(edges, "id long, root long"))
    assert collect_sorted_tuples(actual, "id", "root") == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
