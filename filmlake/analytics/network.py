"""Algorithms on the co-star graph, in which two actors share an edge if a film credits both.

Edges are not materialized, since a cast of n actors has O(n^2) of them. The algorithms use the bipartite actor-cast
graph instead, with one row per actor of each distinct cast. Lineage is truncated as they iterate.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, PandasCogroupedOps, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    explode_outer,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from filmlake.analytics.pairs import find_recurring_pairs
from filmlake.functions.lists import actors
from filmlake.operators.keyed import lookup
from filmlake.runtime import COMPRESSION, IterationResults, run_in_parallel, materialize

DAMPING = 0.85
ITERATIONS = 20
_CHECKPOINT_INTERVAL = 5
_MEMBERSHIPS_PER_BLOCK = 500_000
# Keep row groups small: routing table rows are large, and readers decode a whole row group at once.
_ROUTE_GROUP_BYTES = 4 * 2**20
_ROUTES_SCHEMA = (
    "block bigint, shard bigint, nodes array<bigint>, link_weights array<bigint>, "
    "members array<int>, casts array<int>, copies array<bigint>"
)
_CONTRIBUTIONS_SCHEMA = "block bigint, shard bigint, amounts array<double>"


def _get_cast_memberships(bronze: DataFrame) -> DataFrame:
    """Return (cast_id, copies, size, actor) per actor of each distinct cast. ``copies`` is the cast's row count."""
    casts = bronze.groupBy(sort_array(actors()).alias("actors")).agg(
        F.count("*").alias("copies")
    )
    casts = casts.withColumn("cast_id", monotonically_increasing_id())
    members = casts.select(
        "cast_id", "copies", size("actors").alias("size"), explode_outer("actors")
    )
    return materialize(members.withColumnRenamed("col", "actor")).where("size > 0")


def components(bronze: DataFrame) -> DataFrame:
    """Return each actor's connected component, labelled by its minimum actor name, and the component's size.

    Uses randomised contraction (Bögeholz et al., ICDE 2020): every node merges into its neighbour with the lowest
    hash. The graph shrinks by a constant factor per iteration, so even a long chain converges quickly.
    """
    members = _get_cast_memberships(bronze).select(
        "cast_id", col("actor").alias("node")
    )
    cast_window = Window.partitionBy("cast_id")
    parent_maps, checkpoints = [], IterationResults()
    for seed in count():
        min_hash_node = F.min(struct(xxhash64(lit(seed), "node"), "node")).over(
            cast_window
        )
        candidates = members.select("node", min_hash_node.alias("lowest")).groupBy(
            "node"
        )
        parent_maps.append(
            materialize(candidates.agg(F.min("lowest")["node"].alias("into")))
        )
        casts = (
            lookup(members, parent_maps[-1], "node")
            .groupBy("cast_id")
            .agg(collect_set("into").alias("nodes"))
        )
        members = checkpoints.replace(
            casts.where(size("nodes") > 1).select(
                "cast_id", explode("nodes").alias("node")
            )
        )
        if members.isEmpty():
            break

    roots = parent_maps.pop()
    for parent_map in reversed(parent_maps):
        resolved = lookup(parent_map, roots.toDF("into", "root"), "into", "left")
        roots = resolved.select("node", coalesce("root", "into").alias("into"))
    roots = materialize(roots)
    component_stats = roots.groupBy("into").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return (
        lookup(roots, component_stats, "into")
        .drop("into")
        .withColumnRenamed("node", "actor_name")
    )


def separation(bronze: DataFrame) -> DataFrame:
    """Return each actor's distance in ``hops`` from the actor with the most films, and their predecessor (``via``).

    Uses breadth-first search. Each level rewrites only the memberships of previously unvisited actors, so the
    long tail of distant actors is cheap.
    """
    members = _get_cast_memberships(bronze)
    film_counts = members.groupBy("actor").agg(F.sum("copies").alias("films"))
    top_actor = film_counts.orderBy(desc("films"), "actor").first()
    source = lit(top_actor and top_actor["actor"]).cast("string")

    hops = col("hops")
    level = members.select(
        "cast_id", "actor", when(col("actor") == source, 0).alias("hops")
    )
    predecessor = F.min(when(hops.isNotNull(), col("actor"))).over(
        Window.partitionBy("cast_id")
    )
    levels = IterationResults()
    for distance in count(1):
        candidates = level.withColumn("via", predecessor).where(
            hops.isNull() & isnotnull("via")
        )
        frontier = candidates.groupBy("actor").agg(
            lit(distance).alias("hops"), F.min("via").alias("via")
        )
        unvisited = lookup(
            level.where(hops.isNull()).select("cast_id", "actor"),
            frontier,
            "actor",
            "left",
        )
        level = levels.store(unvisited)
        if level.where(hops.isNotNull()).isEmpty():
            break

    paths = levels.all_rows().where(hops.isNotNull()).drop("cast_id").distinct()
    return film_counts.join(paths, "actor", "left").select(
        col("actor").alias("actor_name"),
        source.alias("source_actor"),
        when(col("actor") == source, 0).otherwise(hops).alias("hops"),
        "via",
    )


def influence(bronze: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """Return each non-isolated actor's degree (``costars``) and PageRank, with edges weighted by shared films."""
    members = _get_cast_memberships(bronze).where("size > 1")
    weighted_degrees = members.groupBy("actor").agg(
        F.sum(col("copies") * (col("size") - 1)).alias("link_weight")
    )
    nodes = materialize(
        weighted_degrees.withColumn("node", monotonically_increasing_id())
    )
    indexed_members = materialize(
        lookup(members, nodes, "actor").drop("actor"), compression=COMPRESSION
    )
    costars, ranks = run_in_parallel(
        bronze.sparkSession,
        lambda: materialize(
            _count_costars(indexed_members.withColumnRenamed("node", "actor"))
        ).toDF("node", "costars"),
        lambda: _page_rank(indexed_members, nodes, iterations),
    )
    node_metrics = nodes.join(costars, "node").join(ranks, "node")
    return node_metrics.selectExpr(
        "actor AS actor_name", "costars", "rank AS influence"
    )


def _page_rank(members: DataFrame, nodes: DataFrame, iterations: int) -> DataFrame:
    """Compute PageRank by summing contributions per cast. Each actor receives the cast's sum minus their own share.

    Casts are partitioned into blocks and actors into shards. The actors a block needs from a shard never change, so
    each iteration shuffles only arrays of values without keys, in the order given by the routing table.
    """
    uniform_rank = 1 / max(nodes.count(), 1)
    if iterations < 1:
        return nodes.select("node", lit(uniform_rank).alias("rank"))
    routes = _build_routing_table(members)

    def compute_contribs(block: pd.DataFrame, messages: pd.DataFrame) -> pd.DataFrame:
        ranks = dict(zip(messages["shard"], messages["amounts"]))
        rows = list(block.itertuples())
        outgoing = [
            (ranks.get(row.shard, uniform_rank) / row.link_weights)[row.members]
            * row.copies
            for row in rows
        ]
        cast_totals = np.bincount(
            np.concatenate(list(block["casts"])), np.concatenate(outgoing)
        )
        incoming = [
            np.bincount(row.members, cast_totals[row.casts] - contrib)
            for row, contrib in zip(rows, outgoing)
        ]
        return block[["block", "shard"]].assign(amounts=incoming)

    def compute_ranks(shard: pd.DataFrame, contribs: pd.DataFrame) -> pd.DataFrame:
        joined = shard.merge(contribs, on="block")
        node_ids, inverse_idx = np.unique(
            np.concatenate(list(joined["nodes"])), return_inverse=True
        )
        totals = np.bincount(inverse_idx, np.concatenate(list(joined["amounts"])))
        return pd.DataFrame(
            {"node": node_ids, "rank": (1 - DAMPING) * uniform_rank + DAMPING * totals}
        )

    def send_ranks(shard: pd.DataFrame, contribs: pd.DataFrame) -> pd.DataFrame:
        node_ids, ranks = (
            column.to_numpy() for _, column in compute_ranks(shard, contribs).items()
        )
        return shard[["block", "shard"]].assign(
            amounts=[ranks[node_ids.searchsorted(ids)] for ids in shard["nodes"]]
        )

    def cogroup_routes(
        amounts: DataFrame, key: str, routing_table: DataFrame
    ) -> PandasCogroupedOps:
        # Re-alias the routing table to avoid an ambiguous self-join: it is already in the lineage of ``amounts``.
        return (
            routing_table.toDF(*routing_table.columns)
            .groupBy(key)
            .cogroup(amounts.groupBy(key))
        )

    blocks = routes.drop("nodes")
    shards = routes.select("block", "shard", "nodes")
    messages, checkpoints = (
        members.sparkSession.createDataFrame([], _CONTRIBUTIONS_SCHEMA),
        IterationResults(),
    )
    for iteration in range(1, iterations + 1):
        contribs = cogroup_routes(messages, "block", blocks).applyInPandas(
            compute_contribs, _CONTRIBUTIONS_SCHEMA
        )
        if iteration % _CHECKPOINT_INTERVAL == 0:
            contribs = checkpoints.replace(contribs)
        messages = cogroup_routes(contribs, "shard", shards).applyInPandas(
            send_ranks, _CONTRIBUTIONS_SCHEMA
        )
    return cogroup_routes(contribs, "shard", shards).applyInPandas(
        compute_ranks, "node bigint, rank double"
    )


def _build_routing_table(members: DataFrame) -> DataFrame:
    """Build one row per cast block and actor shard, with the sorted ``nodes`` they share and their ``link_weights``.

    The other arrays have one element per membership: its index in ``nodes``, block-local cast index and cast row count.
    """

    def build_block_routes(block: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for key, group in block.assign(cast=pd.factorize(block["cast_id"])[0]).groupby(
            ["block", "shard"]
        ):
            node_ids, first_idx, inverse_idx = np.unique(
                group["node"].to_numpy(), return_index=True, return_inverse=True
            )
            weights, casts, copies = (
                group[name].to_numpy() for name in ("link_weight", "cast", "copies")
            )
            rows.append(
                (
                    *key,
                    node_ids,
                    weights[first_idx],
                    inverse_idx.astype(np.int32),
                    casts.astype(np.int32),
                    copies,
                )
            )
        return pd.DataFrame(rows)

    num_buckets = max(
        members.sparkSession.sparkContext.defaultParallelism,
        members.count() // _MEMBERSHIPS_PER_BLOCK,
    )
    buckets = {
        "block": pmod(xxhash64("cast_id"), num_buckets),
        "shard": pmod(xxhash64("node"), num_buckets),
    }
    edges = members.drop("size").withColumns(buckets)
    return materialize(
        edges.groupBy("block").applyInPandas(build_block_routes, _ROUTES_SCHEMA),
        _ROUTE_GROUP_BYTES,
        COMPRESSION,
    )


def _count_costars(members: DataFrame) -> DataFrame:
    """Return the exact number of distinct co-stars per actor.

    Summing cast sizes counts a co-star once per shared cast, so repeat co-occurrences are subtracted.
    """
    per_cast_counts = members.select("actor", (col("size") - 1).alias("partners"))
    recurring_pairs = find_recurring_pairs(members, "cast_id")
    corrections = recurring_pairs.select(
        explode(array("actor_a", "actor_b")), 1 - col("occasions")
    )
    return (
        per_cast_counts.union(corrections)
        .groupBy("actor")
        .agg(F.sum("partners").alias("costars"))
    )
