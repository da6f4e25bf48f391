"""Skew-aware co-occurrence counting for actors who share a cast more than once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    least,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from filmlake.functions.numbers import total
from filmlake.operators.keyed import lookup
from filmlake.runtime import partition_count

# An actor in more casts than this is salted across several tasks.
CASTS_PER_TASK = 1_000
# A large cast is split into blocks of about this many actors.
ACTORS_PER_BLOCK = 64


def find_recurring_pairs(
    members: DataFrame, occurrence_col: str, *sum_cols: str
) -> DataFrame:
    """Return pairs (actor_a, actor_b) that co-occur at least twice, with their count and the sums of ``sum_cols``.

    ``members`` has one row per cast_id and actor, with the cast's ``size``. The count, ``occasions``, treats casts
    with the same ``occurrence_col`` value as one co-occurrence.

    Actors who occur only once are dropped. The rest are assigned to blocks by their largest cast, and each block
    receives its actors' casts once, as arrays. It counts their co-occurrences with more frequent actors locally and
    shuffles only the pairs that can recur. A large cast is thus spread over many tasks but replicated per block rather
    than per actor, and a hot-key actor, who has few more frequent co-stars, receives very little data.
    """
    replicas = _casts_by_block(members, occurrence_col, sum_cols).repartition(
        partition_count(members.sparkSession), "block"
    )
    exploded = replicas.select(
        "*",
        col("rising.actor").alias("names"),
        posexplode("rising").alias("place", "member"),
    )
    more_frequent_actors = F.slice("names", col("place") + 2, F.size("names"))
    cooccurrences = exploded.filter("member.block = block").withColumn(
        "partner", explode(more_frequent_actors)
    )

    sums = [total(name).alias(name) for name in sum_cols]
    is_salted = (col("member.casts") > CASTS_PER_TASK).alias("split")
    grouped = cooccurrences.groupBy(
        "block", col("member.actor").alias("actor"), is_salted, "partner"
    )
    candidates = grouped.agg(
        count_distinct("occasion").alias("occasions"), *sums
    ).filter("occasions > 1 OR split")
    pair_keys = least("actor", "partner").alias("actor_a"), greatest(
        "actor", "partner"
    ).alias("actor_b")
    return (
        candidates.groupBy(*pair_keys)
        .agg(F.sum("occasions").alias("occasions"), *sums)
        .filter("occasions > 1")
    )


def _casts_by_block(
    members: DataFrame, occurrence_col: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Replicate each cast per ``block``. ``rising`` lists actors by ascending frequency, from the block's first on."""
    actor_stats = members.groupBy("actor").agg(
        count("*").alias("casts"),
        (F.min(occurrence_col) != F.max(occurrence_col)).alias("recurs"),
        F.max(struct("size", "cast_id")).alias("largest"),
    )
    salted_block = xxhash64(
        "actor", pmod(F.hash(occurrence_col), ceil(col("casts") / CASTS_PER_TASK))
    )
    cast_block = xxhash64(
        "largest.cast_id",
        pmod(F.hash("actor"), ceil(col("largest.size") / ACTORS_PER_BLOCK)),
    )
    member = struct(
        "casts",
        "actor",
        when(col("casts") > CASTS_PER_TASK, salted_block)
        .otherwise(cast_block)
        .alias("block"),
    )
    casts = (
        lookup(members, actor_stats.filter("recurs"), "actor")
        .groupBy("cast_id", col(occurrence_col).alias("occasion"), *sum_cols)
        .agg(sort_array(collect_list(member)).alias("rising"))
    )
    size = F.size("rising")
    replicas = casts.withColumn(
        "block", explode(array_distinct(F.slice("rising.block", 1, size - 1)))
    )
    block_suffix = F.slice(
        "rising", expr("int(array_position(rising.block, block))"), size
    )
    return replicas.select("block", "occasion", *sum_cols, block_suffix.alias("rising"))
