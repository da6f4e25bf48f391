"""Cast analytics: recurring co-star pairs and films with similar casts."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    sqrt,
    when,
    xxhash64,
)

from filmlake.analytics.pairs import find_recurring_pairs
from filmlake.functions.lists import actors
from filmlake.functions.numbers import total
from filmlake.operators.keyed import lookup, semi_join
from filmlake.runtime import repartition_for_write, materialize, partition_count

SIMILARITY_THRESHOLD = Fraction(3, 5)
MIN_CAST_SIZE = 4


def get_costar_pairs(bronze: DataFrame) -> DataFrame:
    """Return actor pairs that co-occur under at least two film ids, with their films' revenue.

    Duplicate rows of a film are pre-aggregated into one row.
    """
    casts = bronze.groupBy("uuid", sort_array(actors()).alias("actors")).agg(
        F.min("seq").alias("cast_id"),
        F.count("*").alias("copies"),
        total("revenue").alias("total_revenue"),
    )
    members = (
        materialize(casts)
        .withColumn("size", size("actors"))
        .withColumn("actor", explode("actors"))
    )
    return find_recurring_pairs(members, "uuid", "copies", "total_revenue").selectExpr(
        "actor_a",
        "actor_b",
        "occasions AS shared_ids",
        "bigint(copies) AS shared_rows",
        "total_revenue",
    )


def find_similar_casts(
    bronze: DataFrame,
    threshold: Fraction = SIMILARITY_THRESHOLD,
    min_cast_size: int = MIN_CAST_SIZE,
) -> DataFrame:
    """Return all row pairs with different ids whose casts have a Jaccard similarity of at least ``threshold``.

    The similarity join is exact. It runs on distinct casts, then expands the matches back to rows.
    """
    films = materialize(
        bronze.select("seq", "uuid", sort_array(actors()).alias("actors"))
    )
    films = films.filter(size("actors") >= min_cast_size)
    has_multiple_ids = (F.min("uuid") != F.max("uuid")).alias("several_ids")
    casts = materialize(
        films.groupBy("actors").agg(F.min("seq").alias("cast_id"), has_multiple_ids)
    )

    candidates = _candidates(casts, threshold).union(
        casts.filter("several_ids").select("cast_id", "cast_id")
    )
    pairs = materialize(_verify_candidate_pairs(candidates, casts, threshold))
    matched_casts = semi_join(
        casts,
        pairs.select(explode(array("cast_a", "cast_b")).alias("cast_id")),
        "cast_id",
    )
    matched_films = lookup(films, matched_casts, "actors").select(
        "cast_id", "uuid", "seq"
    )
    return _expand_to_row_pairs(
        pairs, materialize(repartition_for_write(matched_films))
    )


def _verify_candidate_pairs(
    pairs: DataFrame, casts: DataFrame, threshold: Fraction
) -> DataFrame:
    for side in "ab":
        pairs = pairs.join(
            casts.selectExpr(f"cast_id AS cast_{side}", f"actors AS actors_{side}"),
            f"cast_{side}",
        )
    overlap = size(array_intersect("actors_a", "actors_b"))
    union_size = size("actors_a") + size("actors_b") - overlap
    matches = pairs.filter(overlap >= _ceil_fraction(union_size, threshold))
    return matches.select(
        "cast_a",
        "cast_b",
        overlap.alias("shared_actors"),
        (overlap / union_size).alias("similarity"),
    )


def _expand_to_row_pairs(pairs: DataFrame, films: DataFrame) -> DataFrame:
    """Expand cast pairs to row pairs.

    A cast's n rows are salted into about sqrt(n) blocks to spread them across tasks. A heavily duplicated film gets
    dedicated blocks, which rows with the same id skip in the join.
    """
    id_counts = films.groupBy("cast_id", "uuid").agg(F.count("*").alias("copies"))
    id_counts = lookup(
        id_counts,
        id_counts.groupBy("cast_id").agg(F.count("*").alias("ids")),
        "cast_id",
    )
    salts = (
        pmod(xxhash64(key), floor(sqrt(count)))
        for key, count in (("uuid", "ids"), ("seq", "copies"))
    )
    salted = lookup(films, id_counts, ["cast_id", "uuid"]).select(
        "cast_id", xxhash64(*salts), "uuid", "seq"
    )
    salted = salted.toDF("cast_b", "block", "uuid_b", "seq_b")
    sole_id = when(F.min("uuid_b") == F.max("uuid_b"), F.min("uuid_b")).alias("sole_id")

    probes = pairs.join(salted.groupBy("cast_b", "block").agg(sole_id), "cast_b")
    probes = probes.join(films.toDF("cast_a", "uuid_a", "seq_a"), "cast_a").filter(
        "NOT uuid_a <=> sole_id"
    )
    probes = probes.repartition(partition_count(films.sparkSession), "cast_b", "block")
    pairs = probes.join(salted, ["cast_b", "block"]).filter(
        "uuid_a < uuid_b OR (uuid_a > uuid_b AND cast_a != cast_b)"
    )
    ordered_seqs = least("seq_a", "seq_b").alias("seq_a"), greatest(
        "seq_a", "seq_b"
    ).alias("seq_b")
    return pairs.select(*ordered_seqs, "shared_actors", "similarity")


def _ceil_fraction(count: Column, fraction: Fraction) -> Column:
    """Return the ceiling of ``count * fraction``."""
    return ceil(count * fraction.numerator / fraction.denominator)


def _candidates(casts: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate candidate cast pairs by prefix filtering (Xiao et al., "PPJoin", WWW 2008).

    With each cast sorted by ascending actor frequency, two similar casts must share an actor in their
    prefixes. The most frequent actors sort last, which keeps hot keys out of the join.
    """
    members = casts.select(
        "cast_id", size("actors").alias("size"), explode("actors").alias("actor")
    )
    rank = row_number().over(Window.partitionBy("cast_id").orderBy("count", "actor"))
    ranked = lookup(members, members.groupBy("actor").count(), "actor").withColumn(
        "rest", col("size") - rank + 1
    )
    prefixes = ranked.filter(
        (col("rest") >= _ceil_fraction(col("size"), threshold)) & (col("count") > 1)
    )
    prefixes = materialize(prefixes.select("actor", "count", "cast_id", "size", "rest"))

    overlap_ratio = threshold / (1 + threshold)
    index_prefixes = prefixes.filter(
        col("rest") >= _ceil_fraction(2 * col("size"), overlap_ratio)
    )
    # Salt an actor in n casts across sqrt(n) blocks, since the join output can be far larger than its input.
    num_blocks = floor(sqrt("count"))
    left = index_prefixes.select(
        "actor", explode(sequence(lit(0), num_blocks - 1)), "cast_id", "size", "rest"
    )
    right = prefixes.select(
        "actor", pmod(xxhash64("cast_id"), num_blocks), "cast_id", "size", "rest"
    )
    join_keys = ["actor", "block"]
    left = left.toDF(*join_keys, "cast_a", "size_a", "rest_a").repartition(
        partition_count(casts.sparkSession), *join_keys
    )
    prefix_matches = left.join(
        right.toDF(*join_keys, "cast_b", "size_b", "rest_b"), join_keys
    )
    positional_filter = least("rest_a", "rest_b") >= _ceil_fraction(
        col("size_a") + col("size_b"), overlap_ratio
    )
    is_ordered = expr("size_a < size_b OR (size_a = size_b AND cast_a < cast_b)")
    return (
        prefix_matches.filter(is_ordered & positional_filter)
        .select("cast_a", "cast_b")
        .distinct()
    )
