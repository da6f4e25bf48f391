"""Near-duplicate document detection using SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints are within Hamming distance ``radius`` if and only if their Hamming balls of half that radius,
rounded up for one and down for the other, share a variant. Each fingerprint therefore emits all variants in both
balls, equal variants are shuffled together, and the candidate pairs are deduplicated and verified.

At radius 3 the larger ball has 2,081 variants, far more bytes than a document. To reduce shuffle size, variants are
bucketed by the XOR of their bit fields. One row represents all variants of a fingerprint in one bucket and is
expanded after the shuffle. This takes 37 rows per fingerprint for 256 buckets and 232 for two million.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    isnull,
    shiftrightunsigned,
    struct,
)

from filmlake.functions.arrays import number_array
from filmlake.llm.components import LocalUnionFind, connected_components
from filmlake.llm.groups import SaltedGroups
from filmlake.llm.tiles import Tiles, compare_in_tiles
from filmlake.runtime import materialize, partition_count

SEED = 42

_BITS = 64
_MIN_BUCKET_BITS = 8
_HASHES_PER_BATCH = 2**16
_VARIANTS_PER_BATCH = 2**15
_PREFILTER_BITS = 21
# Fibonacci hashing multiplier (2**64 / golden ratio), which mixes all input bits into the high bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash as a bigint. A bit is set if it is set in more than half of the XXH64 shingle hashes.

    Text is split on ASCII whitespace, with A-Z lowercased. Every occurrence of a shingle counts. Text with fewer
    than ``shingle_words`` words forms a single shingle, and null or blank text has fingerprint 0.
    """

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(value.as_py() or b"", shingle_words) for value in texts],
            pa.int64(),
        )

    return simhash(text.cast("binary"))


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, SEED) for shingle in map(b" ".join, shingles)],
        "<u8",
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(
            hashes[start : start + _HASHES_PER_BATCH].view(np.uint8), bitorder="little"
        )
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").tobytes(),
        "little",
        signed=True,
    )


def near_duplicates(
    docs_df: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    radius: int = 3,
) -> DataFrame:
    """Return each row's id, `fingerprint` and ``component_id``, the minimum id in its connected component.

    Documents are linked when their fingerprints differ in at most ``radius`` bits. Null and empty texts share
    fingerprint 0 and are linked normally. Duplicate rows are preserved. Rows with a null id are never linked and
    get a null component. Other columns are ignored, and empty input yields empty output.
    """
    fingerprint_col = fingerprint(col(text_column), shingle_words).alias("fingerprint")
    fingerprints_df = materialize(
        docs_df.select(col(id_column).cast("bigint").alias("id"), fingerprint_col)
    )
    return link_fingerprints(fingerprints_df, radius).withColumnRenamed("id", id_column)


def drop_near_duplicates(
    docs_df: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    radius: int = 3,
) -> DataFrame:
    """Keep the document with the minimum id in each `near_duplicates` component, preserving all columns.

    If several rows share that id, only one is kept. All rows with a null id are kept.
    """
    components_df = near_duplicates(
        docs_df, id_column, text_column, shingle_words, radius
    )
    per_id = components_df.dropna(subset=id_column).groupBy(col(id_column).alias("id"))
    per_id = per_id.agg(
        bool_or(col(id_column) == col("component_id")).alias("kept"),
        count("*").alias("rows"),
    )
    duplicate_ids_df = materialize(per_id.filter("NOT kept OR rows > 1"))
    keyed_df = docs_df.dropna(subset=id_column).select(
        col(id_column).alias("id"), struct("*").alias("row")
    )
    result_dfs = [
        keyed_df.join(duplicate_ids_df, "id", "left_anti").select("row.*"),
        docs_df.filter(isnull(id_column)),
    ]
    if not (repeated_ids_df := duplicate_ids_df.filter("kept")).isEmpty():
        row_number = F.row_number().over(Window.partitionBy("id").orderBy("id"))
        result_dfs.append(
            keyed_df.join(repeated_ids_df, "id", "left_semi")
            .withColumn("turn", row_number)
            .filter("turn = 1")
            .select("row.*")
        )
    return reduce(lambda left, right: left.union(right), result_dfs)


def link_fingerprints(
    fingerprints_df: DataFrame, radius: int = 3, tile_rows: int = 50_000
) -> DataFrame:
    """Add ``component_id`` to materialised (id, fingerprint) rows, treating identical fingerprints as one node.

    A task holds about ``tile_rows`` small Hamming balls and eight times as many large ones at a time. Radii up to 6
    are practical; beyond that a ball has close to a million variants.
    """
    groups = SaltedGroups(
        fingerprints_df.filter("id IS NOT NULL"),
        ["fingerprint"],
        "id",
        first=F.min("id"),
    )
    distinct_df = materialize(groups.table)
    roots_df = connected_components(
        _links(
            distinct_df.select(col("first").alias("id"), "fingerprint"),
            radius,
            tile_rows,
        )
    )
    components_df = groups.attach(
        distinct_df.join(roots_df.withColumnRenamed("id", "first"), "first", "left")
    )
    components_df = components_df.select(
        "id", "fingerprint", coalesce("root", "first").alias("component_id")
    )
    return components_df.unionByName(
        fingerprints_df.filter("id IS NULL"), allowMissingColumns=True
    )


@dataclass(frozen=True)
class _HammingBall:
    """The variants within ``radius`` bits of a fingerprint, grouped by a bucket key of ``bucket_bits`` bits."""

    radius: int
    bucket_bits: int

    def flips(self) -> dict[int, np.ndarray]:
        """Return the bit-flip masks that generate the variants, keyed by the XOR of the variant and centre buckets."""
        masks_by_delta = defaultdict(list)
        for distance in range(self.radius + 1):
            for bits in combinations(range(_BITS), distance):
                delta = reduce(
                    int.__xor__, (1 << bit % self.bucket_bits for bit in bits), 0
                )
                masks_by_delta[delta].append(sum(1 << bit for bit in bits))
        return {
            delta: np.array(masks, np.uint64) for delta, masks in masks_by_delta.items()
        }


def _explode_buckets(fingerprints_df: DataFrame, ball: _HammingBall) -> DataFrame:
    """Explode each fingerprint into one row per bucket that contains any of its variants."""
    bit_fields = [
        shiftrightunsigned("fingerprint", offset)
        for offset in range(0, _BITS, ball.bucket_bits)
    ]
    centre_bucket = reduce(
        lambda left, right: left.bitwiseXOR(right), bit_fields
    ).bitwiseAND((1 << ball.bucket_bits) - 1)
    exploded_df = fingerprints_df.withColumn(
        "shift", explode(number_array(list(ball.flips())))
    )
    return exploded_df.withColumn("bucket", centre_bucket.bitwiseXOR(col("shift")))


def _links(fingerprints_df: DataFrame, radius: int, tile_rows: int) -> DataFrame:
    """Return (id, root) edges with the same connectivity as the pairs within ``radius``, at most one per id and tile."""
    num_buckets = max(
        32 * fingerprints_df.count() // tile_rows,
        partition_count(fingerprints_df.sparkSession),
    )
    bucket_bits = max(num_buckets.bit_length(), _MIN_BUCKET_BITS)
    small_ball = _HammingBall(radius // 2, bucket_bits)
    large_ball = _HammingBall(radius - radius // 2, bucket_bits)

    def find_edges(tiles: Tiles) -> Iterator[pa.RecordBatch]:
        small_masks = small_ball.flips()
        large_masks = large_ball.flips()
        for build_table, probe_table in tiles:
            ids = build_table["id"].to_numpy(), probe_table["id"].to_numpy()
            fingerprints = _fingerprints_as_uint64(
                build_table
            ), _fingerprints_as_uint64(probe_table)
            union_find = LocalUnionFind(*ids)
            for variant, left, right in _find_collisions(
                _iter_variants(build_table, small_masks),
                _iter_variants(probe_table, large_masks),
            ):
                is_match = _is_canonical_match(
                    fingerprints[0][left], fingerprints[1][right], variant, radius
                )
                union_find.link(
                    union_find.places(ids[0][left[is_match]]),
                    union_find.places(ids[1][right[is_match]]),
                )
            yield pa.record_batch(
                {"id": union_find.ids, "root": union_find.roots()}
            ).filter(union_find.ids != union_find.roots())

    bucketed_dfs = _explode_buckets(fingerprints_df, small_ball), _explode_buckets(
        fingerprints_df, large_ball
    )
    return compare_in_tiles(
        *bucketed_dfs,
        ["bucket"],
        (tile_rows, 8 * tile_rows),
        find_edges,
        "id long, root long",
    )


def _fingerprints_as_uint64(table: pa.Table) -> np.ndarray:
    return table["fingerprint"].to_numpy().view(np.uint64)


def _iter_variants(
    table: pa.Table, masks_by_delta: dict[int, np.ndarray]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Expand bucketed rows into batches of (row indices, matrix of each row's variants)."""
    fingerprints = _fingerprints_as_uint64(table)
    deltas = table["shift"].to_numpy()
    order = np.argsort(deltas)
    for group_indices in np.split(order, np.flatnonzero(np.diff(deltas[order])) + 1):
        masks = masks_by_delta[deltas[group_indices[0]]]
        batch_size = max(_VARIANTS_PER_BATCH // len(masks), 1)
        for start in range(0, len(group_indices), batch_size):
            row_indices = group_indices[start : start + batch_size]
            yield row_indices, fingerprints[row_indices, None] ^ masks


def _find_collisions(
    build_batches: Iterator[tuple], probe_batches: Iterator[tuple]
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (variant, build row, probe row) arrays for all matches between two `_iter_variants` streams.

    A hash prefilter rejects most probe variants before the binary search.
    """

    def hash_to_slot(variants: np.ndarray) -> np.ndarray:
        return (
            (variants * _HASH_MULTIPLIER) >> np.uint64(_BITS - _PREFILTER_BITS)
        ).view(np.int64)

    flat_batches = [
        (np.repeat(rows, variants.shape[1]), variants.ravel())
        for rows, variants in build_batches
    ]
    build_rows, build_variants = map(np.concatenate, zip(*flat_batches))
    order = np.argsort(build_variants)
    build_rows = build_rows[order]
    build_variants = build_variants[order]
    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    prefilter[hash_to_slot(build_variants)] = True

    for probe_rows, variants in probe_batches:
        candidate_indices = np.flatnonzero(prefilter[hash_to_slot(variants)])
        candidates = variants.ravel()[candidate_indices]
        starts = np.searchsorted(build_variants, candidates, "left")
        counts = np.searchsorted(build_variants, candidates, "right") - starts
        match_indices = np.repeat(
            starts - (np.cumsum(counts) - counts), counts
        ) + np.arange(counts.sum())
        yield build_variants[match_indices], build_rows[match_indices], np.repeat(
            probe_rows[candidate_indices // variants.shape[1]], counts
        )


def _is_canonical_match(
    small_centre: np.ndarray, large_centre: np.ndarray, variant: np.ndarray, radius: int
) -> np.ndarray:
    """Return whether each pair is within ``radius`` and ``variant`` is its canonical collision.

    In the canonical collision, the lower fingerprint has the small ball and flips the lowest differing bits.
    """
    diff_bits = remaining_bits = small_centre ^ large_centre
    for _ in range(radius // 2):
        remaining_bits = remaining_bits & (remaining_bits - np.uint64(1))
    return (
        (small_centre < large_centre)
        & (variant == large_centre ^ remaining_bits)
        & (np.bitwise_count(diff_bits) <= radius)
    )
