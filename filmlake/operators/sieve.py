"""Bloom filter prefiltering to avoid shuffling rows that a change does not affect.

When a change has too many keys to broadcast, a join shuffles the whole table. A Bloom filter uses two bytes per key
and identifies rows that definitely do not match during the scan, so only the remaining rows enter the exact join.
The filter's size is capped: beyond a few million keys the false positive rate rises, but results are unaffected.
It is built eagerly and reads the keys twice, so materialize keys that are expensive to compute.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    col,
    collect_list,
    get,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from filmlake.operators.keyed import estimated_bytes, lookup, union_all, semi_join
from filmlake.runtime import materialize

# Below this size, shuffling the table is faster than building a filter.
_LEAST_SIFTED_BYTES = 2**20
# Each key sets a few bits within one 64-bit word of the filter.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 3
_MOST_WORDS = 2**21


def should_use_bloom_filter(df: DataFrame) -> bool:
    return estimated_bytes(df) >= _LEAST_SIFTED_BYTES


def might_contain_key(df: DataFrame, keys_df: DataFrame, *keys: str) -> Column:
    """Build a Bloom filter predicate: true for all ``df`` rows whose key is in ``keys_df``, false for most others."""
    df_types = dict(df.dtypes)
    key_types = dict(keys_df.dtypes)
    cast_keys = (
        (
            col(key)
            if key_types[key] == df_types[key]
            else col(key).try_cast(df_types[key])
        )
        for key in keys
    )
    num_words = min(keys_df.count() // _KEYS_PER_WORD + 1, _MOST_WORDS)

    zero_words = df.sparkSession.range(num_words, numPartitions=1).select(
        col("id").cast("int"), lit(0)
    )
    masks = (
        keys_df.select(*_word_and_mask(xxhash64(*cast_keys), num_words))
        .union(zero_words)
        .toDF("word", "bits")
    )
    words = masks.groupBy("word").agg(bit_or("bits").alias("bits"))
    bloom = materialize(
        words.agg(
            sort_array(collect_list(struct("word", "bits")))["bits"].alias("words")
        )
    )

    word_index, mask = _word_and_mask(xxhash64(*keys), num_words)
    return bitwise_not(get(bloom.scalar(), word_index)).bitwiseAND(mask) == 0


def _word_and_mask(key_hash: Column, num_words: int) -> tuple[Column, Column]:
    """Return the word index and bit mask for a key's hash."""
    one = lit(1).cast("bigint")
    bits = (
        call_function("shiftleft", one, _bit_position(key_hash, index))
        for index in range(_BITS_PER_KEY)
    )
    return pmod(shiftright(key_hash, 6 * _BITS_PER_KEY), num_words).cast("int"), reduce(
        lambda a, b: a.bitwiseOR(b), bits
    )


def _bit_position(key_hash: Column, index: int) -> Column:
    return shiftright(key_hash, 6 * index).bitwiseAND(63).cast("int")


def split_by_key(
    df: DataFrame, keys_df: DataFrame, *keys: str
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into rows that pass `might_contain_key` and the rest. Returns ``(df, None)`` for a small table."""
    if not should_use_bloom_filter(df):
        return df, None
    might_match = might_contain_key(df, keys_df, *keys)
    return df.filter(might_match), df.filter(~might_match)


def prefilter_by_key(df: DataFrame, keys_df: DataFrame, *keys: str) -> DataFrame:
    """Return all rows whose key is in ``keys_df``, plus a few false positives. Small tables are not filtered."""
    return split_by_key(df, keys_df, *keys)[0]


def bloom_semi_join(df: DataFrame, keys_df: DataFrame, *keys: str) -> DataFrame:
    """Run `semi_join` with a Bloom prefilter, for keys that match a small fraction of a large table."""
    return semi_join(prefilter_by_key(df, keys_df, *keys), keys_df, *keys)


def bloom_left_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Run a left `lookup` that matches a small fraction of ``df``. Most unmatched rows get nulls without a shuffle."""
    candidates, unmatched = split_by_key(df, lookup_df, key)
    joined = lookup(candidates, lookup_df, key, "left")
    return joined if unmatched is None else union_all([joined, unmatched])
