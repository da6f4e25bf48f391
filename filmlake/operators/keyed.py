"""Skew-tolerant joins and aggregations by key.

Nothing here forces a broadcast. Spark broadcasts a side only when its size is
below the session's threshold, and otherwise shuffles both sides and splits the skewed partitions.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    equal_null,
    explode,
    expr,
    isnotnull,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
)

from filmlake.runtime import partition_count

# Maximum number of join keys to push down as a scan filter; larger key sets rely on the join alone.
MAX_PUSHED_VALUES = 5_000
# In files that are not sorted by the key, more values than this would match nearly every row group.
SMALL_KEY_SET_SIZE = 200
# Maximum replication of the lookup table in a salted join. Adaptive execution handles any remaining skew.
_MAX_SALT_BUCKETS = 64
_PLAIN_TEXT = re.compile("[A-Za-z0-9 -]*")


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup_df`` with few rows per key, using null-safe equality.

    Adaptive execution splits a hot key only if both sides are shuffled for the join itself. A plain join
    would reuse the partitioning of a ``lookup_df`` that was just grouped by the key, leaving the hot key in
    one task. The null-safe comparison partitions differently, which keeps the join splittable.
    """
    key_aliases = {key: f"_key_{key}" for key in ([on] if isinstance(on, str) else on)}
    conditions = [equal_null(key, alias) for key, alias in key_aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``. For a scan, this is the size of its files."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def salted_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], salt_by: str
) -> DataFrame:
    """Run an inner `lookup` against a much smaller ``lookup_df`` on keys known to be skewed, such as common words.

    Unless Spark can broadcast the lookup table, it is replicated, and ``df`` is salted with a hash of ``salt_by``.
    """
    spark = df.sparkSession
    if (
        estimated_bytes(lookup_df)
        <= spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    ):
        return lookup(df, lookup_df, on)
    num_salts = min(partition_count(spark), _MAX_SALT_BUCKETS)
    replicated = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    return lookup(
        df.withColumn("_salt", pmod(F.hash(salt_by), num_salts)),
        replicated,
        [*on, "_salt"],
    ).drop("_salt")


def semi_join(df: DataFrame, keys_df: DataFrame, *keys: str) -> DataFrame:
    """Return the rows of ``df`` that match ``keys_df`` on ``keys``. Either side may contain duplicate keys.

    If the rows will be grouped by the key, group them first. Spark then filters before the aggregation when it can
    broadcast ``keys_df``, and otherwise after it, once each hot key has been reduced to one row.
    """
    return lookup(df, keys_df.select(*keys).distinct(), keys, "left_semi")


def shared_keys(stored: DataFrame, incoming: DataFrame, *keys: str) -> DataFrame:
    """Return the distinct non-null keys present in both inputs. For a small load, ``stored`` is only scanned."""
    return semi_join(stored.select(*keys).dropna().distinct(), incoming, *keys)


def flag_existing_keys(
    incoming: DataFrame, stored: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` to ``incoming`` indicating whether the row's key exists in ``stored``."""
    existing_keys = shared_keys(stored, incoming, key).withColumn(flag_col, lit(True))
    return lookup(incoming, existing_keys, key, "left").withColumn(
        flag_col, isnotnull(flag_col)
    )


def collect_pushdown_values(
    df: DataFrame, column: str, most: int | None = None
) -> list | None:
    """Collect the distinct non-null values of a string or integer column.

    Returns None if their count exceeds ``most`` or `MAX_PUSHED_VALUES`.
    """
    most = min(most or MAX_PUSHED_VALUES, MAX_PUSHED_VALUES)
    values = df.select(column).dropna().distinct().take(most + 1)
    return [value for (value,) in values] if len(values) <= most else None


def apply_pushdown_filter(
    scan: DataFrame, column: str, values: list | None
) -> DataFrame:
    """Filter a scan by the result of `collect_pushdown_values` before a join.

    Unlike the join, the filter is pushed down to the Parquet reader.
    """
    return scan.filter(pushdown_predicate(column, values))


def pushdown_predicate(column: str, values: list | None) -> Column:
    """Build the IN predicate for `apply_pushdown_filter`. Always true if ``values`` is None (too many values)."""
    if values is None:
        return lit(True)
    # A SQL string passes the whole list to the JVM in a single call.
    return expr(f"{column} IN ({', '.join(map(_sql_literal, values)) or 'NULL'})")


def _sql_literal(value: str | int) -> str:
    """Format a SQL literal. Hex encoding makes any string safe, but is much slower to parse and constant-fold."""
    if not isinstance(value, str):
        return f"{value}L"
    return (
        f"'{value}'"
        if _PLAIN_TEXT.fullmatch(value)
        else f"CAST(X'{value.encode().hex()}' AS STRING)"
    )


def _pick_per_key(df: DataFrame, key: str, order_by: str, agg_func) -> DataFrame:
    row = struct(*(column for column in df.columns if column != key))
    return (
        df.groupBy(key).agg(agg_func(row, order_by).alias("_row")).select(key, "_row.*")
    )


def first_per_key(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Return the row with the lowest ``order_by`` value per key. Each task shuffles only one row per key."""
    return _pick_per_key(df, key, order_by, min_by)


def last_per_key(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Return the row with the highest ``order_by`` value per key. Each task shuffles only one row per key."""
    return _pick_per_key(df, key, order_by, max_by)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
