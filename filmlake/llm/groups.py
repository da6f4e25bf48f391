"""Aggregate by key and join the results back to the input rows, using salting to handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, explode, lit, pmod, xxhash64

from filmlake.operators.keyed import lookup
from filmlake.runtime import partition_count

_HASH_RANGE = 2**62


class SaltedGroups:
    """Per-key ``aggregates``, exposed as `table`, with a salted join back to the input rows. Null is a valid key.

    The salt is a hash of ``salt_column``, which should vary within a group. Each group collects its distinct salts,
    at most one per shuffle partition, and is replicated only for those: a single-row group needs one copy, while
    a hot key is spread across the cluster. The input is read twice, so persist it if it is expensive to compute.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        salt_column: str,
        **aggregates: Column,
    ):
        self._keys = list(keys)
        self._salts = "_salts_of_" + "_".join(keys)
        self._rows = rows.withColumn(
            "_salt", pmod(xxhash64(salt_column), partition_count(rows.sparkSession))
        )
        agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
        self.table = self._rows.groupBy(*keys).agg(
            *agg_exprs, collect_set("_salt").alias(self._salts)
        )

    def attach(self, groups_df: DataFrame | None = None) -> DataFrame:
        """Join each group's columns to its rows. ``groups_df`` is `table`, optionally filtered or with added columns."""
        groups_df = self.table if groups_df is None else groups_df
        replicated_df = groups_df.withColumn("_salt", explode(self._salts)).drop(
            self._salts
        )
        return lookup(self._rows, replicated_df, [*self._keys, "_salt"]).drop("_salt")


def bounded_sample(
    rows: DataFrame, key: str, max_rows: int, row_count: int | None = None
) -> DataFrame:
    """Sample up to ``max_rows`` rows deterministically by hashing ``key``. Return all rows if they fit the limit.

    ``row_count`` is the input size, if known. Each task emits only its share of the sample, whatever the task count.
    """
    row_count = rows.count() if row_count is None else row_count
    sample_hash = pmod(xxhash64(lit("sample"), key), lit(_HASH_RANGE))
    fraction = min((1.2 * max_rows + 50) / max(row_count, 1), 1.0)
    return (
        rows.filter(sample_hash < int(fraction * _HASH_RANGE))
        .orderBy(sample_hash)
        .limit(max_rows)
    )
