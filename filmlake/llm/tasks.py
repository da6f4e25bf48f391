"""Helpers for processing Arrow batches in Spark's Python workers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence, Sized
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from filmlake.runtime import partition_count

# A full word cache uses about 150 MB.
WORD_CACHE_SIZE = 690_000
# In writing systems without spaces, a single word can span an entire document.
_MAX_CACHE_KEY_LENGTH = 48
_SLICE_BYTES = 2**21
_TEXT_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


class BoundedCache(dict):
    """Caches a function's results for short keys, limiting the entry count to bound memory use.

    When full, it evicts the newest quarter of its entries, since the keys seen first tend to be the most frequent.
    """

    def __init__(self, compute: Callable[[Any], Any], size: int = WORD_CACHE_SIZE):
        self._compute = compute
        self._size = size

    def __missing__(self, key: Sized) -> Any:
        if len(key) > _MAX_CACHE_KEY_LENGTH:
            return self._compute(key)
        if len(self) >= self._size:
            for _ in range(self._size // 4 + 1):
                self.popitem()
        value = self[key] = self._compute(key)
        return value


def use_small_text_batches(spark: SparkSession) -> None:
    """Limit Parquet and Arrow batches to a few megabytes of text, unless the session already sets these options.

    Spark's defaults suit narrow rows. With whole documents, each task and worker holds several 64 MB buffers.
    """
    for setting, value in _TEXT_BATCH_CONF.items():
        if spark.conf.get(setting, None) is None:
            spark.conf.set(setting, value)


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about 2 MB, for operations that expand their input to several times its size."""
    for batch in batches:
        rows_per_slice = max(batch.num_rows * _SLICE_BYTES // max(batch.nbytes, 1), 1)
        for start in range(0, batch.num_rows, rows_per_slice):
            yield batch.slice(start, rows_per_slice)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    func: Callable[[Iterator[pa.Table]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Call ``func`` once per partition with an iterator of its groups, each an Arrow table sorted by ``order_by``.

    Unlike ``applyInArrow``, this lets ``func`` combine results across a partition's groups before they are shuffled.
    Keys must be non-null and numeric, and the caller must ensure that each group fits in memory.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups = groupby(_slice_by_key(batches, keys), itemgetter(0))
        return func(
            pa.Table.from_batches([batch for _, batch in slices])
            for _, slices in groups
        )

    partitioned_df = df.repartition(partition_count(df.sparkSession), *keys)
    return partitioned_df.sortWithinPartitions(*keys, *order_by).mapInArrow(
        process_partition, schema
    )


def _slice_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    for batch in filter(len, batches):
        key_values = np.column_stack([batch[key].to_numpy() for key in keys])
        boundaries = np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries, batch.num_rows]):
            yield tuple(key_values[start]), batch.slice(start, end - start)
