"""Best-fit packing of documents into as few sequences as possible, splitting only those that exceed the capacity.

Chunks are ranked by length and distributed round-robin, so all partitions have the same size and length distribution
regardless of skew. Each partition is packed with best-fit decreasing, and its sequence count is checked against a
lower bound. Only partitions that exceed their bound are paired up and repacked. The fuller sequences of a pair go to
one of its partitions, which concentrates free space in fewer and fewer partitions until a whole sequence can be
eliminated. Packing shuffles only lengths; token ids are joined to their placements at the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    raise_error,
    sort_array,
    struct,
    when,
    xxhash64,
)

from filmlake.llm.bins import Bin, best_fit_decreasing, lower_bound, repack_bins
from filmlake.llm.tasks import map_groups, slice_batches
from filmlake.llm.tokens import ID_BYTES, pack_ids, broadcast_encoder
from filmlake.operators.keyed import lookup, union_all
from filmlake.operators.ordering import number_rows
from filmlake.runtime import materialize

_CHUNKS_SCHEMA = "id long, piece int, start long, length long, ids binary"
_PLACEMENTS_SCHEMA = "rank long, item long, length long, sequence_id long, offset long, partition long, bins long, bound long"


@dataclass(frozen=True)
class PackingResult:
    """Packed chunks (``pieces``) with their ``sequence_id`` and ``offset``, and per-partition ``certificates``.

    Each certificate row has the partition's pieces, tokens, sequences and lower_bound. If the last two are equal, the
    partition is packed optimally. Chunks that fill a whole sequence are assigned to partition -1.
    """

    pieces: DataFrame
    certificates: DataFrame


def chunk_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    capacity: int = 2048,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and return chunks of (id, piece, start, length, ids), numbered from 0.

    A document with more than ``capacity`` tokens is split into chunks of that length; the first may be shorter. Token
    ids are stored as little-endian 32-bit integers. Null text is treated as empty, so every row yields at least one
    chunk, including duplicate rows and rows with a null id. Other columns are ignored. Empty input returns no rows.
    """
    encode = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            encoded = (
                encode(text or b"") + pack_ids([eos_id])
                for text in batch["text"].to_pylist()
            )
            chunks = [
                (row, *chunk)
                for row, ids in enumerate(encoded)
                for chunk in _iter_chunks(ids, capacity)
            ]
            row_indices, chunk_indices, *columns = map(pa.array, zip(*chunks))
            names = ["id", "piece", "start", "length", "ids"]
            yield pa.record_batch(
                [
                    batch["id"].take(row_indices),
                    chunk_indices.cast(pa.int32()),
                    *columns,
                ],
                names,
            )

    texts = docs.select(
        col(id_column).cast("bigint"), col(text_column).cast("binary")
    ).toDF("id", "text")
    return texts.mapInArrow(tokenize_and_chunk, _CHUNKS_SCHEMA).withColumnRenamed(
        "id", id_column
    )


def _iter_chunks(
    token_ids: bytes, capacity: int
) -> Iterator[tuple[int, int, int, bytes]]:
    ends = reversed(range(len(token_ids) // ID_BYTES, 0, -capacity))
    for chunk_index, (start, end) in enumerate(pairwise([0, *ends])):
        yield chunk_index, start, end - start, token_ids[
            start * ID_BYTES : end * ID_BYTES
        ]


def pack_chunks(
    chunks: DataFrame,
    capacity: int = 2048,
    id_column: str = "doc_id",
    partition_size: int = 16_384,
    max_rounds: int = 6,
) -> PackingResult:
    """Pack chunks into sequences. A ``length`` that is not between 1 and ``capacity`` fails the job.

    A task holds at most about twice ``partition_size`` lengths. Partitions above their lower bound are repacked up to
    ``max_rounds`` times, stopping early once a round neither eliminates a sequence nor proves a partition optimal.
    Sequence ids are unique but not consecutive; offsets leave no gaps. Ties in length are broken by id, so with unique
    ids the result is independent of the input partitioning. Duplicate rows and null ids are packed like any other row.
    All columns are preserved except sequence_id and offset, which are overwritten. Empty input returns no rows.
    """
    chunks = chunks.drop("sequence_id", "offset")
    length_error = raise_error(
        lit(f"The length of every piece must lie between 1 and {capacity}")
    )
    length = when(
        col("length").between(1, capacity), col("length").cast("bigint")
    ).otherwise(length_error)
    items = chunks.select(struct("*"), id_column, length, monotonically_increasing_id())
    items = materialize(items.toDF("row", "id", "length", "item"))

    ranked, _ = number_rows(
        items.drop("row"), ["length", "id", "item"], "rank", after=-1
    )
    short_chunks = ranked.filter(col("length") < capacity)
    full_chunks = ranked.filter(col("length") == capacity)
    packed = _repack_suboptimal_partitions(
        _pack_partitions(short_chunks, capacity, partition_size), capacity, max_rounds
    )

    singletons = full_chunks.selectExpr(
        "item", "length", "rank AS sequence_id", "0L AS offset", "-1L AS partition"
    )
    placements = union_all([packed, singletons])
    certificates = placements.groupBy("partition").agg(
        count("*").alias("pieces"),
        F.sum("length").alias("tokens"),
        count_if(col("offset") == 0).alias("sequences"),
        coalesce(F.max("bound"), count("*")).alias("lower_bound"),
    )
    joined = items.select("row", "item").join(
        placements.select("item", "sequence_id", "offset"), "item"
    )
    return PackingResult(joined.select("row.*", "sequence_id", "offset"), certificates)


def _pack_partitions(
    ranked: DataFrame, capacity: int, partition_size: int
) -> DataFrame:
    def pack(partitions: Iterator[pa.Table]) -> Iterator[pa.RecordBatch]:
        for chunks in partitions:
            bins = best_fit_decreasing(
                range(len(chunks)), chunks["length"].to_pylist(), capacity
            )
            yield _build_placement_batch(
                chunks, bins, chunks["partition"][0].as_py(), capacity
            )

    num_partitions = max(math.ceil(ranked.count() / partition_size), 1)
    partitioned = ranked.select(
        "rank", "item", "length", (col("rank") % num_partitions).alias("partition")
    )
    return materialize(
        map_groups(partitioned, ["partition"], ["rank"], pack, _PLACEMENTS_SCHEMA)
    )


def _repack_suboptimal_partitions(
    placements: DataFrame, capacity: int, max_rounds: int
) -> DataFrame:
    """Iteratively repack partitions that exceed their lower bound. Those proven optimal are never shuffled again."""
    optimal_placements, previous_stats = [], None
    for round_index in range(max_rounds):
        pending_chunks = placements.filter("bins > bound")
        pending_partitions = pending_chunks.select("partition", "bins").distinct()
        stats = pending_partitions.agg(count("*"), F.sum("bins")).first()
        if not stats[0] or stats == previous_stats:
            break
        pairing_order = pending_partitions.select(
            "partition", xxhash64("partition", lit(round_index)).alias("draw")
        )
        pairing_order, _ = number_rows(
            pairing_order, ["draw", "partition"], "turn", after=-1
        )
        paired = lookup(
            pending_chunks,
            pairing_order.selectExpr("partition", "turn div 2 AS pair"),
            "partition",
        )
        optimal_placements.append(placements.filter("bins = bound"))
        placements = materialize(_repack_partition_pairs(paired, capacity))
        previous_stats = stats
    return union_all([*optimal_placements, placements])


def _repack_partition_pairs(paired: DataFrame, capacity: int) -> DataFrame:
    """Repack each pair of partitions together, then split it again. An unpaired partition is repacked on its own."""

    def repack(pairs: Iterator[pa.Table]) -> Iterator[pa.RecordBatch]:
        for chunks in pairs:
            sizes, items_by_sequence = chunks["length"].to_pylist(), {}
            for item, sequence_id in enumerate(chunks["sequence_id"].to_pylist()):
                items_by_sequence.setdefault(sequence_id, []).append(item)
            bins = repack_bins(list(items_by_sequence.values()), sizes, capacity)
            bins.sort(key=lambda items: -sum(sizes[item] for item in items))
            partitions = sorted(chunks["partition"].unique().to_pylist())
            bins_by_partition = {partition: [] for partition in partitions}
            for items, item_offset in zip(bins, accumulate(map(len, bins), initial=0)):
                bins_by_partition[
                    partitions[item_offset * len(partitions) // len(sizes)]
                ].append(items)
            yield from (
                _build_placement_batch(chunks, packing, partition, capacity)
                for partition, packing in bins_by_partition.items()
                if packing
            )

    return map_groups(paired, ["pair"], ["rank"], repack, _PLACEMENTS_SCHEMA)


def _build_placement_batch(
    chunks: pa.Table, bins: list[Bin], partition: int, capacity: int
) -> pa.RecordBatch:
    """Build the placement rows for the chunks in ``bins``. A sequence's id is the rank of its first chunk."""
    order = np.concatenate(bins)
    counts = np.array([len(items) for items in bins])
    columns = {
        name: chunks[name].to_numpy()[order] for name in ("rank", "item", "length")
    }
    first_indices = np.repeat(np.cumsum(counts) - counts, counts)
    starts = np.cumsum(columns["length"]) - columns["length"]
    columns |= {
        "sequence_id": columns["rank"][first_indices],
        "offset": starts - starts[first_indices],
    }
    stats = {
        "partition": partition,
        "bins": len(bins),
        "bound": lower_bound(columns["length"], capacity),
    }
    return pa.record_batch(
        columns
        | {name: np.full(len(order), value, np.int64) for name, value in stats.items()}
    )


def assemble_sequences(
    packed_chunks: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Build the training rows: sequence_id, input_ids padded to ``capacity``, and the chunk ``lengths``."""

    @arrow_udf("array<int>")
    def concat_and_pad(chunk_lists: pa.Array) -> pa.Array:
        rows = np.full((len(chunk_lists), capacity), pad_id, np.int32)
        for row, chunks in zip(rows, chunk_lists):
            token_ids = np.frombuffer(b"".join(chunks.as_py()), "<i4")
            row[: len(token_ids)] = token_ids
        return pa.ListArray.from_arrays(
            np.arange(len(rows) + 1) * capacity, rows.ravel()
        )

    sorted_chunks = sort_array(collect_list(struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    sequences = packed_chunks.groupBy("sequence_id").agg(sorted_chunks)
    return sequences.select(
        "sequence_id", concat_and_pad("pieces.ids"), "pieces.length"
    ).toDF("sequence_id", "input_ids", "lengths")
