"""Pack examples into training sequences under three simultaneous limits: tokens, segments and loss tokens.

`chunk_examples` tokenizes the examples and splits those too large for one sequence, `place_chunks` solves the vector
bin packing problem with the dot-product heuristic, and `assemble_sequences` builds the rows that a trainer reads.

When chunks may be split to fill a sequence, each partition packs well independently. `pack_in_place` then runs all
of these steps in the tasks that read the examples, without a shuffle.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from filmlake.llm.tasks import WORD_CACHE_SIZE, map_groups, slice_batches
from filmlake.llm.tokens import ID_BYTES, pack_ids, broadcast_encoder
from filmlake.operators.keyed import lookup
from filmlake.runtime import materialize

_CHUNKS_SCHEMA = (
    "id long, start long, length long, loss_tokens long, doc_tokens long, ids binary"
)
_SEQUENCES_SCHEMA = "sequence_id long, input_ids array<int>, segment_ids array<int>, loss_mask array<boolean>"
_CHUNK_METADATA_COLUMNS = "start", "length", "doc_tokens", "offset", "loss_tokens"
# Low bits of a sequence id that hold the sequence number. The high bits hold the pool or partition id.
_SEQUENCE_BITS = 32
_SEQUENCES_PER_BATCH = 64
# Chunks are not split to fill a gap smaller than this fraction of a sequence.
_PADDING_TOLERANCE = 1 / 128


@dataclass(frozen=True)
class SequenceLimits:
    """Per-sequence limits. ``cut_to_fill`` allows splitting chunks anywhere, which suits text without prompts."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096
    cut_to_fill: bool = False

    def __post_init__(self) -> None:
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("Every limit must be at least 1")


class Placement(NamedTuple):
    """The sequence and offset assigned to the slice of chunk ``piece`` that starts after ``skipped`` tokens."""

    piece: int
    skipped: int
    length: int
    loss_tokens: int
    sequence: int
    offset: int


def chunk_examples(
    examples: DataFrame,
    tokenizer_file: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    id_column: str = "doc_id",
    text_column: str = "text",
    prompt_column: str | None = None,
) -> DataFrame:
    """Tokenize each example and split it into the fewest chunks that each fit in a sequence.

    Returns id, start, length, loss_tokens, doc_tokens and ids. An example's token ids are its prompt, which is
    excluded from the loss, followed by its text and ``end_id``. A chunk stores them as little-endian 32-bit integers,
    the last ``loss_tokens`` of which count toward the loss. Nulls are treated as empty text, so every row produces at
    least one chunk, including duplicate rows and rows with a null id. Other columns are ignored.
    """
    encode = broadcast_encoder(examples.sparkSession, tokenizer_file)
    texts = _select_text_columns(examples, id_column, text_column, prompt_column)
    chunks = texts.mapInArrow(
        lambda batches: _tokenize_and_chunk(batches, encode, end_id, limits),
        _CHUNKS_SCHEMA,
    )
    return chunks.withColumnRenamed("id", id_column)


def _select_text_columns(
    examples: DataFrame, id_column: str, text_column: str, prompt_column: str | None
) -> DataFrame:
    prompt = col(prompt_column) if prompt_column else lit("")
    texts = examples.select(
        col(id_column).cast("bigint"),
        prompt.cast("binary"),
        col(text_column).cast("binary"),
    )
    return texts.toDF("id", "prompt", "text")


def _tokenize_and_chunk(
    batches: Iterable[pa.RecordBatch],
    encode: Callable[[bytes], bytes],
    end_id: int,
    limits: SequenceLimits,
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        chunks = []
        for row_index, (prompt, text) in enumerate(
            zip(batch["prompt"].to_pylist(), batch["text"].to_pylist())
        ):
            prompt_ids = encode(prompt) if prompt else b""
            ids = prompt_ids + encode(text or b"") + pack_ids([end_id])
            chunks += [
                (row_index, *chunk)
                for chunk in _iter_chunks(ids, len(prompt_ids) // ID_BYTES, limits)
            ]
        row_indices, *columns = map(pa.array, zip(*chunks))
        names = ["id", "start", "length", "loss_tokens", "doc_tokens", "ids"]
        yield pa.record_batch([batch["id"].take(row_indices), *columns], names)


def _iter_chunks(
    ids: bytes, prompt_tokens: int, limits: SequenceLimits
) -> Iterator[tuple[int, int, int, int, bytes]]:
    start, total = 0, len(ids) // ID_BYTES
    while start < total:
        loss_start = max(start, prompt_tokens)
        end = min(start + limits.tokens, loss_start + limits.loss_tokens, total)
        yield start, end - start, max(end - loss_start, 0), total, ids[
            start * ID_BYTES : end * ID_BYTES
        ]
        start = end


def place_chunks(
    chunks: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    id_column: str = "doc_id",
    pool_pieces: int = 2048,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and ``offset``, keeping all its other columns.

    Chunks are hash-partitioned by id and start into pools of about ``pool_pieces``, so every pool has the same size
    distribution as the whole table, and each pool is packed independently. Only a pool's last sequences are less full
    than with global packing. A chunk that is split to fill a sequence produces several rows. Sequence ids are unique
    but not consecutive; offsets are contiguous. Ties are broken by the smaller id and start, so with unique ids the
    result does not depend on partitioning. Empty input returns no rows.
    """
    chunks = chunks.drop("sequence_id", "offset")
    hashed = chunks.select(
        struct("*").alias("row"), xxhash64(id_column, "start").alias("draw")
    )
    initial_placement = (
        f"shiftleft(_pool, {_SEQUENCE_BITS}) AS sequence_id",
        "0L AS offset",
    )
    pooled = _with_pools(hashed, pool_pieces).selectExpr(*initial_placement, "row.*")

    def pack_pools(pools: Iterator[pa.Table]) -> Iterator[pa.RecordBatch]:
        for pool in pools:
            yield from _pack_pool(pool, limits, pool["sequence_id"][0].as_py()).cast(
                pool.schema
            ).to_batches()

    placed = map_groups(
        pooled, ["sequence_id"], [id_column, "start"], pack_pools, pooled.schema.toDDL()
    )
    return placed.select(*chunks.columns, "sequence_id", "offset")


def _with_pools(chunks: DataFrame, pool_pieces: int) -> DataFrame:
    """Add each chunk's ``_pool``. Pools skewed by null or heavily duplicated ids are redistributed across all pools."""
    materialized = materialize(
        chunks.withColumn("_piece", monotonically_increasing_id())
    )
    num_pools = max(math.ceil(materialized.count() / pool_pieces), 1)
    pooled = materialized.withColumn("_pool", pmod("draw", lit(num_pools)))
    skew_flags = pooled.groupBy("_pool").agg(
        (count("*") > 2 * pool_pieces).alias("_overfilled")
    )
    flagged = lookup(
        pooled, materialize(skew_flags.where("_overfilled")), "_pool", "left"
    )
    fallback_pool = pmod(xxhash64("_piece"), lit(num_pools))
    return flagged.withColumn(
        "_pool", when(col("_overfilled"), fallback_pool).otherwise(col("_pool"))
    )


def _pack_pool(
    pool: pa.Table, limits: SequenceLimits, first_sequence_id: int
) -> pa.Table:
    """Pack a pool's chunks and return one row per `Placement`, ordered by sequence and offset."""
    placed = Placement(
        *np.array(
            fill_sequences(
                pool["length"].to_numpy(), pool["loss_tokens"].to_numpy(), limits
            )
        ).T
    )
    rows = pool.take(placed.piece)
    columns = {
        "sequence_id": first_sequence_id + placed.sequence,
        "offset": placed.offset,
        "start": rows["start"].to_numpy() + placed.skipped,
        "length": placed.length,
        "loss_tokens": placed.loss_tokens,
    }
    if (
        "ids" in rows.column_names
        and (is_split := placed.length < rows["length"].to_numpy()).any()
    ):
        spans = zip(
            rows["ids"].filter(is_split).to_pylist(),
            placed.skipped[is_split],
            placed.length[is_split],
        )
        slices = pa.array(
            [
                ids[skipped * ID_BYTES : (skipped + length) * ID_BYTES]
                for ids, skipped, length in spans
            ]
        )
        columns["ids"] = pc.replace_with_mask(
            rows["ids"], is_split, slices.cast(rows["ids"].type)
        )
    return pa.table(dict(zip(rows.column_names, rows.columns)) | columns)


def fill_sequences(
    lengths: np.ndarray, loss_tokens: np.ndarray, limits: SequenceLimits
) -> list[Placement]:
    """Assign chunks to sequences, numbered from 0, using the dot-product heuristic.

    Sequences are filled one at a time. Of the chunks that still fit, the one whose demand has the largest dot product
    with the remaining capacity is placed next, with both vectors normalized by the limits. This favours chunks that
    need the least used resource, so the three limits are approached together. If no chunk fits and splitting is
    allowed, the same rule selects among chunk prefixes, and the remainder of the selected chunk stays pending.
    """
    if (lengths > limits.tokens).any() or (loss_tokens > limits.loss_tokens).any():
        raise ValueError(
            "A piece exceeds the limits of a sequence; cut and place with the same limits"
        )
    capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
    demands = np.stack([lengths, np.ones_like(lengths), loss_tokens]).astype(float)
    placements, pending, sequence = [], np.ones(len(lengths), bool), 0

    def place_chunk(chunk: int, demand: np.ndarray) -> None:
        fields = (
            lengths[chunk] - demands[0, chunk],
            demand[0],
            demand[2],
            sequence,
            limits.tokens - remaining[0],
        )
        placements.append(Placement(int(chunk), *map(int, fields)))
        remaining[:] -= demand
        demands[::2, chunk] -= demand[::2]

    while pending.any():
        remaining, fits = capacity.copy(), pending.copy()
        while remaining[1] and fits.any():
            best = np.argmax((remaining / capacity**2 @ demands) * fits)
            place_chunk(best, demands[:, best].copy())
            pending[best] = fits[best] = False
            fits &= (demands[0] <= remaining[0]) & (demands[2] <= remaining[2])
        if (
            limits.cut_to_fill
            and remaining.all()
            and remaining[0] > _PADDING_TOLERANCE * limits.tokens
            and pending.any()
        ):
            prompt_tokens = demands[0] - demands[2]
            prefix_lengths = np.minimum(remaining[0], prompt_tokens + remaining[2])
            prefix_demands = np.stack(
                [
                    prefix_lengths,
                    demands[1],
                    np.maximum(prefix_lengths - prompt_tokens, 0),
                ]
            )
            best = np.argmax((remaining / capacity**2 @ prefix_demands) * pending)
            place_chunk(best, prefix_demands[:, best])
        sequence += 1
    return placements


def assemble_sequences(
    placed: DataFrame, pad_id: int, limits: SequenceLimits = SequenceLimits()
) -> DataFrame:
    """Build one row per sequence from `place_chunks` output: sequence_id, input_ids, segment_ids and loss_mask.

    A sequence is padded to the token limit, unless its length is a power of two. Segment ids start at 1;
    padding is segment 0 and is excluded from the loss.
    """

    def assemble(sequences: Iterator[pa.Table]) -> Iterator[pa.RecordBatch]:
        for batch in batched(sequences, _SEQUENCES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(
                [_build_sequence(chunks, pad_id, limits) for chunks in batch]
            )

    projected = placed.select("sequence_id", "offset", "length", "loss_tokens", "ids")
    return map_groups(
        projected, ["sequence_id"], ["offset"], assemble, _SEQUENCES_SCHEMA
    )


def pack_in_place(
    examples: DataFrame,
    tokenizer_file: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(cut_to_fill=True),
    pad_id: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    prompt_column: str | None = None,
    pool_pieces: int = 2048,
    remembered_words: int = WORD_CACHE_SIZE,
) -> DataFrame:
    """Chunk and pack a stored table without a shuffle.

    Like `chunk_examples` followed by `place_chunks`, but pools hold consecutive chunks and ties go to the earlier one.
    If ``pad_id`` is given, returns rows as in `assemble_sequences`, plus a ``pieces`` column listing each sequence's
    chunks with the CRC-32 of their ids. Hot keys cannot cause skew, but the sequences depend on how the table is
    partitioned. Lowering ``remembered_words``, the word cache size, saves worker memory at the cost of speed and does
    not change the result.
    """
    encode = broadcast_encoder(examples.sparkSession, tokenizer_file, remembered_words)
    renames = {"id": id_column}
    chunk_fields = ", ".join(
        f"`{name}`: long" for name in (id_column, *_CHUNK_METADATA_COLUMNS, "ids_crc32")
    )
    sequence_schema = StructType.fromDDL(
        f"{_SEQUENCES_SCHEMA}, pieces array<struct<{chunk_fields}>>"
    )

    def build_sequence_row(chunks: pa.Table) -> dict:
        checksums = pa.array(map(zlib.crc32, chunks["ids"].to_pylist()), pa.int64())
        metadata = (
            chunks.select(["id", *_CHUNK_METADATA_COLUMNS])
            .rename_columns(renames)
            .append_column("ids_crc32", checksums)
        )
        return _build_sequence(chunks, pad_id, limits) | {
            "pieces": metadata.to_pylist()
        }

    def assemble(placed: pa.Table) -> Iterator[pa.RecordBatch]:
        spans = pairwise(
            [*np.flatnonzero(placed["offset"].to_numpy() == 0), len(placed)]
        )
        for batch in batched(spans, _SEQUENCES_PER_BATCH):
            rows = [build_sequence_row(placed[start:end]) for start, end in batch]
            yield pa.RecordBatch.from_pylist(rows, to_arrow_schema(sequence_schema))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_sequence_id = TaskContext.get().partitionId() << _SEQUENCE_BITS
        for pool in _rebatch(
            _tokenize_and_chunk(batches, encode, end_id, limits), pool_pieces
        ):
            placed = _pack_pool(pool, limits, first_sequence_id)
            first_sequence_id = placed["sequence_id"][-1].as_py() + 1
            yield from placed.to_batches() if pad_id is None else assemble(placed)
            pa.default_memory_pool().release_unused()

    # Each task leaves one sequence partly empty, so coalesce to at least one pool of rows per task.
    texts = _select_text_columns(
        examples, id_column, text_column, prompt_column
    ).coalesce(max(examples.count() // pool_pieces, 1))
    if pad_id is not None:
        return texts.mapInArrow(pack_partition, sequence_schema)
    return texts.mapInArrow(
        pack_partition, f"{_CHUNKS_SCHEMA}, sequence_id long, offset long"
    ).withColumnsRenamed(renames)


def _rebatch(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Regroup the batches into tables of ``size`` rows. The last table may be smaller."""
    remainder: list[pa.RecordBatch] = []
    for batch in batches:
        buffered = pa.Table.from_batches([*remainder, batch])
        while len(buffered) >= size:
            yield buffered[:size]
            buffered = buffered[size:]
        remainder = list(filter(len, buffered.to_batches()))
    if remainder:
        yield pa.Table.from_batches(remainder)


def _build_sequence(chunks: pa.Table, pad_id: int, limits: SequenceLimits) -> dict:
    lengths = chunks["length"].to_numpy()
    loss_tokens = chunks["loss_tokens"].to_numpy()
    ids = np.frombuffer(b"".join(chunks["ids"].to_pylist()), "<i4")
    segments = np.repeat(np.arange(1, len(lengths) + 1, dtype=np.int32), lengths)
    mask = np.arange(len(ids)) >= np.repeat(np.cumsum(lengths) - loss_tokens, lengths)
    padding = 0 if len(ids).bit_count() == 1 else limits.tokens - len(ids)
    columns = {
        "input_ids": (ids, pad_id),
        "segment_ids": (segments, 0),
        "loss_mask": (mask, False),
    }
    padded = {
        name: np.append(values, np.full(padding, fill, values.dtype))
        for name, (values, fill) in columns.items()
    }
    return {"sequence_id": chunks["sequence_id"][0].as_py(), **padded}
