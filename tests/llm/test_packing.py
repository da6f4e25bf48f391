from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64
from tokenizers import Tokenizer

from filmlake.llm import packing, queries
from filmlake.llm.packing import SequenceLimits
from filmlake.llm.tokens import pack_ids, build_text_encoder
from filmlake.runtime import materialize
from tests.llm.support import EDGE_CASE_TEXTS, read_table_rows, with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_tuples, write_rows


@pytest.fixture(scope="module")
def tokenizer_file(tokenizer_dir) -> str:
    return str(tokenizer_dir / queries.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def by(rows, group_key: str, sort_key: str) -> dict[int, list]:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[sort_key]):
        groups[row[group_key]].append(row)
    return groups


def is_contiguous(chunks: list, offset_column: str) -> bool:
    return [chunk[offset_column] for chunk in chunks] == np.cumsum(
        [0] + [chunk.length for chunk in chunks]
    )[:-1].tolist()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(tokenizer_dir, name):
    rng = random.Random(3)
    characters = [*map(chr, range(0x180)), *"aeiou  ..,'s\u0301\u2003Σ"]
    texts = [
        *filter(None, EDGE_CASE_TEXTS),
        *("".join(rng.choices(characters, k=n % 9)) for n in range(20_000)),
    ]
    tokenizer_json = (tokenizer_dir / name).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encode = build_text_encoder(tokenizer_json)
    for text in texts:
        assert encode(text.encode()) == pack_ids(
            tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_packing_heuristic_matches_reference():
    rng = np.random.default_rng(0)
    limits = SequenceLimits(tokens=128, segments=4, loss_tokens=64)
    lengths = rng.integers(1, 100, 200)
    loss_tokens = np.minimum(rng.integers(0, lengths + 1), 64)
    pending = {n: (lengths[n] / 128, 1 / 4, loss_tokens[n] / 64) for n in range(200)}
    expected = {}
    sequence_id = 0
    while pending:
        remaining = np.ones(3)
        while candidates := [
            n for n, demand in pending.items() if (demand <= remaining).all()
        ]:
            best = max(candidates, key=lambda n: remaining @ pending[n])
            expected[best] = sequence_id, 128 * (1 - remaining[0])
            remaining -= pending.pop(best)
        sequence_id += 1
    placements = packing.fill_sequences(lengths, loss_tokens, limits)
    assert {
        placement.piece: (placement.sequence, placement.offset)
        for placement in placements
    } == expected


def test_pack_documents_places_each_token_once_with_low_padding(
    spark, data_dir, ids_of
):
    chunks = queries.pack_documents(spark, data_dir).collect()
    chunks_by_doc = by(chunks, "doc_id", "start")
    for doc in read_table_rows(data_dir, "documents"):
        ids, doc_chunks = [*ids_of(doc["text"]), 2], chunks_by_doc.pop(doc["doc_id"])
        assert is_contiguous(doc_chunks, "start") and sum(
            chunk.length for chunk in doc_chunks
        ) == doc_chunks[0].doc_tokens == len(ids)
        assert all(
            chunk.ids_crc32
            == zlib.crc32(pack_ids(ids[chunk.start : chunk.start + chunk.length]))
            for chunk in doc_chunks
        )
    sequences = by(chunks, "sequence_id", "offset").values()
    assert not chunks_by_doc and all(
        is_contiguous(sequence, "offset") for sequence in sequences
    )
    assert max(chunk.offset + chunk.length for chunk in chunks) <= 4096
    assert sum(chunk.length for chunk in chunks) > 0.99 * 4096 * len(sequences)


def test_splitting_documents_over_half_sequence_length_matches_reference(
    spark, tmp_path, ids_of
):
    docs = [
        {"doc_id": i, "text": "red green blue " * (700 + i % 3)} for i in range(200)
    ]
    write_rows(tmp_path / "documents.parquet", "doc_id long, text string", docs)
    pending = {doc["doc_id"]: (0, [*ids_of(doc["text"]), 2]) for doc in docs}
    expected = []
    sequence_id = 0
    while pending:
        remaining = 4096
        while (
            candidates := [
                doc_id for doc_id in pending if len(pending[doc_id][1]) <= remaining
            ]
        ) or (pending and remaining > 32):
            best = max(
                candidates,
                key=lambda doc_id: len(pending[doc_id][1]),
                default=min(pending),
            )
            start, ids = pending[best]
            expected.append(
                (
                    sequence_id,
                    4096 - remaining,
                    best,
                    start,
                    zlib.crc32(pack_ids(ids[:remaining])),
                )
            )
            pending[best], remaining = (start + remaining, ids[remaining:]), max(
                remaining - len(ids), 0
            )
            if not pending[best][1]:
                del pending[best]
        sequence_id += 1
    placements_df = queries.pack_documents(spark, str(tmp_path))
    assert (
        collect_sorted_tuples(
            placements_df, "sequence_id", "offset", "doc_id", "start", "ids_crc32"
        )
        == expected
    )
    assert 200 * 2104 > 0.99 * 4096 * sequence_id


def test_enforces_loss_token_and_segment_limits_on_conversations(
    spark, data_dir, tokenizer_file
):
    turns_df = queries.read_table(spark, data_dir, "conversations")
    prompts_df = turns_df.selectExpr("conv_id", "turn + 1 AS turn", "text AS ask")
    responses_df = turns_df.filter("role = 'assistant'").join(
        prompts_df, ["conv_id", "turn"]
    )
    limits = SequenceLimits(tokens=300, segments=4, loss_tokens=200, cut_to_fill=True)
    examples_df = responses_df.withColumn("doc_id", xxhash64("conv_id", "turn"))
    chunks_df = packing.chunk_examples(
        examples_df, tokenizer_file, 2, limits, prompt_column="ask"
    )
    placements = packing.place_chunks(
        with_conflicting_columns(chunks_df, "_piece", "_pool"), limits
    ).collect()
    loads = np.array(
        [
            (
                sum(chunk.length for chunk in sequence),
                len(sequence),
                sum(chunk.loss_tokens for chunk in sequence),
            )
            for sequence in by(placements, "sequence_id", "offset").values()
        ]
    )
    assert loads.max(axis=0).tolist() == [300, 4, 200]
    assert {(row["_piece"], row["_pool"]) for row in placements} == {("clash",) * 2}
    assert (
        tuple(loads.sum(axis=0)[::2])
        == chunks_df.agg(F.sum("length"), F.sum("loss_tokens")).first()
    )


def test_instruction_data_respects_all_limits_and_round_trips(
    spark, tokenizer_file, ids_of
):
    # The prompts and responses are synthetic test data.
    rng = random.Random(0)
    limits = SequenceLimits(tokens=96, segments=5, loss_tokens=40)
    rows = [
        (n, "why so " * rng.randrange(70), "just because " * rng.randrange(30))
        for n in range(150)
    ]
    rows += [
        (200, None, None),
        (200, None, None),
        (None, "", "no id"),
        (201, "long", "very " * 3000),
    ]
    examples_df = spark.createDataFrame(rows, "doc_id long, ask string, text string")
    examples_df = with_conflicting_columns(examples_df, "prompt", "ids")
    chunks_df = packing.chunk_examples(
        examples_df, tokenizer_file, 2, limits, prompt_column="ask"
    )
    placements_df = packing.place_chunks(chunks_df, limits, pool_pieces=100)
    sequences = {
        row.sequence_id: row
        for row in packing.assemble_sequences(placements_df, 0, limits).collect()
    }
    for row in sequences.values():
        used_tokens = np.count_nonzero(row.segment_ids)
        assert len(row.input_ids) == (
            used_tokens if used_tokens in (1, 2, 4, 8, 16, 32, 64) else 96
        )
        assert max(row.segment_ids) <= 5 and sum(row.loss_mask) <= 40

    unpacked = defaultdict(list)
    for chunk in sorted(placements_df.collect(), key=lambda chunk: chunk.start):
        row = sequences[chunk.sequence_id]
        unpacked[chunk.doc_id] += list(zip(row.input_ids, row.loss_mask))[
            chunk.offset : chunk.offset + chunk.length
        ]
    for doc_id, prompt, text in rows:
        expected = [(token_id, False) for token_id in ids_of(prompt)] + [
            (token_id, True) for token_id in [*ids_of(text), 2]
        ]
        assert unpacked[doc_id] == expected * (2 if doc_id == 200 else 1)
    repartitioned_placements_df = packing.place_chunks(
        chunks_df.repartition(3), limits, pool_pieces=100
    )
    assert repartitioned_placements_df.exceptAll(placements_df).isEmpty()


def test_chunks_with_null_ids_are_distributed_across_pools(spark):
    chunks_df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, null, id) AS doc_id", "0L AS start", "1L AS length"
    )
    placements_df = packing.place_chunks(
        chunks_df.selectExpr("*", "1L AS loss_tokens"),
        SequenceLimits(segments=4096),
        pool_pieces=100,
    )
    sequences = by(placements_df.collect(), "sequence_id", "offset").values()
    assert sum(map(len, sequences)) == 3000 and max(map(len, sequences)) <= 200


def test_pack_in_place_avoids_shuffle_and_matches_assemble_sequences(
    spark, tokenizer_file
):
    docs_df = spark.range(400, numPartitions=3).selectExpr(
        "7L AS doc_id", "repeat('ox ', int(id % 90)) AS text"
    )
    docs_df, limits = materialize(docs_df), SequenceLimits(tokens=64, cut_to_fill=True)
    placements_df, sequences_df = (
        packing.pack_in_place(
            docs_df, tokenizer_file, 2, limits, pad_id, pool_pieces=50
        )
        for pad_id in (None, 0)
    )
    assert (
        "Exchange" not in sequences_df._jdf.queryExecution().executedPlan().toString()
    )
    assert all(
        is_contiguous(sequence, "offset")
        for sequence in by(placements_df.collect(), "sequence_id", "offset").values()
    )
    assert_same_rows(
        sequences_df.drop("pieces"),
        packing.assemble_sequences(placements_df, 0, limits),
    )


def test_empty_input_produces_no_sequences(spark, tokenizer_file):
    chunks_df = packing.chunk_examples(
        spark.createDataFrame([], "doc_id long, text string"), tokenizer_file, 2
    )
    assert (
        packing.assemble_sequences(packing.place_chunks(chunks_df), 0).collect() == []
    )
