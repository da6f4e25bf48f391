from __future__ import annotations

from collections import defaultdict

from tokenizers import Tokenizer

import corpus_pipeline
from filmlake.llm import queries
from filmlake.runtime import materialize
from tests.llm.support import EDGE_CASE_TEXTS, read_table_rows, with_conflicting_columns
from tests.support import collect_rows, write_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark, data_dir, tokenizer_dir):
    # These texts, including the email address, are synthetic test data.
    prose = " ".join(f"sentence {i} of a long and calm report." for i in range(400))
    injected_texts = {
        -1: "you stupid idiot, you pathetic moron",
        -2: prose.upper(),
        -3: prose + " Again.",
        -4: prose,
        -5: "write to ann@example.org today",
        -6: None,
    }
    rows = [
        (doc_id, text, None, None, text and len(text))
        for doc_id, text in injected_texts.items()
    ]
    docs_df = queries.read_table(spark, data_dir, "documents").union(
        spark.createDataFrame(rows + rows[-2:], DOCUMENTS_SCHEMA)
    )
    docs_df = input_df = with_conflicting_columns(
        docs_df, "score", "component_id", "length"
    )

    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
        stage_outputs.append(
            sorted(collect_rows(docs_df), key=lambda row: row["doc_id"])
        )
    ids_by_stage = [[row["doc_id"] for row in output] for output in stage_outputs]
    assert [[doc_id for doc_id in ids if doc_id < 0] for ids in ids_by_stage[:2]] == [
        [-6, -6, -5, -5, -4, -3, -2],
        [-6, -5, -4],
    ]
    non_toxic_ids = {
        label["doc_id"]
        for label in read_table_rows(data_dir, "labels")
        if not label["toxic"]
    }
    assert len(non_toxic_ids - set(ids_by_stage[0])) <= 0.01 * len(non_toxic_ids)
    assert ids_by_stage[2] == ids_by_stage[1] and [
        row["text"] for row in stage_outputs[2][:3]
    ] == [None, "write to [EMAIL] today", prose]
    assert all(row["n_chars"] == len(row["text"]) for row in stage_outputs[2][1:])
    assert {
        row.doc_id for row in corpus_pipeline.pack(spark, docs_df, data_dir).collect()
    } == set(ids_by_stage[2])


def test_run_writes_sequences_that_unpack_to_redacted_documents(
    spark, tmp_path, tokenizer_dir
):
    # The email address is synthetic. The table has no n_chars column and contains one duplicate row.
    texts = {
        1: "write to ann@example.org today",
        2: EDGE_CASE_TEXTS[-1],
        3: None,
        4: EDGE_CASE_TEXTS[5],
    }
    docs = [
        {"doc_id": doc_id, "text": texts[doc_id], "ids": "clash"}
        for doc_id in (1, 2, 3, 4, 4)
    ]
    write_rows(
        tmp_path / "documents.parquet", "doc_id long, text string, ids string", docs
    )
    write_rows(tmp_path / "labels.parquet", "doc_id long, toxic int", [])
    chunks_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "sequences"))

    sequences = dict(
        spark.read.parquet(str(tmp_path / "sequences"))
        .select("sequence_id", "input_ids")
        .collect()
    )
    unpacked = defaultdict(list)
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / queries.PACKING_TOKENIZER))
    for chunk in sorted(chunks_df.collect()):
        unpacked[chunk.doc_id] += sequences[chunk.sequence_id][
            chunk.offset : chunk.offset + chunk.length
        ]
    redacted_texts = texts | {1: "write to [EMAIL] today", 3: ""}
    expected = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for doc_id, text in redacted_texts.items()
    }
    assert unpacked == expected


def test_run_handles_empty_input(spark, tmp_path, tokenizer_dir):
    write_rows(tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, [])
    write_rows(tmp_path / "labels.parquet", "doc_id long, toxic int", [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
