from __future__ import annotations

import random
import re
import struct

import numpy as np
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from filmlake.llm import queries, sentence_pieces
from filmlake.llm.sentence_pieces import StreamingViterbi, Vocabulary
from tests.llm.support import EDGE_CASE_TEXTS, read_table_rows, with_conflicting_columns
from tests.support import collect_sorted_tuples


@pytest.fixture(scope="module")
def model_file(tokenizer_dir) -> str:
    return str(tokenizer_dir / queries.SENTENCEPIECE_MODEL)


def reference_viterbi(
    pieces: dict[str, tuple[int, float]], text: str
) -> tuple[float, list[int]]:
    best_paths = [(0.0, [])]
    for end in range(1, len(text) + 1):
        candidates = [
            (best_paths[start], pieces.get(text[start:end]))
            for start in range(max(end - 16, 0), end)
        ]
        paths = [
            (score + piece[1], [*ids, piece[0]])
            for (score, ids), piece in candidates
            if piece
        ]
        best_paths.append(max(paths, key=lambda path: path[0]))
    return best_paths[-1]


def encode_streaming(vocabulary: Vocabulary, text: str) -> list[int]:
    return np.frombuffer(
        b"".join(StreamingViterbi(vocabulary).commits(text)), "<i4"
    ).tolist()


@pytest.mark.parametrize("seed", range(20))
def test_streaming_matches_reference_viterbi_including_ties(seed):
    rng = random.Random(seed)
    piece_texts = sorted(
        {
            "a",
            "b",
            *("".join(rng.choices("ab", k=rng.randrange(2, 7))) for _ in range(15)),
        }
    )
    pieces = {
        text: (token_id, -float(rng.randrange(1, 6)))
        for token_id, text in enumerate(piece_texts)
    }
    for text in ("".join(rng.choices("ab", k=300)), "a" * 301, "ab" * 100, "b", ""):
        assert (
            encode_streaming(Vocabulary(pieces, [], {}, 99), text)
            == reference_viterbi(pieces, text)[1]
        )


@pytest.mark.parametrize("characters", [1, 2, 7, 50])
def test_word_batches_are_bounded_and_never_split_words(characters):
    rng = random.Random(characters)
    for text in (
        "",
        " ",
        "a",
        *("".join(rng.choices("ab\n  ", k=200)) for _ in range(50)),
    ):
        batches = list(sentence_pieces.iter_word_batches(text, characters))
        assert [word for words in batches for word in words] == re.findall(
            " *[^ ]+| +", text
        )
        assert all(len("".join(words[:-1])) < characters for words in batches)


def test_out_of_vocabulary_character_is_unknown_without_byte_fallback():
    assert encode_streaming(Vocabulary({"a": (1, -1.5)}, [], {}, 0), "aéa") == [1, 0, 1]


def test_commits_ids_incrementally_for_text_without_spaces(model_file, data_dir):
    vocabulary = Vocabulary.read(model_file)
    text = "".join(
        word
        for doc in read_table_rows(data_dir, "documents")[:10]
        for word in doc["text"].split()
    )
    char_iter, committed = iter(text), b""
    for ids in StreamingViterbi(vocabulary).commits(char_iter):
        committed += b"".join(
            vocabulary.surfaces[token_id] for token_id in np.frombuffer(ids, "<i4")
        )
        assert (
            len(text) - char_iter.__length_hint__() - len(committed.decode()) <= 3 * 16
        )
    assert committed.decode() == text


def reference_bpe_encode(pieces: dict[str, tuple[int, float]], text: str) -> list[int]:
    symbols = list(text)
    while merge_positions := [
        i for i in range(len(symbols) - 1) if symbols[i] + symbols[i + 1] in pieces
    ]:
        best = max(
            merge_positions, key=lambda i: pieces[symbols[i] + symbols[i + 1]][1]
        )
        symbols[best : best + 2] = [symbols[best] + symbols[best + 1]]
    return [pieces[symbol][0] for symbol in symbols]


@pytest.mark.parametrize("seed", range(20))
def test_streaming_matches_reference_bpe_for_random_merge_priorities(seed):
    rng = random.Random(seed)
    piece_texts = sorted(
        {
            "a",
            "b",
            *("".join(rng.choices("ab", k=rng.randrange(2, 6))) for _ in range(25)),
        }
    )
    pieces = {
        text: (token_id, -float(rng.randrange(1, 9)))
        for token_id, text in enumerate(piece_texts)
    }
    for text in ("".join(rng.choices("ab", k=300)), "a" * 301, "ab" * 100, "b", ""):
        assert encode_streaming(
            Vocabulary(pieces, [], {}, 99, merges=True), text
        ) == reference_bpe_encode(pieces, text)


def test_encode_query_matches_sentencepiece_library(spark, data_dir, model_file):
    processor = SentencePieceProcessor(model_file=model_file)
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_table_rows(data_dir, "documents")
    }
    rows = queries.encode_sentence_pieces(spark, data_dir).collect()
    assert {row.doc_id: processor.decode(row.ids) for row in rows} == texts
    assert all(row.round_trip and row.n_ids == len(row.ids) for row in rows)
    assert [
        row.doc_id for row in rows if row.ids != processor.encode(texts[row.doc_id])
    ] == []


def test_encode_matches_sentencepiece_library_on_edge_case_texts(spark, model_file):
    rng = random.Random(0)
    fragments = [*"ae  \n\t.-=é日😀", "the", "ing", " " * 7, "....", "12"]
    texts = [
        text.replace(sentence_pieces.SPACE_MARK, "") for text in EDGE_CASE_TEXTS[1:]
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(2000)]
    docs_df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = SentencePieceProcessor(model_file=model_file).encode(texts)
    rows = sentence_pieces.encode(docs_df, model_file).collect()
    assert (
        len(rows) == len(texts)
        and [row.doc_id for row in rows if row.ids != expected[row.doc_id]] == []
    )


def test_edge_case_texts_round_trip(spark, model_file):
    rows = [
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS),
        (9, "twice"),
        (9, "twice"),
        (10, " " * 20_000),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string"), "ids", "value"
    )
    encoded_df = sentence_pieces.encode(docs_df, model_file)
    assert collect_sorted_tuples(
        encoded_df.filter("doc_id < 2"), "doc_id", "ids", "round_trip"
    ) == [(0, None, True), (1, [], True)]
    assert (
        collect_sorted_tuples(
            sentence_pieces.decode(encoded_df, model_file), "doc_id", "text"
        )
        == rows
    )
    assert (
        sentence_pieces.decode(
            sentence_pieces.encode(docs_df.limit(0), model_file), model_file
        ).collect()
        == []
    )


def test_decode_handles_control_unknown_and_invalid_ids(spark, model_file):
    utf8_lead_byte_id = Vocabulary.read(model_file).byte_ids[0xC3]
    encoded_df = spark.createDataFrame(
        [(1, [1, 2]), (2, [utf8_lead_byte_id, None, -1, 2**40])],
        "doc_id long, ids array<long>",
    )
    decoded = collect_sorted_tuples(
        sentence_pieces.decode(encoded_df, model_file), "doc_id", "text"
    )
    assert decoded == [(1, ""), (2, "\ufffd" + 3 * sentence_pieces.UNKNOWN_TEXT)]


def encode_protobuf_field(field_number: int, payload: bytes) -> bytes:
    """Encode the payload as a length-delimited protobuf field."""
    size = len(payload)
    prefix = [field_number << 3 | 2]
    while size >= 0x80:
        size, prefix = size >> 7, [*prefix, size & 0x7F | 0x80]
    return bytes([*prefix, size]) + payload


def test_unigram_model_with_default_normalizer_matches_sentencepiece_library(
    spark, data_dir, tmp_path
):
    # The vocabulary pieces and their scores are synthetic test data.
    rng, alphabet = random.Random(0), "▁aehinorst.,"
    piece_texts = sorted(
        {
            *alphabet,
            *(
                "".join(rng.choices(alphabet[:9], k=rng.randrange(2, 5)))
                for _ in range(900)
            ),
        }
    )
    pieces = [encode_protobuf_field(1, b"<unk>") + b"\x18\x02"]
    for text in piece_texts:
        pieces.append(
            encode_protobuf_field(1, text.encode())
            + struct.pack("<Bf", 0x15, -rng.randrange(20, 99) / 8)
        )
    normalizer = SentencePieceNormalizer(
        rule_name="nmt_nfkc",
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    )
    model = b"".join(encode_protobuf_field(1, piece) for piece in pieces)
    model += encode_protobuf_field(3, normalizer.serialized_normalizer_spec())
    (tmp_path / "unigram.model").write_bytes(model)

    texts = [
        *EDGE_CASE_TEXTS[1:-1],
        "  ｔｈｅ\tﬆone  ",
        *(doc["text"] for doc in read_table_rows(data_dir, "documents")[:100]),
    ]
    docs_df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    actual = collect_sorted_tuples(
        sentence_pieces.encode(docs_df, str(tmp_path / "unigram.model")),
        "doc_id",
        "ids",
    )
    assert [ids for _, ids in actual] == SentencePieceProcessor(
        model_proto=model
    ).encode(texts)
