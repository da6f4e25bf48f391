"""Tests for toxicity scoring and training. All insults and misspellings in this file are synthetic."""

from __future__ import annotations

import math
import random
import zlib

import pytest
from pyspark.sql.functions import col

from filmlake.llm import queries, toxicity
from filmlake.llm.lexicon import FuzzyLexicon, max_edit_distance
from tests.llm.support import EDGE_CASE_TEXTS, read_table_rows, with_conflicting_columns
from tests.support import values, write_rows


def edit_distance(word: str, term: str) -> int:
    row = list(range(len(term) + 1))
    for word_char in word:
        prev_row, row = row, [row[0] + 1]
        for i, term_char in enumerate(term):
            row.append(
                min(
                    prev_row[i] + (word_char != term_char),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def score_texts(
    spark, model: toxicity.ToxicityModel, texts: list[str | None]
) -> list[float]:
    texts_df = spark.createDataFrame(list(enumerate(texts)), "number long, text string")
    return values(
        texts_df.withColumn("score", toxicity.score(col("text"), model)),
        "score",
        by="number",
    )


def test_fuzzy_lexicon_matches_brute_force():
    rng = random.Random(0)
    terms = {"".join(rng.choices("abc", k=rng.randrange(2, 12))) for _ in range(60)}
    lexicon, distances = FuzzyLexicon(terms), set()
    for word in (
        "".join(rng.choices("abcd", [5, 5, 5, 1], k=rng.randrange(13)))
        for _ in range(800)
    ):
        matches = [
            (edits, term)
            for term in terms
            if (edits := edit_distance(word, term)) <= max_edit_distance(term)
        ]
        assert lexicon.nearest(word) == min(matches, default=None)
        distances.update(edits for edits, _ in matches)
    assert distances == {0, 1, 2}


def test_flags_misspelled_abuse_but_not_quoted_abuse(spark):
    toxic_texts = [
        "You idiot!",
        "you IDIOTT",
        "you 1d10t",
        "you wurthles id*ot",
        "fine " * 50_000 + "you worthless idiot",
    ]
    non_toxic_texts = [
        'The sign read "you idiot" in red.',
        "They called me an idiot.",
        "> you idiot\nBe kind.",
        "idyll",
    ]
    scores = score_texts(
        spark,
        toxicity.ToxicityModel.of_terms("idiot", "worthless"),
        toxic_texts + non_toxic_texts + EDGE_CASE_TEXTS,
    )
    assert [score >= 0.5 for score in scores] == [True] * len(toxic_texts) + [
        False
    ] * len(non_toxic_texts + EDGE_CASE_TEXTS)
    assert all(0 < score < 1 for score in scores)


def reference_score(
    words: list[str], quoted_range: range, model: toxicity.ToxicityModel
) -> float:
    evidence = 0.0
    for i, word in enumerate(words):
        matches = [
            (edits, term)
            for term in model.weights
            if (edits := edit_distance(word, term)) <= max_edit_distance(term)
        ]
        left_context = set(words[:i][-5:])
        right_context = set(words[i + 1 :][:2])
        factor = (0.2 if i in quoted_range else 1) * (
            0.4 if left_context & toxicity.REPORTING_WORDS else 1
        )
        if factor == 1 and (left_context | right_context) & toxicity.ADDRESSING_WORDS:
            factor = 1.5
        evidence += sum(
            factor * model.weights[term][edits] for edits, term in sorted(matches)[:1]
        )
    features = 1, math.log1p(evidence), math.log1p(100 * evidence / (len(words) + 20))
    return 1 / (1 + math.exp(-math.sumprod(features, model.coefficients)))


def test_scores_match_reference_for_any_quotation_length(spark):
    rng = random.Random(1)
    model = toxicity.ToxicityModel.of_terms("idiot", "worthless")
    vocabulary = [
        *"idiot idiots wortless worthles you said idyll".split(),
        *["fine"] * 9,
    ]
    cases = [
        (rng.choices(vocabulary, k=30), range(*sorted(rng.sample(range(31), 2))))
        for _ in range(200)
    ]
    cases += [
        (["fine"] * count + ["you", "idiot"], range(1, count + 2))
        for count in (78, 80, 1_000)
    ]
    texts = []
    for words, quoted_range in cases:
        open_quote, close_quote = rng.choice(['""', "“”", "„“", "«»"])
        quotation = (
            open_quote
            + " ".join(words[quoted_range.start : quoted_range.stop])
            + close_quote
        )
        texts.append(
            " ".join(
                [*words[: quoted_range.start], quotation, *words[quoted_range.stop :]]
            )
        )
    scores = score_texts(spark, model, [*texts, "«“ " * 100_000 + "idiot"])
    assert (
        scores[:-1] == pytest.approx([reference_score(*case, model) for case in cases])
        and max(scores[-4:-1]) < 0.1
    )


def test_training_excludes_near_duplicate_vocabulary_and_benign_fuzzy_matches(spark):
    rng = random.Random(0)
    fillers = [f"filler{letter}" for letter in "abcdefghij"] + ["closer"]
    texts = [
        " ".join(rng.choices(fillers, k=20) + ["loser", "loser"] * (n % 4 == 0))
        for n in range(600)
    ]
    duplicated_text = " ".join(
        f"rare{first}{second}" for first in "abcdefghijkl" for second in "abcdefghijkl"
    )
    rows = [(n, text, int(n % 4 == 0)) for n, text in enumerate(texts)]
    rows += [(600 + n, f"{duplicated_text} loser loser {n}", 1) for n in range(60)]
    rows += [rows[0], (700, None, 1), (701, "unlabelled", None), (None, "nameless", 1)]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string, toxic int"),
        "word",
        "features",
    )
    model = toxicity.train(docs_df, docs_df)
    assert set(model.weights) == {"loser"} and model.ordinary_words == {"closer"}
    scores = score_texts(
        spark,
        model,
        ["come closer, closer, closer", duplicated_text, "looser, losr, looser"],
    )
    assert [score >= 0.5 for score in scores] == [False, False, True]


def test_training_excludes_incidental_word_shared_by_two_long_toxic_texts(spark):
    long_texts = [
        " ".join(["harbour", *(f"text{i}word{j}" for j in range(2000))])
        for i in range(2)
    ]
    rows = [
        *((text, 1) for text in [*long_texts, "what a dolt", "go away, dolt"]),
        ("go and see what a day it is", 0),
    ]
    docs_df = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)], "doc_id long, text string, toxic int"
    )
    assert set(toxicity.train(docs_df, docs_df).weights) == {"dolt"}


def test_model_trained_without_labels_predicts_non_toxic(spark):
    docs_df = spark.createDataFrame([], "doc_id long, text string, toxic int")
    assert (
        max(score_texts(spark, toxicity.train(docs_df, docs_df), ["you idiot", None]))
        < 0.5
    )


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_score_toxicity_is_accurate_on_held_out_labels(spark, data_root):
    dataset_dir = str(data_root / "sf0.1")
    rows_by_id = {
        row.doc_id: row for row in queries.score_toxicity(spark, dataset_dir).collect()
    }
    assert all(
        row.held_out == is_held_out(doc_id) and row.predicted == (row.score >= 0.5)
        for doc_id, row in rows_by_id.items()
    )
    held_out = [
        label
        for label in read_table_rows(dataset_dir, "labels")
        if is_held_out(label["doc_id"])
    ]
    for toxic, expected_positive_rate in (
        (1, pytest.approx(1, abs=0.1)),
        (0, pytest.approx(0, abs=0.005)),
    ):
        predictions = [
            rows_by_id[label["doc_id"]].predicted
            for label in held_out
            if label["toxic"] == toxic
        ]
        assert sum(predictions) / len(predictions) == expected_positive_rate


def test_held_out_labels_do_not_leak_into_training(spark, data_dir, tmp_path):
    labels = [
        row | {"toxic": row["toxic"] ^ is_held_out(row["doc_id"])}
        for row in read_table_rows(data_dir, "labels")
    ]
    write_rows(tmp_path / "labels.parquet", "doc_id long, toxic int", labels)
    docs_df = queries.read_table(spark, data_dir, "documents")
    assert queries.train_toxicity_model(
        docs_df, str(tmp_path)
    ) == queries.train_toxicity_model(docs_df, data_dir)
