"""Toxicity scoring with a fuzzy lexicon that tolerates misspellings and distinguishes quoted terms from direct use.

Each word of a text is looked up in a `FuzzyLexicon`. A match is weighted by its term and edit distance, then
multiplied by a context factor: lower inside a quotation or after a reporting word, higher when someone is addressed
directly. The score is a logistic function of the total match weight and its density per word. `train` learns the
terms, their weights and the logistic coefficients from labelled texts. A score depends only on the text.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bool_or,
    broadcast,
    col,
    exp,
    explode_outer,
    expr,
    greatest,
    lit,
    size,
    when,
    xxhash64,
    zip_with,
)

from filmlake.llm.groups import bounded_sample
from filmlake.llm.lexicon import FuzzyLexicon
from filmlake.llm.tasks import BoundedCache
from filmlake.operators.keyed import lookup
from filmlake.runtime import materialize, temporary_results

# Words that indicate reported speech or direct address, in English, German, French and Spanish.
REPORTING_WORDS = frozenset(
    "said says wrote writes called quoted quotes shouted word words term slur "
    "sagte schrieb nannte wort disait écrit traité terme dijo escribió llamó palabra".split()
)
ADDRESSING_WORDS = frozenset(
    "you your yourself bist dich dein vous toi êtes usted".split()
)
WORDS_BEFORE, WORDS_AFTER = 5, 2
QUOTED_FACTOR = 0.2
REPORTED_FACTOR = 0.4
ADDRESSED_FACTOR = 1.5

# Default match weights for edit distances 0, 1 and 2, before training.
EDIT_DISTANCE_WEIGHTS = (1.0, 0.8, 0.6)
# Default logistic coefficients: intercept, total match weight and match density.
DEFAULT_COEFFICIENTS = (-4.0, 4.0, 1.0)

_WORD = re.compile(r"\$?[^\W_]++(?:[@$*]++[^\W_]++)*+")
# Quotation marks pair up within a line of any length. Each search stops at the next mark of the same kind, so the
# scan runs in linear time.
_QUOTATION = re.compile(
    r'(?<!\w)"[^"\n]++"|[“„][^“”„\n]++[”“]|«[^«»\n]++»|^>.*', re.MULTILINE
)
_MIN_TOXIC_TEXTS = 2
_MIN_PURITY = 0.6
_MIN_ATTRIBUTION_PER_TEXT = 0.01
_PRIOR_WORD_STRENGTH = 0.025
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class ToxicityModel:
    """Term weights by edit distance, an allowlist of ordinary words that resemble terms, and logistic coefficients."""

    weights: Mapping[str, tuple[float, ...]]
    ordinary_words: frozenset[str] = frozenset()
    coefficients: tuple[float, ...] = DEFAULT_COEFFICIENTS

    @staticmethod
    def of_terms(*terms: str) -> ToxicityModel:
        """Create an untrained model with default weights for the given terms."""
        return ToxicityModel({term.lower(): EDIT_DISTANCE_WEIGHTS for term in terms})


class ToxicityScanner:
    """Extracts features from texts by weighting matches against a model's terms."""

    def __init__(self, model: ToxicityModel):
        lexicon = FuzzyLexicon(model.weights)

        def get_word_weight(word: str) -> float:
            match = lexicon.nearest(word)
            return (
                model.weights[match[1]][match[0]]
                if match and word not in model.ordinary_words
                else 0.0
            )

        self._weights = BoundedCache(get_word_weight)

    def features(self, text: str | None) -> tuple[float, float, float]:
        """Return the intercept term (1), log1p of the total match weight, and log1p of the weight per 100 words."""
        text = (text or "").lower()
        words = _WORD.findall(text)
        weights = list(map(self._weights.__getitem__, words))
        if not any(weights):
            return 1.0, 0.0, 0.0
        quote_offsets = [
            offset
            for quotation in _QUOTATION.finditer(text)
            for offset in quotation.span()
        ]
        total_weight = sum(
            weight
            * _context_factor(
                words, index, quoted=bisect(quote_offsets, word.start()) % 2 == 1
            )
            for index, (weight, word) in enumerate(zip(weights, _WORD.finditer(text)))
            if weight
        )
        return (
            1.0,
            np.log1p(total_weight),
            np.log1p(100 * total_weight / (len(words) + 20)),
        )


def _context_factor(words: list[str], index: int, quoted: bool) -> float:
    before = words[max(index - WORDS_BEFORE, 0) : index]
    after = words[index + 1 : index + 1 + WORDS_AFTER]
    reported = not REPORTING_WORDS.isdisjoint(before)
    if quoted or reported:
        return (QUOTED_FACTOR if quoted else 1.0) * (
            REPORTED_FACTOR if reported else 1.0
        )
    return 1.0 if ADDRESSING_WORDS.isdisjoint(before + after) else ADDRESSED_FACTOR


def score(text: Column, model: ToxicityModel) -> Column:
    """Return the probability, from 0 to 1, that the text as a whole is toxic.

    Null and empty texts score the same as texts with no matches. Rows are scored independently, so duplicate rows
    get the same score.
    """
    features = _features(text, model)
    weighted_features = zip_with(
        features,
        lit(list(model.coefficients)),
        lambda feature, weight: feature * weight,
    )
    return aggregate(
        weighted_features,
        lit(0.0),
        lambda acc, x: acc + x,
        lambda logit: 1 / (1 + exp(-logit)),
    )


def _features(text: Column, model: ToxicityModel) -> Column:
    @arrow_udf("array<double>")
    def toxicity_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = ToxicityScanner(model)
        for texts in batches:
            yield pa.array(
                [scanner.features(value.as_py()) for value in texts],
                pa.list_(pa.float64()),
            )

    return toxicity_features(text)


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_labelled_rows: int = 50_000,
) -> ToxicityModel:
    """Fit a model on the texts for at most ``max_labelled_rows`` labels, where 1 or true marks a toxic text.

    Rows with a null id, label or text are dropped. Texts are deduplicated and count as toxic if any duplicate is.
    Other columns are ignored. Without toxic examples, the model has no terms and gives every text the same low score.
    """
    labels_df = labels.select(
        col(id_column).alias("id"), col(label_column).cast("boolean").alias("toxic")
    ).dropna()
    texts_df = docs.select(id_column, text_column).toDF("id", "text").dropna()
    labelled_df = texts_df.join(
        broadcast(bounded_sample(labels_df, "id", max_labelled_rows)), "id"
    )
    with temporary_results(docs.sparkSession):
        sample_df = materialize(
            labelled_df.groupBy("text").agg(bool_or("toxic").alias("toxic"))
        )
        vocab_df = materialize(_count_words(sample_df))
        model = _fit_misspelling_weights(_select_terms(sample_df, vocab_df), vocab_df)
        examples = sample_df.select(
            _features(col("text"), model).alias("features"), "toxic"
        ).toArrow()
    features = np.array(examples["features"].to_pylist()).reshape(
        -1, len(DEFAULT_COEFFICIENTS)
    )
    return replace(
        model,
        coefficients=_fit_logistic(features, np.asarray(examples["toxic"], float)),
    )


def _distinct_words(text: str) -> set[str]:
    return set(_WORD.findall(text.lower()))


def _count_words(sample_df: DataFrame) -> DataFrame:
    """Compute each word's document frequency in ``toxic`` and ``clean`` texts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts_by_label = defaultdict(Counter)
            for text, label in zip(batch["text"], batch["toxic"].to_pylist()):
                counts_by_label[label].update(_distinct_words(text.as_py()))
            for label, freqs in counts_by_label.items():
                if freqs:
                    yield pa.record_batch(
                        {
                            "word": [*freqs],
                            "texts": [*freqs.values()],
                            "label": [label] * len(freqs),
                        }
                    )

    grouped = sample_df.mapInArrow(
        count_partition, "word string, texts long, label boolean"
    ).groupBy("word")
    return grouped.agg(
        expr("sum(if(label, texts, 0)) AS toxic"),
        expr("sum(if(label, 0, texts)) AS clean"),
    )


def _select_terms(sample_df: DataFrame, vocab_df: DataFrame) -> dict[str, float]:
    """Select the words that explain the toxic labels, mapped to the smoothed fraction of their texts that are toxic.

    Many rare words occur only in toxic texts by chance, or because a toxic text has many near-duplicates. To filter
    these out, each toxic text distributes one unit of attribution (``blame``) among its candidate words, weighted by
    their overall attribution, and words left with almost none are dropped. Any other word in the text could also be
    the cause and absorbs a small share, so a long text, which contains many rare words by chance, provides weaker
    evidence for each of them than a short one.
    """

    @arrow_udf("array<string>")
    def distinct_words(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array([[*_distinct_words(text.as_py())]], pa.list_(pa.string()))
                for text in texts
            ]
        )

    candidates_df = vocab_df.withColumn("purity", expr("toxic / (toxic + clean + 1)"))
    candidates_df = candidates_df.filter(
        (col("toxic") >= _MIN_TOXIC_TEXTS) & (col("purity") >= _MIN_PURITY)
    )
    toxic_df = (
        sample_df.filter("toxic")
        .select(xxhash64("text"), distinct_words("text"))
        .toDF("text", "words")
    )
    words_df = toxic_df.withColumn("length", size("words")).select(
        "text", "length", explode_outer("words").alias("word")
    )
    words_df = materialize(
        lookup(words_df, candidates_df.select("word"), "word", "left_semi")
    )

    attribution_df = candidates_df.withColumn("blame", col("toxic"))
    total_strength = F.sum("strength").over(
        Window.partitionBy("text")
    ) + _PRIOR_WORD_STRENGTH * col("length")
    for _ in range(2):
        shares_df = lookup(
            words_df,
            attribution_df.selectExpr("word", "blame * purity AS strength"),
            "word",
        )
        shares_df = shares_df.select(
            "word", (col("strength") / total_strength).alias("share")
        )
        attribution_df = (
            shares_df.groupBy("word")
            .agg(F.sum("share").alias("blame"))
            .join(candidates_df, "word")
        )
    selected_df = attribution_df.filter(
        f"blame >= {_MIN_ATTRIBUTION_PER_TEXT} * toxic AND 4 * blame >= clean"
    )
    return dict(sorted(selected_df.select("word", "purity").collect()))


def _fit_misspelling_weights(
    terms: dict[str, float], vocab_df: DataFrame
) -> ToxicityModel:
    """Learn which fuzzy matches are ordinary words, and weight each term's remaining matches by their reliability."""

    def find_fuzzy_matches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        lexicon = FuzzyLexicon(terms)
        for batch in batches:
            matches = enumerate(map(lexicon.nearest, batch["word"].to_pylist()))
            if fuzzy_matches := [
                (index, *match) for index, match in matches if match and match[0]
            ]:
                indices, edits, nearest_terms = map(pa.array, zip(*fuzzy_matches))
                yield batch.take(indices).append_column("edits", edits).append_column(
                    "term", nearest_terms
                )

    matches_df = vocab_df.mapInArrow(
        find_fuzzy_matches,
        "word string, toxic long, clean long, edits long, term string",
    )
    # Collect only what the model needs to the driver: the ordinary words, and per-term sums for all other matches.
    ordinary_word = when(col("clean") > greatest("toxic", lit(1)), col("word")).alias(
        "ordinary"
    )
    ordinary_words = set()
    toxic_counts = Counter()
    clean_counts = Counter()
    for word, term, edits, *counts in (
        matches_df.groupBy(ordinary_word, "term", "edits")
        .sum("toxic", "clean")
        .collect()
    ):
        if word is None:
            toxic_counts[term, edits], clean_counts[term, edits] = counts
        else:
            ordinary_words.add(word)

    def compute_weight(term: str, edits: int) -> float:
        reliability = (toxic_counts[term, edits] + 1) / (
            toxic_counts[term, edits] + 2 * clean_counts[term, edits] + 1
        )
        return terms[term] * EDIT_DISTANCE_WEIGHTS[edits] * reliability

    weights = {
        term: tuple(
            compute_weight(term, edits) for edits in range(len(EDIT_DISTANCE_WEIGHTS))
        )
        for term in terms
    }
    return ToxicityModel(weights, frozenset(ordinary_words))


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Fit a logistic regression using damped Newton steps, with a unit normal prior around `DEFAULT_COEFFICIENTS`."""
    prior = coefficients = np.array(DEFAULT_COEFFICIENTS)
    for _ in range(_NEWTON_STEPS):
        probabilities = 0.5 + 0.5 * np.tanh(features @ coefficients / 2)
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + np.eye(len(prior))
        step = np.linalg.solve(
            hessian, features.T @ (labels - probabilities) - (coefficients - prior)
        )
        coefficients = coefficients + step / max(np.abs(step).max(), 1)
    return tuple(coefficients.round(9).tolist())
