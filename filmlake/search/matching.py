"""Parse search requests and match each query word to its candidate index terms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    greatest,
    isnotnull,
    levenshtein,
    lit,
    min_by,
    posexplode,
    sequence,
    size,
    startswith,
    substr,
    substring,
    when,
)

from filmlake.functions.text import strip, terms
from filmlake.operators.keyed import lookup, union_all
from filmlake.runtime import materialize

MATCH_ALL = "*"
# Minimum query word lengths at which one typo and two typos are tolerated.
ONE_TYPO_FROM, TWO_TYPOS_FROM = 4, 7
EXACT_COST, PREFIX_COST = 0, 1

# One more than the maximum number of typos, so at least one segment of a matching term is always intact.
_SEGMENTS = 3
# Prefix matching joins to the vocabulary on up to this many leading characters, then compares the full prefix.
_PREFIX_LENGTH = 3


def deduplicate_queries(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct queries as (query_id, words), and the requests tagged with their ``query_id``."""
    words = when(strip("query_text") == MATCH_ALL, array(lit(MATCH_ALL))).otherwise(
        terms("query_text")
    )
    tokenized = requests.withColumn("words", words).drop("query_text")
    queries = tokenized.groupBy("words").agg(F.min("request_id").alias("query_id"))
    return queries, lookup(tokenized, queries, "words").drop("words")


def explode_query_words(queries: DataFrame) -> DataFrame:
    """Return one row per word of each query: (query_id, word_count, slot, word, is_last)."""
    words = queries.select(
        "query_id", size("words").alias("word_count"), posexplode("words")
    )
    is_last = col("slot") == col("word_count") - 1
    return words.toDF("query_id", "word_count", "slot", "word").withColumn(
        "is_last", is_last
    )


def spelling_key(fuzzy: bool) -> Column:
    """Build a key shared by the `explode_query_words` rows that match the same terms.

    In a ``fuzzy`` search the last word also matches as a prefix, so it gets a separate key.
    """
    return concat("word", when(col("is_last") & fuzzy, "~").otherwise(""))


def find_rarest_words(
    words: DataFrame, matches: DataFrame, postings: DataFrame
) -> DataFrame:
    """Return each query_id with the ``spellings`` of its words and the ``rarest`` one by matching posting count."""
    match_counts = matches.join(postings.groupBy("term").count(), "term")
    posting_counts = match_counts.groupBy("spelling").agg(
        F.sum("count").alias("postings")
    )
    rarest = min_by("spelling", coalesce("postings", lit(0))).alias("rarest")
    per_query = lookup(words, posting_counts, "spelling", "left").groupBy("query_id")
    return materialize(
        per_query.agg(rarest, collect_list("spelling").alias("spellings"))
    )


def find_exact_matches(words: DataFrame) -> DataFrame:
    """Match each query word to the identical ``term``, at zero ``cost``."""
    return words.withColumns({"term": col("word"), "cost": lit(EXACT_COST)})


def find_fuzzy_matches(words: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return each query word with every vocabulary ``term`` it matches and the ``cost`` of the match.

    An exact match costs 0, a prefix match on the query's last word costs 1, and a match within the allowed
    edit distance costs 1 plus its distance. Candidates come from an equi-join on term segments (Li et al.,
    "Pass-Join", VLDB 2011), which has no false negatives; edit distance is computed only for those candidates.
    """
    length = F.length("word")
    max_typos = (
        when(length >= TWO_TYPOS_FROM, 2).when(length >= ONE_TYPO_FROM, 1).otherwise(0)
    )
    spellings = (
        words.select("word", "is_last").distinct().withColumn("typos", max_typos)
    )
    candidates = vocabulary.select("term", explode(_term_keys()).alias("key")).join(
        _build_probe_keys(spellings), "key"
    )

    distance = levenshtein("word", "term", _SEGMENTS - 1)
    cost = when(col("is_last") & startswith("term", "word"), PREFIX_COST).when(
        distance.between(1, col("typos")), PREFIX_COST + distance
    )
    inexact_matches = candidates.filter("term != word").select(
        "word", "is_last", "term", cost.alias("cost")
    )
    inexact_matches = inexact_matches.filter(isnotnull("cost")).distinct()
    return union_all(
        [find_exact_matches(words), words.join(inexact_matches, ["word", "is_last"])]
    )


def _blocking_key(term_length: Column, segment: Column, text: Column) -> Column:
    return concat_ws(" ", term_length, segment, text)


def _prefix_key(text_col: str, length: int) -> Column:
    return substring(text_col, 1, length)


def _segment_key(
    text_col: str, term_length: Column, segment: Column, shift: Column
) -> Column:
    """Build a blocking key by slicing ``text_col`` at a segment's bounds for ``term_length``, offset by ``shift``."""
    start, end = (
        (index * term_length / _SEGMENTS).cast("int")
        for index in (segment, segment + 1)
    )
    return _blocking_key(
        term_length,
        segment,
        substr(text_col, greatest(start + shift, lit(0)) + 1, end - start),
    )


def _term_keys() -> Column:
    segment_keys = (
        _segment_key("term", F.length("term"), lit(index), lit(0))
        for index in range(_SEGMENTS)
    )
    prefix_keys = (
        _prefix_key("term", length) for length in range(1, _PREFIX_LENGTH + 1)
    )
    return array(*segment_keys, *prefix_keys)


def _build_probe_keys(spellings: DataFrame) -> DataFrame:
    """Generate the join keys for each word's candidate terms. Each typo shifts a segment by at most one position."""
    max_typos = col("typos")
    offsets = explode(sequence(-max_typos, max_typos))
    shifted = (
        spellings.filter(max_typos > 0)
        .withColumn("growth", offsets)
        .withColumn("shift", offsets)
        .withColumn(
            "segment", explode(sequence(_SEGMENTS - 1 - max_typos, lit(_SEGMENTS - 1)))
        )
    )
    key = _segment_key(
        "word", F.length("word") + col("growth"), col("segment"), col("shift")
    )
    typo_probes = shifted.select(*spellings.columns, key.alias("key"))
    prefix_probes = spellings.filter("is_last").withColumn(
        "key", _prefix_key("word", _PREFIX_LENGTH)
    )
    return typo_probes.unionByName(prefix_probes).distinct()
