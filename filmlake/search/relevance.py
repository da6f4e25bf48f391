"""Relevance ranking for a search box, where partial matches are preferable to empty results.

It differs from `filmlake.search.ranking` in four ways:

* Each word expands to itself and only its top few alternative terms, ranked by match cost, then by frequency.
* If no document contains all words, the query is relaxed by dropping words from the end or, failing that, the start.
* Typo matches are a fallback: a query returns only the hits with the fewest typos.
* Those hits are ranked by whole-word over prefix matches, then by word proximity within one field, then by
  exact title match, then by field weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_min,
    array_repeat,
    coalesce,
    col,
    collect_list,
    desc,
    element_at,
    forall,
    get,
    greatest,
    isnull,
    least,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from filmlake.functions.text import terms
from filmlake.operators.keyed import lookup
from filmlake.runtime import COMPRESSION, materialize
from filmlake.search.matching import (
    EXACT_COST,
    PREFIX_COST,
    find_fuzzy_matches,
    explode_query_words,
)
from filmlake.search.postings import field_text
from filmlake.search.ranking import (
    Collection,
    select_best_matches,
    paginate_hits,
    prepare_paged_queries,
)

ALTERNATIVES_PER_WORD = 4


def search_by_relevance(
    collection: Collection,
    requests: DataFrame,
    alternatives: int | None = ALTERNATIVES_PER_WORD,
) -> DataFrame:
    """Return each request's page of hits with their ranking signals; ``alternatives=None`` tries all matching terms.

    ``gap`` is the number of other words between the matched words, or null if no single field contains them all.
    """
    queries, pages = prepare_paged_queries(requests)
    matches = _find_candidate_matches(collection, queries, alternatives)
    hits = _first_successful_attempt(
        materialize(_evaluate_attempts(collection, matches), compression=COMPRESSION)
    )
    scored = materialize(
        _with_proximity(hits.join(collection.documents, "id"), list(collection.weights))
    )
    scored = collection.with_match_all(scored, queries)
    sort_keys = [
        col("cost"),
        isnull("gap"),
        coalesce("gap", lit(0)),
        ~col("exact"),
        -col("weight"),
    ]
    signals = ("dropped_words", "typos", "gap", "exact", "weight")
    return paginate_hits(scored, pages, sort_keys).select(
        "request_id", "hit_rank", "id", "name", *signals, "total_hits"
    )


def _find_candidate_matches(
    collection: Collection, queries: DataFrame, alternatives: int | None
) -> DataFrame:
    matches = materialize(
        find_fuzzy_matches(explode_query_words(queries), collection.terms)
    )
    if alternatives is None:
        return matches
    frequencies = collection.postings_for(matches).groupBy("term").count()
    rank = row_number().over(
        Window.partitionBy("query_id", "slot").orderBy("cost", desc("count"), "term")
    )
    expansions = (
        matches.filter("term != word")
        .join(frequencies, "term")
        .withColumn("place", rank)
    )
    top_expansions = expansions.filter(col("place") <= alternatives).drop(
        "place", "count"
    )
    return materialize(matches.filter("term = word").unionByName(top_expansions))


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0), lambda acc, x: acc + x)


def _evaluate_attempts(collection: Collection, matches: DataFrame) -> DataFrame:
    """Return the first query relaxation ``attempt`` that each document satisfies per query, with its matches."""
    per_word = select_best_matches(
        collection, matches, struct("slot", "cost", -col("weight"), "weight", "term")
    )
    per_doc = per_word.groupBy("id", "query_id", "word_count").agg(
        sort_array(collect_list("best")).alias("all")
    )

    word_count = col("word_count")
    leading = F.filter("all", lambda match, index: match["slot"] == index)
    trailing = F.filter(
        "all", lambda match, index: word_count - match["slot"] == size("all") - index
    )
    has_first_word = col("all")[0]["slot"] == 0
    candidates = per_doc.withColumn(
        "kept", when(has_first_word, leading).otherwise(trailing)
    ).filter(size("kept") > 0)

    dropped_count = word_count - size("kept")
    typos = transform(
        "kept.cost", lambda cost: greatest(cost - PREFIX_COST, lit(EXACT_COST))
    )
    return candidates.select(
        "id",
        "query_id",
        (dropped_count + when(has_first_word, 0).otherwise(word_count)).alias(
            "attempt"
        ),
        dropped_count.alias("dropped_words"),
        _array_sum(typos).alias("typos"),
        _array_sum(col("kept.cost")).alias("cost"),
        _array_sum(col("kept.weight")).alias("weight"),
        col("kept.term").alias("matched"),
    )


def _first_successful_attempt(attempts: DataFrame) -> DataFrame:
    """Keep the hits with the fewest typos from each query's first successful attempt.

    The per-query minimum is materialized so that Spark knows its size before deciding to shuffle all attempts.
    """
    best_attempts = materialize(
        attempts.groupBy("query_id").agg(
            F.min(struct("attempt", "typos")).alias("first")
        )
    )
    return lookup(
        attempts,
        best_attempts.select("query_id", "first.*"),
        ["query_id", "attempt", "typos"],
        "left_semi",
    )


def _shortest_gap(words: Column, query_terms: Column) -> Column:
    """Count the other words in the shortest span containing all distinct ``query_terms``; null if any is missing."""

    def update_state(state: Column, position: Column) -> Column:
        word = element_at(words, position)
        last_seen = zip_with(
            query_terms,
            state["seen"],
            lambda term, pos: when(term == word, position).otherwise(pos),
        )
        gap = when(
            array_min(last_seen) > 0,
            position - array_min(last_seen) + 1 - size(query_terms),
        )
        return struct(last_seen.alias("seen"), least(gap, state["gap"]).alias("gap"))

    positions = F.filter(
        sequence(lit(1), size(words)),
        lambda pos: array_contains(query_terms, get(words, pos - 1)),
    )
    initial_state = struct(array_repeat(lit(0), size(query_terms)), lit(None))
    min_gap = aggregate(
        positions,
        initial_state.cast("struct<seen: array<int>, gap: int>"),
        update_state,
    )["gap"]
    return when(forall(query_terms, lambda term: array_contains(words, term)), min_gap)


def _with_proximity(hits: DataFrame, fields: list[str]) -> DataFrame:
    field_terms = array(*(terms(field_text(field)) for field in fields))
    min_gap = array_min(
        transform(field_terms, lambda words: _shortest_gap(words, col("wanted")))
    )
    return hits.withColumn("wanted", array_distinct("matched")).select(
        *("id", "query_id", "name", "dropped_words", "typos", "cost", "weight"),
        when(size("wanted") == 1, 0).otherwise(min_gap).alias("gap"),
        (terms("name") == col("matched")).alias("exact"),
    )
