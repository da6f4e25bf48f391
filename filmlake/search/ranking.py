"""Answering a table of search requests (request_id, query_text, page_limit, page_offset) in one pass.

A document is a hit if every query word matches one of its terms; the query ``*`` hits every document. Each
word counts with its cheapest match and then its heaviest field. Hits are ordered by total cost, then by total
weight descending, then by id.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    collect_list,
    concat,
    count,
    explode_outer,
    expr,
    inline_outer,
    lit,
    map_from_arrays,
    map_from_entries,
    map_keys,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from filmlake.functions.dates import UNKNOWN
from filmlake.functions.numbers import total
from filmlake.operators.keyed import (
    collect_pushdown_values,
    apply_pushdown_filter,
    salted_lookup,
)
from filmlake.operators.ordering import Ordering, range_count, range_of
from filmlake.operators.serving import valid_pages
from filmlake.runtime import materialize
from filmlake.search.documents import to_film_records
from filmlake.search.index import (
    DOCUMENTS,
    POSTINGS,
    TERMS,
    SearchIndex,
    indexed_fields,
)
from filmlake.search.matching import (
    MATCH_ALL,
    find_rarest_words,
    deduplicate_queries,
    find_exact_matches,
    find_fuzzy_matches,
    explode_query_words,
    spelling_key,
)
from filmlake.search.postings import FIELD_WEIGHTS, term_filter, build_postings
from filmlake.sources.editions import BUCKETS

# Hits of equal score are split into up to this many ranges of their ids.
_MAX_ID_RANGES = 4_096


@dataclass(frozen=True)
class Collection:
    """Documents, their postings, the terms that occur in those, and the weights of the fields to search.

    The postings may still include those of the ``hidden_ids``, which no search finds.
    """

    documents: DataFrame
    postings: DataFrame
    terms: DataFrame
    weights: Mapping[str, int]
    term_buckets: int | None = None
    hidden_ids: DataFrame | None = None

    @classmethod
    def stored_in(cls, index: SearchIndex) -> Collection:
        """The latest edition of the index, with its own weights unless others were chosen for some of its fields."""
        edition = index.tables.latest()
        weights = index.chosen_weights or indexed_fields(edition)
        if edition.number and (
            missing := weights.keys() - indexed_fields(edition).keys()
        ):
            raise ValueError(
                f"The index does not cover {', '.join(sorted(missing))}; refresh it with these fields"
            )
        tables = edition.read(DOCUMENTS), edition.scan(POSTINGS), edition.read(TERMS)
        return cls(*tables, weights, edition.marks.get(BUCKETS))

    @classmethod
    def of(
        cls, documents: DataFrame, weights: Mapping[str, int] = FIELD_WEIGHTS
    ) -> Collection:
        """Search documents without a stored index, in any of their text fields."""
        postings = materialize(build_postings(documents, weights))
        return cls(documents, postings, postings.select("term").distinct(), weights)

    def without_deleted(self) -> Collection:
        """The collection less the documents marked as deleted, which are otherwise found like any other."""
        marked = self.documents.filter("is_deleted").select("id")
        hidden = marked if self.hidden_ids is None else marked.union(self.hidden_ids)
        return replace(
            self, documents=self.documents.filter("NOT is_deleted"), hidden_ids=hidden
        )

    def visible(self, rows: DataFrame) -> DataFrame:
        """The rows whose ``id`` is not hidden."""
        return (
            rows
            if self.hidden_ids is None
            else rows.join(self.hidden_ids, "id", "left_anti")
        )

    def postings_for(self, matches: DataFrame) -> DataFrame:
        """(term, id, weight) for at least the terms of ``matches``."""
        return self.visible(self.stored_postings_for(matches)).select(
            "term", "id", "weight"
        )

    def stored_postings_for(self, matches: DataFrame) -> DataFrame:
        """`postings_for` with those of the hidden ids, which are cheaper to drop once they are grouped by id."""
        wanted = term_filter(
            collect_pushdown_values(matches, "term"), self.term_buckets
        )
        weights = map_from_arrays(
            lit(list(self.weights)), lit(list(self.weights.values()))
        )
        searched = self.postings.filter(wanted & col("field").isin(*self.weights))
        return searched.select("term", "id", weights[col("field")].alias("weight"))

    def with_match_all(self, hits: DataFrame, queries: DataFrame) -> DataFrame:
        """Add the hits of the query ``*``, if it is asked, straight from the documents. Their figures are zero."""
        asked = (
            queries.filter(col("words") == array(lit(MATCH_ALL)))
            .select("query_id")
            .collect()
        )
        if not asked:
            return hits
        zeros = {
            name: lit(0).cast(kind)
            for name, kind in hits.dtypes
            if name not in self.documents.columns
        }
        return hits.union(
            self.documents.withColumns(zeros | {"query_id": lit(asked[0][0])}).select(
                hits.columns
            )
        )


def select_best_matches(
    collection: Collection, matches: DataFrame, best: Column
) -> DataFrame:
    """Per query, document and query word, the least value of ``best`` over the word's matches there."""
    word = ["id", "query_id", "word_count", "slot"]
    matched = salted_lookup(
        collection.postings_for(matches), matches, ["term"], "id"
    ).select(*word, best.alias("best"))
    # This one shuffle also serves the grouping by query and document that follows, and a document's rows compress well.
    return matched.repartition("id").groupBy(*word).agg(F.min("best").alias("best"))


def find_hits(collection: Collection, queries: DataFrame, fuzzy: bool) -> DataFrame:
    """All hits of the queries other than ``*``, as (id, query_id, cost, weight).

    The postings of a word are shuffled once, however many queries have it. Each document collects the words that it
    matches, meets the queries whose rarest word is among them, and checks their other words in place.
    """
    words = explode_query_words(queries).withColumn("spelling", spelling_key(fuzzy))
    spellings = words.select(
        "spelling", "word", (col("is_last") & fuzzy).alias("is_last")
    ).distinct()
    matches = (
        materialize(find_fuzzy_matches(spellings, collection.terms))
        if fuzzy
        else find_exact_matches(spellings)
    )
    postings = collection.stored_postings_for(matches)

    # One number orders by cost and then by falling weight, which keeps the aggregation in a hash table.
    heaviest = max(collection.weights.values())
    best = (col("cost") * (heaviest + 1) + heaviest - col("weight")).alias("best")
    matched = salted_lookup(postings, matches, ["term"], "id").select(
        "id", "spelling", best
    )
    per_word = (
        matched.repartition("id")
        .groupBy("id", "spelling")
        .agg(F.min("best").alias("best"))
    )
    found = per_word.groupBy("id").agg(
        map_from_entries(collect_list(struct("spelling", "best"))).alias("found")
    )

    offers = collection.visible(found).withColumn(
        "rarest", explode_outer(map_keys("found"))
    )
    candidates = salted_lookup(
        offers, find_rarest_words(words, matches, postings), ["rarest"], "id"
    )
    hits = candidates.filter(
        "forall(spellings, one -> try_element_at(found, one) IS NOT NULL)"
    )

    def added_up(part: str) -> Column:
        return expr(f"int(aggregate(spellings, 0L, (so_far, one) -> so_far + {part}))")

    cost = added_up(f"found[one] div {heaviest + 1}")
    weight = added_up(f"{heaviest} - found[one] % {heaviest + 1}")
    return hits.select("id", "query_id", cost.alias("cost"), weight.alias("weight"))


def prepare_paged_queries(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """`distinct_queries` of the requests with valid paging. An offset falls back to the start of its page."""
    return deduplicate_queries(
        valid_pages(requests).withColumn("skip", expr("skip div take * take"))
    )


def paginate_hits(
    hits: DataFrame, pages: DataFrame, score: Sequence[Column]
) -> DataFrame:
    """Each request's page of its query's hits, by rising ``score`` and id, with hit_rank and total_hits."""
    ranges = {f"_score_{index}": part for index, part in enumerate(score)}
    sample = hits.orderBy(xxhash64("id", "query_id")).select("id")
    bounds = {
        one
        for (one,) in sample.take(min(range_count(hits.sparkSession), _MAX_ID_RANGES))
    }
    ranges["_id_range"] = range_of(col("id"), sorted(bounds))
    by_score = Ordering(group=("query_id",), ranges=tuple(ranges), by=("id",))
    on_page = by_score.pages(hits.withColumns(ranges), pages, "hit_rank")
    return on_page.drop(*ranges).withColumnRenamed("group_rows", "total_hits")


def search(
    collection: Collection, requests: DataFrame, fuzzy: bool = True
) -> DataFrame:
    """Each request's page of hits: (request_id, hit_rank, id, cost, weight, total_hits).

    ``fuzzy`` tolerates typos and an unfinished last word. Requests with invalid paging get no rows.
    """
    queries, pages = prepare_paged_queries(requests)
    hits = collection.with_match_all(
        materialize(find_hits(collection, queries, fuzzy)), queries
    )
    ranked = paginate_hits(hits, pages, [col("cost"), -col("weight")])
    return ranked.select("request_id", "hit_rank", "id", "cost", "weight", "total_hits")


def with_films(collection: Collection, hits: DataFrame) -> DataFrame:
    """Add the film record of each hit. For a few hits, most documents are neither read nor shuffled."""
    hits = materialize(hits)
    return hits.join(
        to_film_records(
            apply_pushdown_filter(
                collection.documents, "id", collect_pushdown_values(hits, "id")
            )
        ),
        "id",
    )


def compute_facets(
    collection: Collection, requests: DataFrame, fuzzy: bool = False
) -> DataFrame:
    """All hits of each request, counted and summed by genre, language, country and release year."""
    queries, asked = deduplicate_queries(requests.select("request_id", "query_text"))

    def facet(name: str, value: Column) -> Column:
        return struct(lit(name).alias("facet"), value.alias("facet_value"))

    year = when(col("release_date") == UNKNOWN, UNKNOWN).otherwise(
        substring("release_date", 1, 4)
    )
    values = concat(
        transform(
            array_except("genres", lit(["", None])), lambda genre: facet("genre", genre)
        ),
        array(
            facet("language", col("language")),
            facet("country", col("country")),
            facet("year", year),
        ),
    )
    described = collection.documents.select("id", "revenue", values.alias("facets"))
    hits = collection.with_match_all(
        find_hits(collection, queries, fuzzy), queries
    ).join(described, "id")
    counts = (
        hits.select("query_id", "revenue", inline_outer("facets"))
        .groupBy("query_id", "facet", "facet_value")
        .agg(count("*").alias("hits"), total("revenue").alias("total_revenue"))
    )
    return asked.join(counts, "query_id").drop("query_id")
