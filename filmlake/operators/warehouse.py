"""Filter film records using only the star schema, where dates are typed and predicates are pushed down to the scans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, collect_list, sort_array, struct

from filmlake.operators.filtering import FilmSearch
from filmlake.operators.keyed import (
    collect_pushdown_values,
    lookup,
    apply_pushdown_filter,
    semi_join,
)
from filmlake.operators.sieve import should_use_bloom_filter, prefilter_by_key
from filmlake.operators.star import FILM_DIMENSIONS, Tables
from filmlake.runtime import run_in_parallel, materialize
from filmlake.schemas import SILVER_KEYS


def filter_star(star: Tables, requests: DataFrame) -> DataFrame:
    """Return a page of films per filter request, ordered by ``movie_id``, with ``match_no`` and ``total_matches``.

    Each film includes its genres and credits in bridge key order. Titles and bridge rows are read only for the films
    on a returned page.
    """
    facts = star["fact_movie_performance"]
    for table in FILM_DIMENSIONS:
        facts = lookup(facts, star[table], SILVER_KEYS[table])
    dimension_exprs = (
        "date_x AS release_date",
        "country_name AS country",
        "language_name AS language",
    )
    search = FilmSearch(
        facts.selectExpr("movie_id", *dimension_exprs, "score", "profit"),
        "movie_id",
        requests,
    )
    pages, totals = run_in_parallel(
        requests.sparkSession,
        lambda: materialize(search.pages()),
        lambda: materialize(search.totals()),
    )
    films = lookup(
        lookup(pages, totals, "request_id"), _film_details(star, pages), "movie_id"
    )
    output_columns = (
        "movie_id",
        "name",
        "release_date",
        "country",
        "language",
        "score",
        "profit",
        "genres",
        "crew",
    )
    return films.select("request_id", "match_no", "total_matches", *output_columns)


def _film_details(star: Tables, films: DataFrame) -> DataFrame:
    """Return (movie_id, name, genres, crew) for the given ``films``."""
    pushdown_ids = collect_pushdown_values(films, "movie_id")

    def filter_table(table: str) -> DataFrame:
        df = (
            prefilter_by_key(star[table], films, "movie_id")
            if pushdown_ids is None
            else apply_pushdown_filter(star[table], "movie_id", pushdown_ids)
        )
        return semi_join(df, films, "movie_id")

    def aggregate_bridge(
        bridge: str, dimension: str, item: Column, name: str
    ) -> DataFrame:
        links = filter_table(bridge)
        members = star[dimension]
        join_key = SILVER_KEYS[dimension]
        if should_use_bloom_filter(members):
            links = materialize(links)
            members = prefilter_by_key(members, links, join_key)
        links = lookup(links, members, join_key)
        sorted_items = sort_array(
            collect_list(struct(SILVER_KEYS[bridge], item.alias("item")))
        )
        return links.groupBy("movie_id").agg(sorted_items["item"].alias(name))

    credit = struct(col("crew_name").alias("actor_name"), "character_name")
    return (
        filter_table("dim_movie")
        .select("movie_id", "name")
        .join(
            aggregate_bridge(
                "bridge_movie_genre", "dim_genre", col("genre_name"), "genres"
            ),
            "movie_id",
            "left",
        )
        .join(
            aggregate_bridge("bridge_movie_crew", "dim_crew", credit, "crew"),
            "movie_id",
            "left",
        )
        .withColumns({name: coalesce(name, array()) for name in ("genres", "crew")})
    )
