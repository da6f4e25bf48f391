"""Single-pass statistics computed from small, mergeable summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    posexplode,
    when,
)

from filmlake.analytics.reports import explode_genres_with_total
from filmlake.functions.dates import release_year
from filmlake.functions.lists import actors, genres
from filmlake.functions.text import terms

# 2**14 registers give a standard error of 0.8 percent.
SKETCH_BITS = 14
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 10_000


def estimate_distinct_actors(bronze: DataFrame) -> DataFrame:
    """Estimate the distinct actor count at the genre_year, genre and all levels.

    One HyperLogLog sketch is built per genre and year; the coarser levels merge those sketches.
    """
    films = bronze.select(
        release_year().alias("year"), genres().alias("genres"), "crew"
    )
    film_actors = films.select(
        "year", "genres", posexplode(actors()).alias("billing", "actor")
    )
    by_genre_year = film_actors.select(
        "year", "billing", "actor", explode_genres_with_total(col("genres"))
    )
    by_genre_year = by_genre_year.groupBy("genre_name", "year").agg(
        count_if(col("billing") == 0).alias("films"),
        hll_sketch_agg("actor", SKETCH_BITS).alias("sketch"),
    )
    rollup = by_genre_year.groupingSets(
        [["genre_name", "year"], ["genre_name"]], "genre_name", "year"
    ).agg(
        (grouping("year") == 0).alias("by_year"),
        F.sum("films").alias("movie_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("actor_estimate"),
    )
    level = (
        when(col("by_year"), "genre_year")
        .when(isnotnull("genre_name"), "genre")
        .otherwise("all")
    )
    valid_groups = rollup.filter(
        "NOT by_year OR (genre_name IS NOT NULL AND year IS NOT NULL)"
    )
    return valid_groups.select(level.alias("level"), "*").drop("by_year")


def estimate_revenue_quantiles(bronze: DataFrame) -> DataFrame:
    """Estimate revenue quantiles per genre. Each estimate is a value observed in that genre."""
    film_genres = bronze.dropna(subset="revenue").select(
        explode(genres()).alias("genre_name"), "revenue"
    )
    estimates = percentile_approx(
        "revenue", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantiles = (estimates[index].alias(name) for index, name in enumerate(QUANTILES))
    return film_genres.groupBy("genre_name").agg(
        count("*").alias("movie_count"), *quantiles
    )


def find_frequent_terms(bronze: DataFrame, inverse_support: int = 1_000) -> DataFrame:
    """Return stop word candidates: terms that make up at least ``1 / inverse_support`` of all overview tokens.

    The counts are exact. Each task shuffles one partial count per distinct term, which is about as little data as
    a sketch would need.
    """
    counts = (
        bronze.select(explode(terms("overview")).alias("term")).groupBy("term").count()
    )
    total_terms = counts.agg(F.sum("count")).scalar()
    counts = counts.select(
        "term",
        col("count").alias("occurrence_estimate"),
        total_terms.alias("total_terms"),
    )
    return counts.filter(
        col("occurrence_estimate") * inverse_support >= col("total_terms")
    )
