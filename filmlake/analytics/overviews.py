"""Text analytics on film overviews: genre classification and theme clustering."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    lit,
    log,
    row_number,
    size,
    sort_array,
    sqrt,
    struct,
    unwrap_udt,
)

from filmlake.analytics.models import SEED, held_out
from filmlake.analytics.reports import explode_genres_with_total
from filmlake.functions.lists import genres
from filmlake.functions.numbers import total
from filmlake.functions.text import terms
from filmlake.operators.keyed import lookup, salted_lookup
from filmlake.runtime import materialize

# A term predicts a genre if their co-occurrence count exceeds the expected count both by this many standard
# deviations and by this lift. Without a minimum lift, negligible effects would be significant in a large catalogue.
SIGNIFICANCE = 3.0
MIN_LIFT = 1.5
# The genre must also cover more than this fraction of the films that contain the term.
MIN_SHARE = 0.1
# Pseudo-count of films used to smooth a term's genre distribution towards the priors.
_SMOOTHING_FILMS = 10

NUM_THEMES = 20
WORDS_PER_THEME = 8
# Themes use all terms found in at least two films and at most this fraction of films, with feature hashing.
MAX_DOC_FREQUENCY = 0.08
NUM_TERM_FEATURES = 2**15


def _overview_terms() -> Column:
    return array_distinct(terms("overview")).alias("terms")


def _fixed_point_log_ratio(ratio: Column) -> Column:
    """Return the log ratio in integer thousandths, so that scores do not depend on summation order."""
    return floor(1000 * log(ratio))


def suggest_genres(bronze: DataFrame) -> DataFrame:
    """Predict a ``suggested_genre`` for each film with an overview, using only the overview text.

    The model is naive Bayes, stored as a table of significantly associated (term, genre) pairs.
    Films with no predictive term fall back to the most common genre.
    """
    tokenized = bronze.select(
        "seq", held_out().alias("held_out"), genres().alias("genres"), _overview_terms()
    )
    films = (
        materialize(tokenized)
        .filter(size("terms") > 0)
        .withColumn("has_genre", size("genres") > 0)
    )
    training = films.filter("has_genre AND NOT held_out")

    genre_counts = (
        training.select(explode("genres").alias("genre_name"))
        .groupBy("genre_name")
        .count()
    )
    prior = (col("count") / training.agg(count("*")).scalar()).alias("prior")
    priors = materialize(genre_counts.select("genre_name", prior))
    term_genres = training.select("genres", explode("terms").alias("term"))
    term_genres = materialize(
        term_genres.select("term", explode_genres_with_total(col("genres")))
        .groupBy("term", "genre_name")
        .count()
    )
    doc_freqs = term_genres.filter(isnull("genre_name")).select(
        "term", col("count").alias("films")
    )

    observed = col("count")
    expected = col("films") * col("prior")
    smoothing = _SMOOTHING_FILMS * col("prior")
    significance_cutoff = greatest(
        MIN_LIFT * expected, expected + SIGNIFICANCE * sqrt(expected)
    )
    threshold = greatest(lit(1), MIN_SHARE * col("films"), significance_cutoff)
    weights = (
        lookup(term_genres.join(doc_freqs, "term"), priors, "genre_name")
        .filter(observed > threshold)
        .select(
            "term",
            "genre_name",
            "prior",
            _fixed_point_log_ratio(
                (observed + smoothing) / (expected + smoothing)
            ).alias("points"),
        )
    )
    film_terms = films.repartition("seq").select("seq", explode("terms").alias("term"))
    score = (F.sum("points") + _fixed_point_log_ratio(F.max("prior"))).alias("score")
    scores = (
        salted_lookup(film_terms, materialize(weights), ["term"], "seq")
        .groupBy("seq", "genre_name")
        .agg(score)
    )
    predictions = scores.groupBy("seq").agg(
        F.max(struct("score", "genre_name"))["genre_name"].alias("best")
    )
    most_common_genre = priors.agg(
        F.max(struct("prior", "genre_name"))["genre_name"]
    ).scalar()
    suggestion = coalesce("best", most_common_genre).alias("suggested_genre")
    return films.join(predictions, "seq", "left").select(
        "seq", "held_out", "has_genre", suggestion
    )


def find_themes(
    bronze: DataFrame, themes: int = NUM_THEMES, max_share: float = MAX_DOC_FREQUENCY
) -> DataFrame:
    """Cluster overviews into themes and report each theme's keywords, film count, revenue and top-grossing film.

    Uses spherical k-means on TF-IDF vectors, excluding rare terms and those with a document frequency above
    ``max_share``. Films with no remaining terms get a null theme, so the totals match the full catalogue.
    """
    films = materialize(
        bronze.select("seq", "name", "revenue", "score", _overview_terms())
    )
    film_terms = films.select("seq", explode("terms").alias("term"))
    in_doc_freq_range = col("films").between(2, max(2, int(max_share * films.count())))
    vocabulary = materialize(
        film_terms.groupBy("term")
        .agg(count("*").alias("films"))
        .filter(in_doc_freq_range)
    )
    docs = salted_lookup(film_terms, vocabulary, ["term"], "seq").groupBy("seq")
    docs = materialize(
        docs.agg(collect_list("term").alias("terms")).sortWithinPartitions("seq")
    )

    assignments = docs.withColumn("theme", lit(0))
    if not docs.isEmpty():
        term_freqs = HashingTF(
            inputCol="terms", outputCol="counts", numFeatures=NUM_TERM_FEATURES
        ).transform(docs)
        vectors = (
            IDF(inputCol="counts", outputCol="features")
            .fit(term_freqs)
            .transform(term_freqs)
        )
        vectors = vectors.filter(
            exists(unwrap_udt("features")["values"], lambda weight: weight > 0)
        )
        kmeans = KMeans(
            k=themes,
            seed=SEED,
            maxIter=15,
            distanceMeasure="cosine",
            solver="row",
            predictionCol="theme",
        )
        if not vectors.isEmpty():
            assignments = materialize(
                kmeans.fit(vectors).transform(vectors).select("seq", "terms", "theme")
            )
    theme_stats = (
        films.drop("terms")
        .join(assignments, "seq", "left")
        .groupBy("theme")
        .agg(
            count("*").alias("movie_count"),
            total("revenue").alias("total_revenue"),
            avg("score").alias("avg_score"),
            F.max(struct("revenue", "name"))["name"].alias("top_movie"),
        )
    )
    return _get_distinctive_words(assignments, vocabulary).join(
        theme_stats, "theme", "right"
    )


def _get_distinctive_words(assignments: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return each theme's top ``words``: terms that are frequent within the theme and rare outside it."""
    term_counts = (
        assignments.select("theme", explode("terms").alias("term"))
        .groupBy("theme", "term")
        .count()
    )
    rank = row_number().over(
        Window.partitionBy("theme").orderBy(
            expr("count / films * count").desc(), "term"
        )
    )
    top_terms = (
        term_counts.join(vocabulary, "term")
        .withColumn("place", rank)
        .filter(col("place") <= WORDS_PER_THEME)
    )
    sorted_terms = sort_array(collect_list(struct("place", "term")))["term"]
    return top_terms.groupBy("theme").agg(array_join(sorted_terms, " ").alias("words"))
