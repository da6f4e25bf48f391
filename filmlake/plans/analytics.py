"""Queries for data quality checks, reports, the actor network and ML models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filmlake.analytics import (
    casts,
    estimates,
    models,
    network,
    overviews,
    quality,
    reports,
)
from filmlake.plans.staging import read_repartitioned_bronze
from filmlake.sources.inputs import read_bronze, read_input


def raw_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the raw feed for null, blank, padded and unparseable values."""
    return quality.profile_feed(read_input(spark, data_dir, "raw_movies"))


def identity_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids shared by multiple rows and classify them as duplicates, conflicts or different films."""
    return quality.identity_collisions(read_bronze(spark, data_dir))


def title_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find films stored under different ids because their titles differ in case, spacing or punctuation."""
    return quality.title_variants(read_bronze(spark, data_dir))


def natural_key_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much joining facts to films on titles and date would inflate each genre's revenue."""
    return quality.natural_key_revenue(read_bronze(spark, data_dir))


def natural_key_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much joining facts to films on titles and date would shift each year's average score."""
    return quality.natural_key_scores(read_bronze(spark, data_dir))


def profit_by_genre_and_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate budget, revenue and profit by genre and year, with subtotals that count each film once."""
    return reports.profit_by_genre_and_year(read_bronze(spark, data_dir))


def market_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate film count, score, revenue and revenue share by country and language."""
    return reports.market_performance(read_bronze(spark, data_dir))


def top_movies_by_genre_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most profitable films per genre and release year."""
    return reports.most_profitable(read_bronze(spark, data_dir))


def genre_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's revenue by release year."""
    return reports.genre_revenue_trend(read_bronze(spark, data_dir))


def genre_pair_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence lift, average score and average revenue for each genre pair."""
    return reports.genre_pairs(read_bronze(spark, data_dir))


def actor_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return career statistics for each actor."""
    return reports.actor_careers(read_repartitioned_bronze(spark, data_dir))


def costar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of actors who co-star repeatedly, with the revenue of their shared films."""
    return casts.get_costar_pairs(read_repartitioned_bronze(spark, data_dir))


def similar_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find films with different ids and near-identical casts, such as sequels and retitled duplicates."""
    return casts.find_similar_casts(read_repartitioned_bronze(spark, data_dir))


def costar_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the co-star graph."""
    return network.components(read_bronze(spark, data_dir))


def actor_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each actor's centrality in the co-star graph."""
    return network.influence(read_bronze(spark, data_dir))


def actor_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each actor's degrees of separation from the actor with the most films."""
    return network.separation(read_bronze(spark, data_dir))


def approx_distinct_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct actor count per genre and year, per genre and overall."""
    return estimates.estimate_distinct_actors(
        read_repartitioned_bronze(spark, data_dir)
    )


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate revenue quantiles for each genre."""
    return estimates.estimate_revenue_quantiles(read_bronze(spark, data_dir))


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the high-frequency overview terms that dominate the search index."""
    return estimates.find_frequent_terms(read_repartitioned_bronze(spark, data_dir))


def predict_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual revenue for each film with a budget."""
    return models.predict_revenue(read_bronze(spark, data_dir))


def predict_profitable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each film is profitable from pre-release features."""
    return models.predict_profitable(read_bronze(spark, data_dir))


def segment_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster films into six commercial segments by budget, revenue and score."""
    return models.segment_films(read_bronze(spark, data_dir))


def suggest_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a genre for each film from its overview."""
    return overviews.suggest_genres(read_repartitioned_bronze(spark, data_dir))


def overview_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract recurring topics from the overviews, each with its terms, films and revenue."""
    return overviews.find_themes(read_repartitioned_bronze(spark, data_dir))
