"""Queries for the tables of the silver star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filmlake.analytics.quality import audit_star
from filmlake.jobs.load import load_batches
from filmlake.jobs.refresh import SILVER
from filmlake.operators.star import (
    FILM_DIMENSIONS,
    StarBuilder,
    list_members,
    resolve_films,
)
from filmlake.plans.staging import create_seeded_lake
from filmlake.sources.inputs import read_bronze, read_input


def _create_star_builder(spark: SparkSession, data_dir: str) -> StarBuilder:
    return StarBuilder(read_bronze(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct release dates with calendar attributes. All null dates map to one dimension member."""
    return _create_star_builder(spark, data_dir).dimension("dim_date")


def dim_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct genre tokens, including the empty token, with surrogate keys in first-seen order."""
    return _create_star_builder(spark, data_dir).dimension("dim_genre")


def dim_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct original languages as stored, with surrogate keys in first-seen order."""
    return _create_star_builder(spark, data_dir).dimension("dim_language")


def dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct countries as stored, with surrogate keys in first-seen order."""
    return _create_star_builder(spark, data_dir).dimension("dim_country")


def dim_crew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct actor names, with surrogate keys in first-seen order."""
    return _create_star_builder(spark, data_dir).dimension("dim_crew")


def dim_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every bronze row with its dense surrogate key, dimension keys and parsed list columns."""
    builder = _create_star_builder(spark, data_dir)
    return builder.dim_movie(builder.dimensions(*FILM_DIMENSIONS))


def bridge_movie_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one bridge row for each non-empty genre token of each film."""
    builder = _create_star_builder(spark, data_dir)
    return builder.bridge_movie_genre(builder.dimensions("dim_genre"))


def bridge_movie_crew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one bridge row per film credit, with its role and character."""
    builder = _create_star_builder(spark, data_dir)
    return builder.bridge_movie_crew(builder.dimensions("dim_crew"))


def fact_movie_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's score, budget, revenue and profit with its four dimension keys."""
    builder = _create_star_builder(spark, data_dir)
    return builder.fact_movie_performance(builder.dimensions(*FILM_DIMENSIONS))


def build_silver_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ten silver tables and read them back as one denormalized row per film."""
    return resolve_films(create_seeded_lake(spark, data_dir, [SILVER]).read_silver())


def extend_star_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw feed into a lake with an existing star schema and return the new dimension members."""
    lake = create_seeded_lake(spark, data_dir, [SILVER])
    existing_members = list_members(lake.read_silver())
    load_batches(lake, read_input(spark, data_dir, "raw_movies"), refresh=[SILVER])
    return list_members(lake.read_silver()).join(
        existing_members, ["dimension", "member_id"], "left_anti"
    )


def star_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema and count the dense-key and foreign-key violations for each key column."""
    return audit_star(create_seeded_lake(spark, data_dir, [SILVER]).read_silver())
