"""Tests for bin-based filtering and for serving complete builds of the star schema and gold tables."""

from __future__ import annotations

import math
import random
import re
from datetime import date, timedelta

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr

from filmlake import Database
from filmlake.jobs.refresh import SILVER
from filmlake.operators import gold
from filmlake.operators.filtering import FilmSearch
from filmlake.runtime import materialize, session_settings
from filmlake.sources import requests
from tests.support import make_bronze_row, make_df, collect_sorted_tuples

TYPED_FILMS_SCHEMA = (
    "seq long, release_date date, country string, language string, score double"
)


def matches_filters(film: dict, request: dict) -> bool:
    def is_at_most(left, right) -> bool:
        return left is not None and right is not None and left <= right

    return (
        all(request[field] in (None, film[field]) for field in ("country", "language"))
        and (
            request["min_score"] is None
            or is_at_most(request["min_score"], film["score"])
        )
        and (
            request["start_date"] is None
            or is_at_most(request["start_date"], film["release_date"])
        )
        and (
            request["end_date"] is None
            or is_at_most(film["release_date"], request["end_date"])
        )
    )


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_pages_and_totals_match_brute_force_filtering(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("filmlake.operators.filtering._FIRST_STRETCH_BITS", (5, 5))
    rng = random.Random(5)

    def sample_date() -> date | None:
        typical_date = date(2000, 1, 1) + timedelta(
            rng.choice([-1, 1]) * rng.randrange(2 ** rng.randrange(17))
        )
        return rng.choice([None, date.min, date.max, *[typical_date] * 6])

    def sample_market_and_score(score_field: str) -> dict:
        market_fields = {
            "country": rng.choice([None, None, "AU", "au"]),
            "language": rng.choice([None, None, "", "Thai"]),
        }
        return market_fields | {
            score_field: rng.choice(
                [None, 70.0, -1e-9, rng.uniform(0, 101), rng.uniform(99, 101)]
            )
        }

    films = [
        {
            "seq": 3 * seq - 50,
            "release_date": sample_date(),
            **sample_market_and_score("score"),
        }
        for seq in range(1_500)
    ]
    filter_requests = [
        {
            "request_id": i,
            "start_date": sample_date(),
            "end_date": sample_date(),
            **sample_market_and_score("min_score"),
        }
        | {"page_limit": rng.choice([1, 7]), "page_offset": rng.choice([0, 0, 3, 200])}
        for i in range(600)
    ]
    expected_pages, expected_totals = [], []
    for request in filter_requests:
        matches = [
            (request["request_id"], film["seq"])
            for film in films
            if matches_filters(film, request)
        ]
        numbered_matches = [
            (request_id, match_no, seq)
            for match_no, (request_id, seq) in enumerate(matches, 1)
        ]
        expected_pages += numbered_matches[request["page_offset"] :][
            : request["page_limit"]
        ]
        expected_totals += [(request["request_id"], len(matches))] * bool(matches)
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    ):
        search = FilmSearch(
            materialize(make_df(spark, TYPED_FILMS_SCHEMA, films)),
            "seq",
            make_df(spark, "filter_requests", filter_requests),
        )
        assert (
            collect_sorted_tuples(search.pages(), "request_id", "match_no", "seq")
            == expected_pages
        )
        assert (
            collect_sorted_tuples(search.totals(), "request_id", "total_matches")
            == expected_totals
        )


def test_selective_requests_join_only_films_in_matching_bins(spark):
    market_exprs = "'AU' AS country", "'English' AS language"
    films_df = spark.range(25_000).selectExpr(
        "id AS seq", "DATE'1960-01-01' + int(id) AS release_date", *market_exprs
    )
    films_df = materialize(
        films_df.withColumn("score", col("seq") * 7_919 % 25_000 / 250)
    )
    days = [date(1970, 1, 1) + timedelta(i) for i in range(8_000)]
    single_day_requests = [
        {"request_id": i, "start_date": day, "end_date": day}
        for i, day in enumerate(days)
    ]
    search = FilmSearch(
        films_df, "seq", make_df(spark, "filter_requests", single_day_requests)
    )
    assert search.candidates().count() == 8_000 == search.pages().count()

    high_score_requests = [
        {"request_id": i, "min_score": 99.95 + i / 10_000} for i in range(1_000)
    ]
    assert (
        FilmSearch(
            films_df, "seq", make_df(spark, "filter_requests", high_score_requests)
        )
        .candidates()
        .count()
        <= 500 * 32
    )


def test_database_replace_is_atomic_across_tables(spark):
    database = Database.embedded(spark)
    schema = "name string, amount double"

    def make_names_df(*names: str):
        return make_df(spark, schema, [{"name": name, "amount": 1.0} for name in names])

    for table in ("one", "two"):
        database.create(spark, table, schema, primary_key="name")
    database.replace(spark, {"one": make_names_df("old"), "two": make_names_df("old")})
    divide_by_zero_df = make_names_df("a").withColumn("amount", expr("amount / 0"))
    oversized_name_df = make_names_df("x" * 40_000)
    for invalid_df in (divide_by_zero_df, oversized_name_df):
        with pytest.raises((Py4JJavaError, PySparkException)):
            database.replace(spark, {"one": make_names_df("new"), "two": invalid_df})
        assert [
            collect_sorted_tuples(database.read(spark, table), "name")
            for table in ("one", "two")
        ] == [[("old",)]] * 2
    user_tables_df = database.read(
        spark, "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') listed"
    )
    assert collect_sorted_tuples(user_tables_df, "tablename") == [
        ("ONE",),
        ("TWO",),
    ] and database.layout(spark, "one")[1] == ["name"]
