"""Tests for column expressions against known outputs and the Python standard library."""

from __future__ import annotations

import json
import math
import random
import sys
from datetime import date

import pytest
from pyspark.sql.functions import col

from filmlake.functions import dates, lists, numbers
from filmlake.functions.identity import derive_film_id, normal_id
from filmlake.functions.text import WHITE_SPACE, strip, terms
from filmlake.runtime import session_settings
from tests.support import NBSP, film_id, make_df, collect_rows

ALPHA = "045e5f41-7030-5f5e-ae43-66894ea6f96e"


def evaluate(spark, function, texts):
    df = make_df(spark, "text string", [{"text": text} for text in texts])
    return [
        row["value"]
        for row in collect_rows(df.select(function(col("text")).alias("value")))
    ]


def make_credits(*pairs):
    return [
        {"actor_name": actor, "character_name": character} for actor, character in pairs
    ]


CASES = {
    strip: {
        f"{NBSP}\x1f a  b\n": "a  b",
        " ": "",
        None: None,
        "\N{ZERO WIDTH SPACE}": "\N{ZERO WIDTH SPACE}",
    },
    terms: {
        f"Mock-Epic{NBSP}Féerie, 47!": ["mockepic", "féerie", "47"],
        "?!": [],
        None: [],
        "a\x1cb": ["a", "b"],
    },
    numbers.to_number: {"1e3": 1000, " 7 ": 7, "-.5": -0.5, "+5.": 5}
    | dict.fromkeys(
        ["1,000", "1d", "2f", "NaN", "Infinity", "1e999", "0x10", "٧", ".", "", None]
    ),
    numbers.to_flag: {
        " TRUE": True,
        "1": True,
        "false": False,
        "0": False,
        "yes": None,
        "": None,
    },
    dates.release_date: {
        "03/02/2023": date(2023, 3, 2),
        " 3/2/2023\n": date(2023, 3, 2),
        "1/1/0001": date(1, 1, 1),
    }
    | dict.fromkeys(
        [
            "02/30/2023",
            "2023-03-02",
            "03/02/23",
            "1/1/0000",
            "3/2/2023 10:00",
            "2023",
            "",
            None,
        ]
    ),
    dates.lenient_date: {
        " 2023-03-02": date(2023, 3, 2),
        "3/2/2023": date(2023, 3, 2),
        "2023-3-2": None,
    },
    dates.iso_date: {
        "2023-03-02": date(2023, 3, 2),
        "2019-02-30": None,
        "Unknown": None,
    },
    normal_id: dict.fromkeys(
        [ALPHA.upper(), f"urn:uuid:{{{ALPHA}}}", ALPHA.replace("-", "")], ALPHA
    )
    | dict.fromkeys(
        [
            f" {ALPHA}",
            f"{ALPHA}\n",
            f"URN:UUID:{ALPHA}",
            ALPHA[:-1],
            ALPHA + "0",
            "",
            None,
        ]
    ),
    lists.genre_tokens: {
        f"A,{NBSP} B": ["A", "B"],
        "A,B": ["A,B"],
        "A, , B": ["A", "", "B"],
        "": [""],
        None: [""],
    },
    lists.genres: {"B, A, , B": ["B", "A"], None: []},
    lists.plain_tokens: {
        f"A,{NBSP}B,  C, ": [f"A,{NBSP}B", " C", ""],
        "": [],
        None: [],
    },
    lists.crew_credits: {
        "a, b, c": make_credits(("a", "b"), ("c", "Self")),
        "a,": make_credits(("a,", "Self")),
        "a, ": make_credits(("a", "")),
        "a\nb,, c, ": make_credits(("a\nb,", "c"), ("", "Self")),
        "": [],
        None: [],
    },
    lists.complete_credits: {
        "a, b, c": make_credits(("a", "b")),
        "a": [],
        " a, , c , d": make_credits(("a", "c")),
        None: [],
    },
    lists.actors: {"b, x, , y, a, z, b": ["b", "a"], None: []},
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_column_expression_returns_expected_values(spark, function):
    assert (
        dict(zip(CASES[function], evaluate(spark, function, CASES[function])))
        == CASES[function]
    )


def test_whitespace_matches_python_isspace():
    assert set(WHITE_SPACE) == set(
        filter(str.isspace, map(chr, range(sys.maxunicode + 1)))
    )


def test_release_date_is_independent_of_session_time_zone(spark):
    with session_settings(spark, {"spark.sql.session.timeZone": "Pacific/Apia"}):
        assert evaluate(spark, dates.release_date, ["12/30/2011"]) == [
            date(2011, 12, 30)
        ]


def test_derive_film_id_matches_stdlib_uuid5(spark):
    rng = random.Random(1)
    titles = [
        None,
        "",
        *("".join(rng.choices(f"aB é|星🌙{NBSP}\t", k=5)) for _ in range(15)),
    ]
    pairs = [
        {"name": name, "orig_title": orig_title}
        for name in titles
        for orig_title in titles
    ]
    ids_df = make_df(spark, "name string, orig_title string", pairs).select(
        derive_film_id().alias("id")
    )
    assert [row["id"] for row in collect_rows(ids_df)] == [
        film_id(**pair) for pair in pairs
    ]
    assert film_id("Alpha", "Alpha") == ALPHA


def test_total_preserves_cent_precision_for_large_amounts(spark):
    rng = random.Random(2)
    amounts = [rng.randrange(10**12) / 100 for _ in range(20_000)]
    df = make_df(
        spark, "amount double", [{"amount": amount} for amount in [*amounts, None]]
    )
    totals = {
        df.repartition(num_partitions).agg(numbers.total("amount")).first()[0]
        for num_partitions in (1, 7)
    }
    assert totals == {math.fsum(amounts)}
