"""Tests for ranking, running aggregates, pagination and interval joins, checked against plain Python."""

from __future__ import annotations

import bisect
import random
import statistics

import pytest
from pyspark.sql.functions import col, lit

from filmlake.analytics.reports import compute_exact_medians
from filmlake.operators.ordering import (
    ArrivalOrder,
    Ordering,
    balanced_ranges,
    join_intervals,
    number_rows,
    range_count,
    range_of,
)
from filmlake.runtime import session_settings
from tests.support import make_df, collect_sorted_tuples, values

BY_SEQ = Ordering(group=("key",), ranges=("range",), by=("seq",))


@pytest.fixture(scope="module")
def events():
    """Return events skewed toward one hot key, with seq values that are dense in one range and sparse elsewhere."""
    rng = random.Random(4)
    seq_values = sorted(
        {*range(600), *(rng.randrange(-(2**62), 2**62) for _ in range(200))}
    )
    return [
        {
            "key": rng.choice("aaaabcd"),
            "seq": seq,
            "value": rng.choice([None, 0, 0, rng.randrange(99)]),
        }
        for seq in seq_values
    ]


@pytest.fixture(scope="module")
def ranged(spark, events):
    df = make_df(spark, "key string, seq bigint, value bigint", events).repartition(5)
    return df.withColumn("range", balanced_ranges(df, "seq"))


@pytest.mark.parametrize("count", [0, 1, 2, 7, 8, 300])
def test_range_of_matches_binary_search(spark, count):
    bounds = list(range(0, 3 * count, 3))
    actual = spark.range(-2, 1000).select(
        "id", range_of(col("id"), bounds).alias("range")
    )
    assert values(actual, "range", by="id") == [
        bisect.bisect_left(bounds, value) for value in range(-2, 1000)
    ]


def test_ranges_are_balanced_for_skewed_keys(spark, events, ranged):
    assert (
        max(values(ranged.groupBy("range").count(), "count"))
        <= 2 * len(events) / range_count(spark) + 1
    )


def test_thousands_of_ranges_are_balanced_and_give_exact_positions(spark):
    df = spark.range(400_000).select("id", (col("id") * col("id")).alias("seq"))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "500"}):
        order = ArrivalOrder(df, twice=lit(2))
    ranged = df.select("*", order.range)
    assert max(values(ranged.groupBy("range").count(), "count")) <= 3 * 400_000 / 2_000
    numbered = ranged.withColumns(
        {"position": order.position(), "before": order.sum_before("twice")}
    )
    assert numbered.filter("position != id + 1 OR before != 2 * id").isEmpty()


def test_running_aggregates_span_range_boundaries(events, ranged):
    value = col("value")
    result = BY_SEQ.rank(ranged, "rank")
    result = result.join(
        BY_SEQ.sum_before(ranged, total=value).select("seq", "total"), "seq"
    )
    result = result.join(
        BY_SEQ.max_before(ranged, highest=value).select("seq", "highest"), "seq"
    )
    result = result.join(
        BY_SEQ.min_after(ranged, following=col("seq")).select("seq", "following"), "seq"
    )

    expected = []
    for event in events:
        group = [other for other in events if other["key"] == event["key"]]
        preceding = [other["value"] for other in group if other["seq"] < event["seq"]]
        non_null = [x for x in preceding if x is not None]
        next_seq = min(
            (other["seq"] for other in group if other["seq"] > event["seq"]),
            default=None,
        )
        expected.append(
            (
                event["seq"],
                len(preceding) + 1,
                sum(non_null),
                max(non_null, default=None),
                next_seq,
            )
        )
    assert (
        collect_sorted_tuples(result, "seq", "rank", "total", "highest", "following")
        == expected
    )


def test_pagination_supports_arbitrary_offsets(spark, events, ranged):
    page_specs = [
        ("a", 0, 3),
        ("a", 395, 50),
        ("b", 20, 10**9),
        ("c", 10**9, 5),
        ("z", 0, 5),
    ]
    columns = ("request_id", "key", "skip", "take")
    rows = [
        dict(zip(columns, (request_id, *page)))
        for request_id, page in enumerate(page_specs)
    ]
    requests = make_df(
        spark, "request_id int, key string, skip bigint, take bigint", rows
    )
    pages = BY_SEQ.pages(ranged, requests, "place")

    expected = []
    for request_id, (key, offset, limit) in enumerate(page_specs):
        group = [event["seq"] for event in events if event["key"] == key]
        expected += [
            (request_id, rank, seq, len(group)) for rank, seq in enumerate(group, 1)
        ][offset : offset + limit]
    assert (
        collect_sorted_tuples(pages, "request_id", "place", "seq", "group_rows")
        == expected
    )


def test_number_rows_is_dense_across_partitions_and_deduplicates(spark, events, ranged):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered, count = number_rows(
            ranged.union(ranged), ["key", "seq"], "number", after=100
        )
    ordered = sorted((event["key"], event["seq"]) for event in events)
    assert count == len(events) and len(numbered.inputFiles()) > 1
    assert collect_sorted_tuples(numbered, "number", "key", "seq") == [
        (row_number, *row) for row_number, row in enumerate(ordered, 101)
    ]


def test_join_intervals_matches_each_point_to_its_containing_interval(spark):
    rng, max_step = random.Random(5), 70_000
    starts = sorted({0, *range(250, 270), *rng.sample(range(max_step), 40)})
    bounds = [
        (start, next_start - 1)
        for start, next_start in zip(starts, [*starts[1:], max_step + 1])
    ]
    points = sorted({*starts, max_step, *rng.sample(range(max_step), 300)})
    intervals = [
        {"key": 1, "first_step": start, "last_step": end} for start, end in bounds
    ]
    joined = join_intervals(
        make_df(
            spark,
            "key int, step bigint",
            [{"key": key, "step": step} for step in points for key in (1, 2)],
        ),
        make_df(spark, "key int, first_step bigint, last_step bigint", intervals),
        "key",
        "step",
        max_step,
    )
    assert collect_sorted_tuples(joined, "step", "first_step") == [
        (step, starts[bisect.bisect(starts, step) - 1]) for step in points
    ]


def test_exact_medians(spark):
    rng = random.Random(6)
    groups = {
        size: [float(rng.choice([0, rng.randrange(-9, 99)])) for _ in range(size)]
        for size in range(1, 40)
    }
    rows = [
        {"key": key, "value": value}
        for key, group in groups.items()
        for value in [*group, None]
    ]
    medians = compute_exact_medians(
        make_df(spark, "key int, value double", rows), "key", "value"
    )
    assert collect_sorted_tuples(medians, "key", "median") == [
        (key, statistics.median(group)) for key, group in groups.items()
    ]
