"""Paginate films in ingestion order, with optional filters on market, score and release date.

Two optimizations keep the cost far below that of a cross join of films and requests.

A *binned range join* pairs each search only with likely matches. Its date range is covered by a few bins of 1, 32 or
1,024 days, and its minimum score maps to one of a few progressively smaller upper tails of the score distribution.
With the market, these form an equi-join key. Each film is replicated once per *key pattern* that the searches use.

A page needs only the matches up to its last row. Films are therefore scanned in stages that grow 32-fold, and a search
stops early once it has enough matches. Matches are counted per range, and only ranges that overlap a page are sorted.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    date_from_unix_date,
    expr,
    lit,
    percentile_approx,
    row_number,
    struct,
)

from filmlake.functions.dates import release_date
from filmlake.operators.keyed import lookup, salted_lookup, union_all
from filmlake.operators.ordering import covering_range_filter, quantile_bounds, range_of
from filmlake.operators.serving import valid_pages
from filmlake.runtime import run_in_parallel, materialize

_MARKET_COLUMNS = ("country", "language")
_FILTER_PARAMS = (*_MARKET_COLUMNS, "min_score", "start_date", "end_date")
_FILTERED_COLUMNS = (*_MARKET_COLUMNS, "score", "release_date")
_FILTER_PREDICATE = (
    "(min_score IS NULL OR film.score >= min_score)"
    " AND (start_date IS NULL OR film.release_date >= start_date)"
    " AND (end_date IS NULL OR film.release_date <= end_date)"
)

# Bins cover 2**16 days starting in 1880. Dates outside that range are clamped to the first or last bin.
_FIRST_DAY, _DAY_BITS = "DATE'1880-01-01'", 16
_BIN_BITS, _MOST_BINS = (0, 5, 10), 64
# Each score tail holds a quarter of the rows of the previous one; the last is empty.
_TAIL_QUANTILES = [*(1 - 0.25**step for step in range(1, 6)), 1.0]
# A join key pattern: which market filters are set, the date bin width in bits, and the score tail.
_KEY_PATTERN_SCHEMA = (
    "struct<by_country: boolean, by_language: boolean, bits: int, tail: int>"
)

_FIRST_RANGE_BITS, _GROWTH_BITS = 5, 5
# Fewer searches allow a larger first scan stage: about 2**23 pairs at worst, clamped to 2**10 to 2**16 films.
_FIRST_PAIRS_BITS = 23
_FIRST_STRETCH_BITS = (10, 16)


def filter_films(bronze: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each request's page of matching bronze rows, numbered by ``match_no``."""
    filter_columns = (
        release_date().alias("release_date"),
        "country",
        col("orig_lang").alias("language"),
    )
    return FilmSearch(
        bronze.select("seq", "name", *filter_columns, "score", "revenue"),
        "seq",
        requests,
    ).pages()


@dataclass(frozen=True)
class _SearchSummary:
    """The number of searches, their join key patterns, and a scan predicate that all their matches satisfy."""

    searches: int
    patterns: Sequence[Row]
    could_pass: Column


class FilmSearch:
    """Evaluate filter ``requests`` against ``films``.

    ``films`` needs a typed release_date, country, language, score and a unique ``order_column``. A null filter matches
    every row, and a null value fails any non-null filter. Requests with identical filters share one search.
    """

    def __init__(self, films: DataFrame, order_column: str, requests: DataFrame):
        self._films = films
        self._order = order_column
        spark = films.sparkSession
        stats = (
            F.count("*"),
            F.min(order_column),
            F.max(order_column),
            percentile_approx("score", _TAIL_QUANTILES, 4_096),
        )
        self._rows, *self._ends, score_quantiles = films.agg(*stats).first()
        self._tails = sorted(set(score_quantiles or ()))

        self._requests = valid_pages(requests).filter(
            "(start_date > end_date) IS NOT TRUE"
        )
        search_aggs = F.min("request_id").alias("search_id"), expr(
            "max(skip + take) AS needed"
        )
        binned = self._binned(self._requests.groupBy(*_FILTER_PARAMS).agg(*search_aggs))
        self._bins, self._demand = run_in_parallel(
            spark, lambda: materialize(binned), lambda: _summarize_searches(binned)
        )

    def pages(self) -> DataFrame:
        """Return request_id, match_no and the film columns for each match on a requested page."""
        if self._rows < 2 ** self._first_stretch_bits():
            return self._pages_of_few_films()
        page_keys = ["search_id", "skip", "take"]
        order_column = self._order
        pages = self._with_search_ids().select("request_id", *page_keys)
        bounds, scan_stages = self._cut()
        counts, ranges = self._count_matches(bounds, scan_stages)

        running_total = F.sum("count").over(
            Window.partitionBy("search_id").orderBy("range")
        )
        page_ranges = counts.withColumn("before", running_total - col("count")).join(
            pages.select(*page_keys).distinct(), "search_id"
        )
        page_ranges = page_ranges.filter(
            "before < skip + take AND before + count > skip"
        )
        page_bins = materialize(page_ranges.join(self._bins, "search_id"))
        if ranges != scan_stages[0]:
            ranges = page_bins.agg(collect_set("range")).first()[0]

        matches = self._meet(
            self._ranged(bounds, ranges), page_bins, self._demand, "range"
        ).filter(_FILTER_PREDICATE)
        match_no = col("before") + row_number().over(
            Window.partitionBy(*page_keys, "range").orderBy(f"film.{order_column}")
        )
        page_matches = matches.select(
            *page_keys, match_no.alias("match_no"), "film"
        ).filter("match_no - skip BETWEEN 1 AND take")
        return pages.join(page_matches, page_keys).select(
            "request_id", "match_no", "film.*"
        )

    def totals(self) -> DataFrame:
        """Return (request_id, total_matches) for requests with a match, pre-aggregating films by the filter columns."""
        film_groups = self._films.groupBy(*_FILTERED_COLUMNS).agg(
            F.count("*").alias("films"), F.min(self._order).alias(self._order)
        )
        matches = self._meet(film_groups, self._bins, self._demand).filter(
            _FILTER_PREDICATE
        )
        totals = matches.groupBy("search_id").agg(
            F.sum("film.films").alias("total_matches")
        )
        return lookup(self._with_search_ids(), totals, "search_id").select(
            "request_id", "total_matches"
        )

    def candidates(self) -> DataFrame:
        """Return all (search, ``film``) pairs from the binned join, before the exact filter is applied."""
        return self._meet(self._films, self._bins, self._demand)

    def _pages_of_few_films(self) -> DataFrame:
        """Rank each search's matches in one task, skipping the count pass. Used when all films fit the first stage."""
        match_no = (
            row_number()
            .over(Window.partitionBy("search_id").orderBy(f"film.{self._order}"))
            .cast("bigint")
        )
        ranked = (
            self.candidates()
            .filter(_FILTER_PREDICATE)
            .select(*_FILTER_PARAMS, "needed", "film", match_no.alias("match_no"))
        )
        request_matches = lookup(
            ranked.filter("match_no <= needed"), self._requests, _FILTER_PARAMS
        )
        return request_matches.filter("match_no - skip BETWEEN 1 AND take").select(
            "request_id", "match_no", "film.*"
        )

    def _first_stretch_bits(self) -> int:
        return int(
            np.clip(
                _FIRST_PAIRS_BITS - self._demand.searches.bit_length(),
                *_FIRST_STRETCH_BITS,
            )
        )

    def _with_search_ids(self) -> DataFrame:
        return lookup(
            self._requests,
            self._bins.filter("is_first_bin").select(*_FILTER_PARAMS, "search_id"),
            _FILTER_PARAMS,
        )

    def _tail(self, score_column: str) -> Column:
        return expr(
            " + ".join(
                [
                    "0",
                    *(
                        f"int(({score_column} > {bound!r}D) IS TRUE)"
                        for bound in self._tails
                    ),
                ]
            )
        )

    def _binned(self, searches: DataFrame) -> DataFrame:
        """Explode each search into one row per date bin, using the smallest width that needs at most `_MOST_BINS`."""
        start_day = _day_index_sql("start_date")
        end_day = (
            f"if(end_date IS NULL, {2**_DAY_BITS - 1}, {_day_index_sql('end_date')})"
        )
        when_clauses = (
            f"WHEN ({end_day} >> {bits}) - ({start_day} >> {bits}) < {_MOST_BINS} THEN {bits}"
            for bits in _BIN_BITS
        )
        width_sql = f"CASE WHEN coalesce(start_date, end_date) IS NULL THEN {_DAY_BITS} {' '.join(when_clauses)} END"
        with_width = searches.withColumn("bits", expr(width_sql))
        bins = with_width.selectExpr(
            "*",
            f"posexplode(sequence({start_day} >> bits, {end_day} >> bits)) AS (place, bin)",
        )
        is_first_bin = (col("place") == 0).alias("is_first_bin")
        return bins.select(
            *searches.columns,
            "bits",
            "bin",
            self._tail("min_score").alias("tail"),
            is_first_bin,
        )

    def _meet(
        self,
        films: DataFrame,
        bins: DataFrame,
        summary: _SearchSummary,
        *extra_keys: str,
    ) -> DataFrame:
        pattern_literals = ", ".join(
            f"({', '.join(map(str, pattern))})" for pattern in sorted(summary.patterns)
        )
        patterns_sql = (
            f"CAST(array({pattern_literals}) AS array<{_KEY_PATTERN_SCHEMA}>)"
        )
        film_struct = struct(
            *(name for name in films.columns if name not in extra_keys)
        ).alias("film")
        probe_rows = films.filter(summary.could_pass).select(
            film_struct, *extra_keys, self._order, self._tail("score").alias("own_tail")
        )
        probe_rows = probe_rows.selectExpr(
            "*",
            f"{_day_index_sql('film.release_date')} AS day",
            f"inline({patterns_sql})",
        ).filter(
            f"own_tail >= tail AND (bits = {_DAY_BITS} OR film.release_date IS NOT NULL)"
            " AND NOT (by_country AND film.country IS NULL) AND NOT (by_language AND film.language IS NULL)"
        )
        market_keys = (
            f"if(by_{column}, film.{column}, NULL) AS {column}"
            for column in _MARKET_COLUMNS
        )
        probe_rows = probe_rows.selectExpr(
            "film",
            *extra_keys,
            self._order,
            *market_keys,
            "bits",
            "day >> bits AS bin",
            "tail",
        )
        return salted_lookup(
            probe_rows,
            bins,
            [*_MARKET_COLUMNS, "bits", "bin", "tail", *extra_keys],
            self._order,
        )

    def _ranged(self, bounds: list[int], ranges: Sequence[int]) -> DataFrame:
        films = self._films.filter(covering_range_filter(self._order, bounds, ranges))
        return films.withColumn("range", range_of(col(self._order), bounds))

    def _count_matches(
        self, bounds: list[int], scan_stages: list[range]
    ) -> tuple[DataFrame, range]:
        """Count matches stage by stage, stopping each search once it has enough.

        Returns the (search_id, range, count) rows and the ranges that were scanned.
        """
        stage_counts = []
        pending_bins = self._bins
        summary = self._demand
        for ranges in scan_stages:
            matches = self._meet(
                self._ranged(bounds, ranges), pending_bins, summary
            ).filter(_FILTER_PREDICATE)
            counts = matches.groupBy("search_id", "film.range").count()
            stage_counts.append(
                counts if ranges == scan_stages[-1] else materialize(counts)
            )
            match_totals = (
                union_all(stage_counts)
                .groupBy("search_id")
                .agg(F.sum("count"))
                .toDF("done", "found")
            )
            pending_bins = self._bins.join(
                match_totals, expr("search_id = done AND found >= needed"), "left_anti"
            )
            if (
                ranges == scan_stages[-1]
                or not (summary := _summarize_searches(pending_bins)).searches
            ):
                break
        return union_all(stage_counts), range(ranges.stop)

    def _cut(self) -> tuple[list[int], list[range]]:
        """Return quantile bounds on the order column, refined near the start, and the ranges in each scan stage."""
        quantiles = quantile_bounds(self._films, self._order)
        quantile_points = [self._ends[0], *quantiles, self._ends[1]]
        size_bits = self._rows.bit_length()
        prefix_bounds = {
            bits: int(
                np.interp(
                    2**bits / self._rows,
                    np.linspace(0, 1, len(quantile_points)),
                    quantile_points,
                )
            )
            for bits in range(_FIRST_RANGE_BITS, size_bits)
        }
        bounds = sorted({*quantiles, *prefix_bounds.values()})
        stage_bits = range(self._first_stretch_bits(), size_bits, _GROWTH_BITS)
        stage_ends = {
            bisect_left(bounds, prefix_bounds[bits]) + 1 for bits in stage_bits
        }
        return bounds, [
            range(start, end)
            for start, end in pairwise([0, *sorted(stage_ends), len(bounds) + 1])
        ]


def _day_index_sql(date_column: str) -> str:
    """Build SQL for a date's offset from `_FIRST_DAY`, clamped to the binned range. Null maps to 0."""
    return (
        f"least(greatest(datediff({date_column}, {_FIRST_DAY}), 0), {2**_DAY_BITS - 1})"
    )


def _summarize_searches(bins: DataFrame) -> _SearchSummary:
    loosest_filters = {
        **{
            column: f"if(min({column}) = max({column}), min({column}), NULL)"
            for column in _MARKET_COLUMNS
        },
        "min_score": "min(min_score)",
        "start_date": "unix_date(min(start_date))",
        "end_date": "unix_date(max(end_date))",
    }
    common_filters = (
        f"if(count({column}) = count(*), {value}, NULL)"
        for column, value in loosest_filters.items()
    )
    patterns_sql = (
        "collect_set((country IS NOT NULL, language IS NOT NULL, bits, tail))"
    )
    count, patterns, *filter_values = (
        bins.filter("is_first_bin")
        .selectExpr("count(*)", patterns_sql, *common_filters)
        .first()
    )
    conditions = (
        lambda country: col("country") == country,
        lambda language: col("language") == language,
        lambda score: col("score") >= score,
        lambda day: col("release_date") >= date_from_unix_date(lit(day)),
        lambda day: col("release_date") <= date_from_unix_date(lit(day)),
    )
    scan_predicate = lit(True)
    for condition, value in zip(conditions, filter_values):
        scan_predicate = (
            scan_predicate if value is None else scan_predicate & condition(value)
        )
    return _SearchSummary(count, patterns, scan_predicate)
