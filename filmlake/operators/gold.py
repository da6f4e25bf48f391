"""The gold layer: total revenue per genre and average score per release year.

Both tables are views over one small *totals* table, which holds sums and counts for each genre and each year.
The sums are decimals, so addition and subtraction are exact. Inserts, updates and deletes can therefore be applied
incrementally, without reading other rows, and the result is identical to a full rebuild.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    isnotnull,
    lit,
    log10,
    try_divide,
)

from filmlake.functions.dates import release_year
from filmlake.functions.lists import split_genres
from filmlake.operators.keyed import lookup, union_all
from filmlake.schemas import EXACT_SUM_TYPE

# The grouping key and metric column of each gold table.
GOLD_TABLE_COLUMNS = {
    "revenue_by_genre": ("genre_name", "total_revenue"),
    "avg_score_by_year": ("year", "avg_score"),
}

# No decimal type covers the range of a double, so values are summed in magnitude buckets of _EXPONENT_STEP digits.
_EXPONENT_STEP, _LEAST_EXPONENT = 10, -300
_SUM_COLUMNS = ("total", "value_count", "row_count")


def _sum_by(df: DataFrame, key: str, value_column: str) -> DataFrame:
    """Aggregate by key and ``exponent``: the ``total`` in units of 10**exponent, the non-null count and row count."""
    exponent = (
        coalesce(floor(log10(F.abs(value_column)) / _EXPONENT_STEP), lit(0))
        * _EXPONENT_STEP
    )
    with_exponent = df.withColumn(
        "exponent", greatest(exponent, lit(_LEAST_EXPONENT)).cast("int")
    )
    return with_exponent.groupBy(key, "exponent").agg(
        coalesce(
            F.sum((col(value_column) / F.pow(10.0, "exponent")).cast(EXACT_SUM_TYPE)),
            lit(0),
        ).alias("total"),
        count(value_column).alias("value_count"),
        count("*").alias("row_count"),
    )


def _aggregate_totals(genre_rows: DataFrame, year_rows: DataFrame) -> DataFrame:
    rows_with_year = year_rows.filter(isnotnull("year"))
    return union_all(
        [
            _sum_by(genre_rows, "genre_name", "revenue"),
            _sum_by(rows_with_year, "year", "score"),
        ]
    )


def compute_bronze_totals(films: DataFrame) -> DataFrame:
    """Compute totals from bronze rows. A film's full revenue counts toward every genre token that it lists.

    Equivalent to `compute_star_totals` but needs no join: each task pre-aggregates its rows by genre and by year.
    """
    genre_rows = films.select(explode(split_genres()).alias("genre_name"), "revenue")
    return _aggregate_totals(
        genre_rows, films.select(release_year().alias("year"), "score")
    )


def compute_star_totals(star_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute totals from the star schema by joining the fact table to the genre and date dimensions."""
    facts = star_tables["fact_movie_performance"]
    genre_rows = lookup(
        facts.join(star_tables["bridge_movie_genre"], "movie_id"),
        star_tables["dim_genre"],
        "genre_id",
    )
    return _aggregate_totals(
        genre_rows, lookup(facts, star_tables["dim_date"], "date_id")
    )


def update_totals(
    totals: DataFrame, added: DataFrame, removed: DataFrame | None = None
) -> DataFrame:
    """Incrementally update ``totals`` with ``added`` and ``removed`` bronze rows, dropping groups that become empty."""
    partial_totals = [totals, compute_bronze_totals(added)]
    if removed is not None:
        partial_totals.append(
            compute_bronze_totals(removed).withColumns(
                {name: -col(name) for name in _SUM_COLUMNS}
            )
        )
    summed = (
        union_all(partial_totals)
        .groupBy("genre_name", "year", "exponent")
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
    )
    return summed.filter("row_count > 0")


def _metric_expr(table: str) -> Column:
    total = F.sum(col("total").cast("double") * F.pow(10.0, "exponent"))
    return (
        try_divide(total, F.sum("value_count"))
        if table == "avg_score_by_year"
        else total
    )


def gold_tables(totals: DataFrame) -> dict[str, DataFrame]:
    """Build both gold tables, keyed by name. ``value_count`` is the number of non-null values in each metric."""
    value_count = F.sum("value_count").alias("value_count")
    return {
        table: totals.filter(isnotnull(key))
        .groupBy(key)
        .agg(_metric_expr(table).alias(metric), value_count)
        for table, (key, metric) in GOLD_TABLE_COLUMNS.items()
    }


def sort_by_key(table: str, df: DataFrame) -> DataFrame:
    """Sort a gold table by its grouping key for serving."""
    return df.orderBy(GOLD_TABLE_COLUMNS[table][0])


def stack_tables(
    tables: Mapping[str, DataFrame], *extra_columns: str, amount: str = "amount"
) -> DataFrame:
    """Union both gold tables into one DataFrame of (gold_table, group_key, amount) and any ``extra_columns``."""
    return union_all(
        tables[table].select(
            lit(table).alias("gold_table"),
            col(key).cast("string").alias("group_key"),
            col(metric).alias(amount),
            *extra_columns,
        )
        for table, (key, metric) in GOLD_TABLE_COLUMNS.items()
    )


def compare_versions(**versions: Mapping[str, DataFrame]) -> DataFrame:
    """Full outer join versions of the gold tables, with one amount column each, null where a version lacks a group."""
    joined, *others = (
        stack_tables(tables, amount=name) for name, tables in versions.items()
    )
    for other in others:
        joined = joined.join(other, ["gold_table", "group_key"], "full")
    return joined
