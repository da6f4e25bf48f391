"""Commercial reports over the bronze layer. Rows that share an id are not deduplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    grouping,
    isnotnull,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    try_divide,
    when,
)

from filmlake.functions.dates import release_year
from filmlake.functions.lists import actors, credited_names, split_genres, genres
from filmlake.functions.numbers import is_profitable, profit, total
from filmlake.operators.keyed import lookup
from filmlake.operators.ordering import Ordering, balanced_ranges
from filmlake.runtime import materialize


def explode_genres_with_total(genre_list: Column) -> Column:
    """Explode to one row per genre, plus a row with a null ``genre_name`` for counting the film once in totals."""
    return explode(array_append(genre_list, lit(None).cast("string"))).alias(
        "genre_name"
    )


def _share(value_col: str, group_col: str) -> Column:
    group_total = F.sum(value_col).over(Window.partitionBy(group_col))
    return when(group_total > 0, col(value_col) / group_total)


def profit_by_genre_and_year(bronze: DataFrame) -> DataFrame:
    """Aggregate financials of films with both budget and revenue at the genre_year, genre, year and all levels.

    Each film counts once in the subtotals, whereas a plain rollup would count it once per genre.
    """
    films = bronze.dropna(subset=["budget_x", "revenue"]).withColumn(
        "year", release_year()
    )
    film_genres = films.select(
        "year", "budget_x", "revenue", explode_genres_with_total(genres())
    )
    rollup = film_genres.groupingSets(
        [["genre_name", "year"], ["genre_name"]], "genre_name", "year"
    ).agg(
        (grouping("year") == 0).alias("by_year"),
        count("*").alias("movie_count"),
        count_if(is_profitable()).alias("profitable_count"),
        total("budget_x").alias("total_budget"),
        total("revenue").alias("total_revenue"),
        total(profit()).alias("total_profit"),
    )
    by_genre = isnotnull("genre_name")
    by_year = col("by_year")
    level = (
        when(by_genre & by_year, "genre_year")
        .when(by_genre, "genre")
        .when(by_year, "year")
    )
    valid_groups = rollup.filter(~by_year | isnotnull("year"))
    return valid_groups.select(level.otherwise("all").alias("level"), "*").drop(
        "by_year"
    )


def compute_exact_medians(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Compute the exact ``median`` of each group's non-null values. Group keys must not be null.

    Spark's built-in median collects a whole group in one task. This instead counts values per range and sorts only
    the distinct values of the range that contains the median.
    """
    values = df.select(group_col, value_col).dropna()
    values = values.withColumn("range", balanced_ranges(values, value_col))
    lower_rank = F.expr("(group_rows + 1) div 2")
    upper_rank = F.expr("group_rows div 2 + 1")

    def contains_median(offset: Column, size: Column) -> Column:
        return (offset < upper_rank) & (offset + size >= lower_rank)

    spans = Ordering(group=(group_col,), ranges=("range",), by=(value_col,)).spans(
        values
    )
    median_spans = materialize(
        spans.filter(contains_median(col("rows_before"), col("span_rows")))
    )
    value_counts = (
        lookup(values, median_spans, [group_col, "range"])
        .groupBy(*median_spans.columns, value_col)
        .count()
    )
    running_count = col("rows_before") + F.sum("count").over(
        Window.partitionBy(group_col, "range").orderBy(value_col)
    )
    value_offsets = value_counts.withColumn("before", running_count - col("count"))
    middle_values = value_offsets.filter(contains_median(col("before"), col("count")))
    return middle_values.groupBy(group_col).agg(avg(value_col).alias("median"))


def market_performance(bronze: DataFrame) -> DataFrame:
    """Aggregate film count, score and revenue per country and language, with each market's share of country revenue."""
    market = struct(
        col("country").alias("country_name"), col("orig_lang").alias("language_name")
    )
    films = bronze.select(market.alias("market"), "score", "revenue")
    markets = films.groupBy("market").agg(
        count("*").alias("movie_count"),
        avg("score").alias("avg_score"),
        total("revenue").alias("revenue"),
    )
    return markets.join(
        compute_exact_medians(films, "market", "revenue"), "market", "left"
    ).select(
        "market.*",
        "movie_count",
        "avg_score",
        col("median").alias("median_revenue"),
        col("revenue").alias("total_revenue"),
        _share("revenue", "market.country_name").alias("country_share"),
    )


def most_profitable(bronze: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` most profitable films per genre and year. Spark applies the limit before the shuffle."""
    films = bronze.select(
        "seq",
        "uuid",
        "name",
        "genre",
        release_year().alias("year"),
        profit().alias("profit"),
    )
    film_genres = films.dropna(subset=["year", "profit"]).withColumn(
        "genre_name", explode(genres())
    )
    rank = row_number().over(
        Window.partitionBy("genre_name", "year").orderBy(desc("profit"), "seq")
    )
    ranked = film_genres.select(
        "genre_name", "year", rank.alias("place"), "seq", "uuid", "name", "profit"
    )
    return ranked.filter(col("place") <= top_n)


def genre_revenue_trend(bronze: DataFrame) -> DataFrame:
    """Return revenue per genre and year, with prior-year revenue, running total and share of the year's total."""
    films = bronze.select("genre", "revenue", release_year().alias("year")).dropna(
        subset="year"
    )
    film_genres = films.withColumn("genre_name", explode(split_genres()))
    yearly = film_genres.groupBy("genre_name", "year").agg(
        total("revenue").alias("total_revenue")
    )
    genre_window = Window.partitionBy("genre_name").orderBy("year")
    return yearly.withColumns(
        {
            "previous_revenue": F.sum("total_revenue").over(
                genre_window.rangeBetween(-1, -1)
            ),
            "running_revenue": F.sum("total_revenue").over(genre_window),
            "year_share": _share("total_revenue", "year"),
        }
    )


def genre_pairs(bronze: DataFrame) -> DataFrame:
    """Return film count, average score and revenue, and co-occurrence ``lift`` for each genre pair.

    Films are pre-aggregated to one row per genre combination before being exploded into pairs.
    """
    aggregations = {
        "films": count("*"),
        "scored": count("score"),
        "score": total("score"),
        "earning": count("revenue"),
        "revenue": total("revenue"),
    }
    combinations = bronze.groupBy(sort_array(genres()).alias("genres"))
    combinations = materialize(
        combinations.agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )
    num_films_with_genre = (
        combinations.filter(F.size("genres") > 0).agg(F.sum("films")).scalar()
    )
    genre_counts = (
        combinations.select(explode("genres").alias("genre"), "films")
        .groupBy("genre")
        .sum("films")
    )

    exploded = combinations.select("*", posexplode("genres").alias("place", "genre_a"))
    second_genre = explode(F.slice("genres", col("place") + 2, F.size("genres")))
    pairs = exploded.withColumn("genre_b", second_genre).groupBy("genre_a", "genre_b")
    pairs = pairs.agg(*(F.sum(name).alias(name) for name in aggregations))
    for side in "ab":
        pairs = lookup(
            pairs, genre_counts.toDF(f"genre_{side}", f"films_{side}"), f"genre_{side}"
        )
    expected = col("films_a").cast("double") * col("films_b") / num_films_with_genre
    return pairs.select(
        "genre_a",
        "genre_b",
        col("films").alias("movie_count"),
        try_divide("score", "scored").alias("avg_score"),
        try_divide("revenue", "earning").alias("avg_revenue"),
        (col("films") / expected).alias("lift"),
    )


def actor_careers(bronze: DataFrame) -> DataFrame:
    """Return each actor's film and lead role counts, active years, revenue, average score and most frequent genre."""
    films = bronze.select(
        get(credited_names(), 0).alias("lead"),
        release_year().alias("year"),
        "crew",
        "score",
        "revenue",
    )
    careers = (
        films.withColumn("actor_name", explode(actors()))
        .groupBy("actor_name")
        .agg(
            count("*").alias("movie_count"),
            count_if(col("lead") == col("actor_name")).alias("lead_count"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            total("revenue").alias("total_revenue"),
            avg("score").alias("avg_score"),
        )
    )
    film_actors = bronze.select(genres().alias("genres"), "crew").withColumn(
        "actor_name", explode(actors())
    )
    by_genre = film_actors.select(
        "actor_name", explode("genres").alias("genre")
    ).groupBy("actor_name", "genre")
    main_genre = F.min(struct(-col("count"), "genre"))["genre"].alias("main_genre")
    return careers.join(
        by_genre.count().groupBy("actor_name").agg(main_genre), "actor_name", "left"
    )
