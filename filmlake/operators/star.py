"""The silver layer: a star schema of seven dimensions, two bridge tables and one fact table, built from bronze.

All surrogate keys are dense and follow arrival order: a film's key is its rank by ``seq``, and a dimension member is
numbered by its first occurrence. Keys are therefore stable under appends but not under deletes;
the stable identifier of a film is its ``uuid`` in bronze.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_repeat,
    ceil,
    coalesce,
    collect_list,
    count,
    get,
    inline,
    lit,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
)

from filmlake.functions.dates import date_parts, release_date
from filmlake.functions.lists import (
    credit_at,
    credit_count,
    credited_names,
    crew_credits,
    split_genres,
    genre_tokens,
    plain_tokens,
)
from filmlake.functions.numbers import profit
from filmlake.operators.keyed import lookup, union_all
from filmlake.operators.ordering import ArrivalOrder, Ordering, bitmap_rank
from filmlake.operators.sieve import should_use_bloom_filter
from filmlake.runtime import COMPRESSION, materialize
from filmlake.schemas import FILM_FIELDS, SILVER_KEYS

Tables = Mapping[str, DataFrame]

ACTOR_ROLE_ID, ACTOR_ROLE = 1, "Actor"


@dataclass(frozen=True)
class Dimension:
    """A dimension whose ``member`` column holds the distinct ``values`` (an array) of the bronze rows."""

    member: str
    values: Callable[[], Column]


DIMENSIONS = {
    "dim_date": Dimension("date_x", lambda: array(release_date())),
    "dim_genre": Dimension("genre_name", genre_tokens),
    "dim_language": Dimension("language_name", lambda: array("orig_lang")),
    "dim_country": Dimension("country_name", lambda: array("country")),
    "dim_crew": Dimension("crew_name", credited_names),
}
FILM_DIMENSIONS = ("dim_date", "dim_language", "dim_country")

_MEMBER_ORDER = Ordering(
    group=("dimension",), ranges=("range",), by=("seq", "position")
)


class StarBuilder:
    """Builds the silver tables from the bronze rows in ``films``.

    For an incremental load, pass only the new films, and pass the existing tables as ``extending``.
    The film-level methods take the dimensions used for key lookups as an argument, so stored ones can be reused.
    """

    def __init__(self, films: DataFrame, extending: Tables | None = None):
        self._films = films
        self._stored = extending
        self._last_keys = dict.fromkeys(SILVER_KEYS, 0) | (
            _last_keys(extending) if extending else {}
        )
        self._order = ArrivalOrder(
            films, genre=size(split_genres()), crew=credit_count()
        )
        self._base: DataFrame | None = None
        self._position: Column | None = None

    def store_base(self) -> None:
        """Precompute the row numbering shared by all film-level tables.

        A large table is numbered with `bitmap_rank`, so only the list columns are sorted, each for its own bridge.
        Otherwise film keys and bridge offsets are computed in a single sort and materialized with the films.
        """
        self._order.measure("genre", "crew")
        if should_use_bloom_filter(self._films):
            self._position = bitmap_rank(self._films, "seq")
        if self._position is None:
            self._base = materialize(
                self._numbered("genre", "crew"), compression=COMPRESSION
            )

    def dimension(self, table: str) -> DataFrame:
        """Build one of the `DIMENSIONS`. Null is treated as a regular member."""
        return self._as_dimension(self._members([table]), table)

    def dimensions(self, *tables: str) -> dict[str, DataFrame]:
        """Build several dimensions in a single pass over the films."""
        numbered = self._members(tables).select("dimension", "member", "number")
        members = materialize(numbered.sortWithinPartitions("dimension"))
        return {table: self._as_dimension(members, table) for table in tables}

    def dim_movie(self, dimensions: Tables) -> DataFrame:
        films = self._keyed_films(
            dimensions, "name", "orig_title", "overview", "status", "crew", "genre"
        )
        return films.select(
            "movie_id",
            "name",
            "orig_title",
            "overview",
            "status",
            crew_credits().alias("crew_pairs"),
            "date_x",
            "date_id",
            "language_id",
            "country_id",
            genre_tokens().alias("genre_list"),
        )

    def fact_movie_performance(self, dimensions: Tables) -> DataFrame:
        """Build exactly one fact row per bronze row, even when rows share an id or titles."""
        return self._keyed_films(dimensions, "score", "budget_x", "revenue").select(
            F.col("movie_id").alias("financial_id"),
            "movie_id",
            "date_id",
            "language_id",
            "country_id",
            "score",
            F.col("budget_x").alias("budget"),
            "revenue",
            profit().alias("profit"),
        )

    def bridge_movie_genre(self, dimensions: Tables) -> DataFrame:
        links = self._links(
            "bridge_movie_genre", "genre", split_genres(), tokens_each=1
        )
        joined = lookup(
            links.withColumn("genre_name", get("tokens", "position")),
            dimensions["dim_genre"],
            "genre_name",
        )
        return joined.select("movie_genre_id", "movie_id", "genre_id")

    def bridge_movie_crew(self, dimensions: Tables) -> DataFrame:
        links = self._links(
            "bridge_movie_crew", "crew", plain_tokens("crew"), tokens_each=2
        )
        actor, character = credit_at(F.col("tokens"), F.col("position"))
        credit_rows = links.withColumns(
            {"crew_name": actor, "character_name": character}
        )
        role_id = lit(ACTOR_ROLE_ID).cast("bigint").alias("role_id")
        joined = lookup(credit_rows, dimensions["dim_crew"], "crew_name")
        return joined.select(
            "movie_crew_id", "movie_id", "crew_id", role_id, "character_name"
        )

    def _members(self, tables: Sequence[str]) -> DataFrame:
        """Return (dimension, member as string, number) for new members, numbered by first occurrence."""
        member_structs = (
            struct(lit(table), array_distinct(DIMENSIONS[table].values()))
            for table in tables
        )
        members_by_dimension = array(
            *(
                col.cast("struct<dimension: string, members: array<string>>")
                for col in member_structs
            )
        )
        exploded = self._films.select("seq", inline(members_by_dimension))
        exploded = exploded.select(
            "seq", "dimension", posexplode("members").alias("position", "member")
        )
        first_seen_aggs = F.min("seq").alias("seq"), min_by("position", "seq").alias(
            "position"
        )
        members = exploded.groupBy("dimension", "member").agg(*first_seen_aggs)
        if self._stored:
            members = lookup(
                members,
                list_members(self._stored, tables),
                ["dimension", "member"],
                "left_anti",
            )
        return _MEMBER_ORDER.rank(
            materialize(members.select("*", self._order.range)), "number"
        )

    def _as_dimension(self, members: DataFrame, table: str) -> DataFrame:
        key = (F.col("number") + self._last_keys[table]).alias(SILVER_KEYS[table])
        member = F.col("member").cast("date" if table == "dim_date" else "string")
        df = members.filter(F.col("dimension") == table).select(
            key, member.alias(DIMENSIONS[table].member)
        )
        return df.withColumns(date_parts("date_x")) if table == "dim_date" else df

    def _keyed_films(self, dimensions: Tables, *columns: str) -> DataFrame:
        films = self._numbered().select(
            "movie_id",
            release_date().alias("date_x"),
            F.col("orig_lang").alias("language_name"),
            F.col("country").alias("country_name"),
            *columns,
        )
        for table in FILM_DIMENSIONS:
            member = DIMENSIONS[table].member
            films = lookup(
                films, dimensions[table].select(member, SILVER_KEYS[table]), member
            )
        return films

    def _links(
        self, table: str, list_column: str, tokens: Column, tokens_each: int
    ) -> DataFrame:
        """Return one row per link, with its surrogate key, ``position`` in the film and the film's ``tokens``.

        Keys come from per-film offsets, so links are never sorted. Avoids lambdas, which Spark runs without codegen.
        """
        offset_column = f"{list_column}_links_before"
        films = self._numbered(list_column).select(
            "movie_id", offset_column, tokens.alias("tokens")
        )
        placeholders = array_repeat(
            lit(True), ceil(size("tokens") / tokens_each).cast("int")
        )
        links = films.select("*", posexplode(placeholders).alias("position", "slot"))
        link_id = (
            F.col(offset_column) + F.col("position") + (self._last_keys[table] + 1)
        )
        return links.select(
            link_id.alias(SILVER_KEYS[table]), "movie_id", "position", "tokens"
        )

    def _numbered(self, *list_columns: str) -> DataFrame:
        """Return the films with ``movie_id`` and an offset (count of preceding links) for each list column."""
        if self._base is not None:
            return self._base
        self._order.measure(*list_columns)
        position = (
            self._order.position()
            if list_columns or self._position is None
            else self._position
        )
        movie_id = (position + self._last_keys["dim_movie"]).alias("movie_id")
        offsets = (
            self._order.sum_before(column).alias(f"{column}_links_before")
            for column in list_columns
        )
        return self._films.select("seq", self._order.range, *FILM_FIELDS).select(
            movie_id, *offsets, *FILM_FIELDS
        )


FILM_TABLES = {
    "dim_movie": StarBuilder.dim_movie,
    "bridge_movie_genre": StarBuilder.bridge_movie_genre,
    "bridge_movie_crew": StarBuilder.bridge_movie_crew,
    "fact_movie_performance": StarBuilder.fact_movie_performance,
}


def dim_role(spark: SparkSession) -> DataFrame:
    """Build the role dimension. It has a single row because the crew column lists only actors."""
    return spark.range(1, numPartitions=1).select(
        lit(ACTOR_ROLE_ID).cast("bigint").alias("role_id"),
        lit(ACTOR_ROLE).alias("role"),
    )


def _last_keys(star: Tables) -> dict[str, int]:
    """Return the maximum surrogate key of each non-empty silver table."""
    keys = union_all(
        df.select(lit(table).alias("table"), F.col(SILVER_KEYS[table]).alias("key"))
        for table, df in star.items()
    )
    return dict(keys.groupBy("table").max("key").collect())


def list_members(
    star: Tables, tables: Sequence[str] = (*DIMENSIONS, "dim_movie")
) -> DataFrame:
    """Return dimension members as (dimension, member_id, member as string). Films use their name as the member."""
    return union_all(
        star[table].select(
            lit(table).alias("dimension"),
            F.col(SILVER_KEYS[table]).alias("member_id"),
            F.col(DIMENSIONS[table].member if table in DIMENSIONS else "name")
            .cast("string")
            .alias("member"),
        )
        for table in tables
    )


def resolve_films(star: Tables) -> DataFrame:
    """Denormalize the star schema to one row per fact by joining the dimensions and bridge tables."""
    sorted_genres = sort_array(collect_list(struct("movie_genre_id", "genre_name")))[
        "genre_name"
    ]
    genre_rows = lookup(star["bridge_movie_genre"], star["dim_genre"], "genre_id")
    genre_lists = genre_rows.groupBy("movie_id").agg(
        array_join(sorted_genres, "|").alias("genre_names")
    )
    casts = (
        star["bridge_movie_crew"]
        .groupBy("movie_id")
        .agg(
            count("*").cast("int").alias("credit_count"),
            min_by("crew_id", "movie_crew_id").alias("crew_id"),
            min_by("role_id", "movie_crew_id").alias("role_id"),
        )
    )
    films = (
        star["fact_movie_performance"]
        .join(star["dim_movie"].select("movie_id", "name"), "movie_id")
        .join(genre_lists, "movie_id", "left")
        .join(casts, "movie_id", "left")
    )
    for table in (*FILM_DIMENSIONS, "dim_crew", "dim_role"):
        films = lookup(
            films,
            star[table],
            SILVER_KEYS[table],
            "inner" if table in FILM_DIMENSIONS else "left",
        )
    return films.select(
        "movie_id",
        "name",
        F.col("date_x").alias("release_date"),
        "year",
        "quarter",
        "language_name",
        "country_name",
        coalesce("genre_names", lit("")).alias("genre_names"),
        coalesce("credit_count", lit(0)).alias("credit_count"),
        F.col("crew_name").alias("lead_actor"),
        F.col("role").alias("lead_role"),
        "score",
        "profit",
    )
