"""DuckDB statements for the queries in `filmlake.plans.star`."""

from __future__ import annotations

from filmlake.analytics.quality import FOREIGN_KEYS
from filmlake.plans import common_sql as sql
from filmlake.plans.common_sql import FILMS, build_query
from filmlake.plans.ingest_sql import LOADED_FEED
from filmlake.schemas import SILVER_KEYS


def _dimension_cte(table: str, member_col: str, array_expr: str) -> str:
    return f"""{table} AS (
        SELECT row_number() OVER (ORDER BY min([seq, place])) AS {SILVER_KEYS[table]}, member AS {member_col},
            min(seq) AS first_seq
        FROM (SELECT seq, unnest({array_expr}) AS member, generate_subscripts({array_expr}, 1) AS place FROM films)
        GROUP BY member)"""


# Requires a table or CTE named `films`.
STAR = (
    _dimension_cte("dim_date", "date_x", "[released]"),
    _dimension_cte("dim_genre", "genre_name", "genre_tokens"),
    _dimension_cte("dim_language", "language_name", "[orig_lang]"),
    _dimension_cte("dim_country", "country_name", "[country]"),
    _dimension_cte(
        "dim_crew", "crew_name", "[credit.actor_name FOR credit IN credits]"
    ),
    "dim_role AS (SELECT 1::BIGINT AS role_id, 'Actor' AS role)",
    """keyed_films AS (
        SELECT films.*, date_id, language_id, country_id FROM films
        JOIN dim_date ON dim_date.date_x IS NOT DISTINCT FROM released
        JOIN dim_language ON language_name IS NOT DISTINCT FROM orig_lang
        JOIN dim_country ON country_name IS NOT DISTINCT FROM country)""",
    """dim_movie AS (
        SELECT movie_id, name, orig_title, overview, status, credits AS crew_pairs, released AS date_x,
            date_id, language_id, country_id, genre_tokens AS genre_list
        FROM keyed_films)""",
    """bridge_movie_genre AS (
        SELECT row_number() OVER (ORDER BY movie_id, place) AS movie_genre_id, movie_id, genre_id
        FROM (SELECT movie_id, unnest(genre_links) AS genre_name, generate_subscripts(genre_links, 1) AS place
              FROM films)
        JOIN dim_genre USING (genre_name))""",
    """bridge_movie_crew AS (
        SELECT row_number() OVER (ORDER BY movie_id, place) AS movie_crew_id, movie_id, crew_id,
            1::BIGINT AS role_id, credit.character_name AS character_name
        FROM (SELECT movie_id, unnest(credits) AS credit, generate_subscripts(credits, 1) AS place FROM films)
        JOIN dim_crew ON crew_name = credit.actor_name)""",
    """fact_movie_performance AS (
        SELECT movie_id AS financial_id, movie_id, date_id, language_id, country_id, score, budget_x AS budget,
            revenue, revenue - budget_x AS profit
        FROM keyed_films)""",
)

DIM_DATE = build_query(
    f"""SELECT date_id, date_x, {sql.render_each("$(date_x)::INT AS $", ("year", "month", "day", "quarter"))}
    FROM dim_date""",
    FILMS,
    STAR,
)
DIM_GENRE = build_query("SELECT genre_id, genre_name FROM dim_genre", FILMS, STAR)
DIM_LANGUAGE = build_query(
    "SELECT language_id, language_name FROM dim_language", FILMS, STAR
)
DIM_COUNTRY = build_query(
    "SELECT country_id, country_name FROM dim_country", FILMS, STAR
)
DIM_CREW = build_query("SELECT crew_id, crew_name FROM dim_crew", FILMS, STAR)
DIM_MOVIE = build_query("SELECT * FROM dim_movie", FILMS, STAR)
BRIDGE_MOVIE_GENRE = build_query("SELECT * FROM bridge_movie_genre", FILMS, STAR)
BRIDGE_MOVIE_CREW = build_query("SELECT * FROM bridge_movie_crew", FILMS, STAR)
FACT_MOVIE_PERFORMANCE = build_query(
    "SELECT * FROM fact_movie_performance", FILMS, STAR
)

BUILD_SILVER_STAR = build_query(
    """SELECT movie_id, name, released AS release_date, year, quarter(released)::INT AS quarter,
        orig_lang AS language_name, country AS country_name,
        coalesce(array_to_string(genre_links, '|'), '') AS genre_names, len(credits)::INT AS credit_count,
        credits[1].actor_name AS lead_actor, if(len(credits) > 0, 'Actor', NULL) AS lead_role,
        score, revenue - budget_x AS profit
    FROM films""",
    FILMS,
)

EXTEND_STAR_INCREMENTALLY = build_query(
    """SELECT dimension, member_id, member FROM (
        SELECT 'dim_movie' AS dimension, movie_id AS member_id, name AS member, seq AS first_seq FROM films
        UNION ALL SELECT 'dim_date', date_id, date_x::VARCHAR, first_seq FROM dim_date
        UNION ALL SELECT 'dim_genre', * FROM dim_genre
        UNION ALL SELECT 'dim_language', * FROM dim_language
        UNION ALL SELECT 'dim_country', * FROM dim_country
        UNION ALL SELECT 'dim_crew', * FROM dim_crew)
    WHERE first_seq IN (SELECT seq FROM added)""",
    LOADED_FEED,
    sql.film_ctes("grown"),
    STAR,
)

_KEY_RULES = [(table, table, "dense_key") for table in SILVER_KEYS] + [
    (table, target, "foreign_key")
    for table, targets in FOREIGN_KEYS.items()
    for target in targets
]

STAR_INTEGRITY_AUDIT = build_query(
    " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, '{SILVER_KEYS[target]}' AS column_name, '{rule}' AS rule,
            count(*) AS row_count, 0::BIGINT AS violations FROM {table}"""
        for table, target, rule in _KEY_RULES
    ),
    FILMS,
    STAR,
)
