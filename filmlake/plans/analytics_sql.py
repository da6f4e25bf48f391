"""DuckDB reference SQL for the queries in `filmlake.plans.analytics` that have an exact expected result."""

from __future__ import annotations

from filmlake.plans import common_sql as sql
from filmlake.plans.common_sql import FIELDS, FILMS, build_query
from filmlake.schemas import FILM_FIELDS, NUMBER_FIELDS


def _profile_field_sql(field: str) -> str:
    trimmed = sql.strip_whitespace(field)
    parsed = (
        sql.number(field)
        if field in NUMBER_FIELDS
        else sql.parse_release_date(field) if field == "date_x" else trimmed
    )
    return f"""SELECT '{field}' AS field, count(*) AS row_count, count(*) - count({field}) AS null_cells,
        count(*) FILTER ({trimmed} = '') AS blank_cells,
        count(*) FILTER ({trimmed} NOT IN ('', {field})) AS padded_cells,
        count(*) FILTER ({trimmed} <> '' AND {parsed} IS NULL) AS invalid_cells,
        count(DISTINCT nullif({trimmed}, '')) AS distinct_values
    FROM (SELECT DISTINCT * FROM raw_movies)"""


RAW_QUALITY_PROFILE = " UNION ALL ".join(
    map(_profile_field_sql, ("names", *FILM_FIELDS[1:]))
)

IDENTITY_COLLISIONS = build_query(
    f"""SELECT uuid, count(*) AS row_count, min(seq) AS first_seq, max(seq) AS last_seq,
        count(DISTINCT ({FIELDS})) AS versions, count(DISTINCT released) AS release_dates,
        CASE WHEN versions = 1 THEN 'copies' WHEN release_dates > 1 THEN 'different_films'
            ELSE 'conflict' END AS kind,
        coalesce(fsum(revenue) FILTER (NOT shown), 0) AS hidden_revenue
    FROM (SELECT *, seq = max(seq) OVER (PARTITION BY uuid) AS shown FROM films)
    GROUP BY uuid HAVING row_count > 1""",
    FILMS,
)

TITLE_VARIANT_GROUPS = build_query(
    f"""SELECT seq, uuid, name, title_key, released AS release_date,
        count(DISTINCT uuid) OVER variants AS id_count, arg_min(uuid, seq) OVER variants AS kept_uuid
    FROM (SELECT *, array_to_string({sql.terms("name")}, ' ') AS title_key FROM films)
    WHERE title_key <> '' AND released IS NOT NULL
    WINDOW variants AS (PARTITION BY title_key, released) QUALIFY id_count > 1""",
    FILMS,
)

_NATURAL_FACTS = FILMS + (
    """facts AS (
        SELECT a.revenue, a.score, b.year, b.genre_links, a.seq = b.seq AS itself
        FROM films a JOIN films b ON a.name IS NOT DISTINCT FROM b.name
            AND a.orig_title IS NOT DISTINCT FROM b.orig_title AND a.released IS NOT DISTINCT FROM b.released)""",
)

NATURAL_KEY_REVENUE = build_query(
    """SELECT genre_name, count(*) AS fact_links, coalesce(fsum(revenue), 0) AS total_revenue,
        coalesce(fsum(revenue) FILTER (itself), 0) AS plain_revenue
    FROM (SELECT *, unnest(genre_links) AS genre_name FROM facts) GROUP BY genre_name""",
    _NATURAL_FACTS,
)

NATURAL_KEY_SCORES = build_query(
    """SELECT year, count(*) AS facts, avg(score) AS avg_score, avg(score) FILTER (itself) AS plain_score
    FROM facts WHERE year IS NOT NULL GROUP BY year""",
    _NATURAL_FACTS,
)

_PRICED = FILMS + (
    "priced AS (SELECT *, revenue - budget_x AS profit FROM films WHERE profit IS NOT NULL)",
    "priced_genres AS (SELECT *, unnest(genres) AS genre_name FROM priced)",
)

PROFIT_BY_GENRE_AND_YEAR = build_query(
    """SELECT level, genre_name, year, count(*) AS movie_count,
        count(*) FILTER (revenue > budget_x) AS profitable_count, fsum(budget_x) AS total_budget,
        fsum(revenue) AS total_revenue, fsum(revenue - budget_x) AS total_profit
    FROM (SELECT 'genre_year' AS level, genre_name, year, budget_x, revenue FROM priced_genres WHERE year > 0
          UNION ALL SELECT 'genre', genre_name, NULL, budget_x, revenue FROM priced_genres
          UNION ALL SELECT 'year', NULL, year, budget_x, revenue FROM priced WHERE year > 0
          UNION ALL SELECT 'all', NULL, NULL, budget_x, revenue FROM priced)
    GROUP BY level, genre_name, year""",
    _PRICED,
)

MARKET_PERFORMANCE = build_query(
    """SELECT *, if(sum(total_revenue) OVER whole > 0, total_revenue / sum(total_revenue) OVER whole, NULL)
        AS country_share
    FROM (SELECT country AS country_name, orig_lang AS language_name, count(*) AS movie_count,
              avg(score) AS avg_score, median(revenue) AS median_revenue, coalesce(fsum(revenue), 0) AS total_revenue
          FROM films GROUP BY country, orig_lang)
    WINDOW whole AS (PARTITION BY country_name)""",
    FILMS,
)

TOP_MOVIES_BY_GENRE_YEAR = build_query(
    """SELECT genre_name, year,
        (row_number() OVER (PARTITION BY genre_name, year ORDER BY profit DESC, seq))::INT AS place,
        seq, uuid, name, profit
    FROM priced_genres WHERE year IS NOT NULL QUALIFY place <= 10""",
    _PRICED,
)

GENRE_REVENUE_TREND = build_query(
    """SELECT *, if(lag(year) OVER years = year - 1, lag(total_revenue) OVER years, NULL) AS previous_revenue,
        sum(total_revenue) OVER years AS running_revenue,
        if(sum(total_revenue) OVER whole > 0, total_revenue / sum(total_revenue) OVER whole, NULL) AS year_share
    FROM (SELECT genre_name, year, coalesce(fsum(revenue), 0) AS total_revenue
          FROM (SELECT unnest(genre_links) AS genre_name, year, revenue FROM films WHERE year IS NOT NULL)
          GROUP BY genre_name, year)
    WINDOW years AS (PARTITION BY genre_name ORDER BY year), whole AS (PARTITION BY year)""",
    FILMS,
)

GENRE_PAIR_PERFORMANCE = build_query(
    """SELECT a.genre_name AS genre_a, b.genre_name AS genre_b, count(*) AS movie_count, avg(a.score) AS avg_score,
        favg(a.revenue) AS avg_revenue,
        count(*) * (SELECT count(DISTINCT seq) FROM tagged) / (a.films * b.films) AS lift
    FROM tagged a JOIN tagged b ON a.seq = b.seq AND a.genre_name < b.genre_name
    GROUP BY genre_a, genre_b, a.films, b.films""",
    FILMS,
    (
        """tagged AS (
            SELECT *, count(*) OVER (PARTITION BY genre_name) AS films
            FROM (SELECT seq, score, revenue, unnest(genres) AS genre_name FROM films))""",
    ),
)

_PARTS = FILMS + (
    """parts AS (
        SELECT seq, uuid, year, score, revenue, genres, credits[1].actor_name AS lead_actor,
            len(actors) AS cast_size, unnest(actors) AS actor
        FROM films)""",
)

ACTOR_PERFORMANCE = build_query(
    """SELECT actor AS actor_name, count(*) AS movie_count, count(*) FILTER (actor = lead_actor) AS lead_count,
        min(year) AS first_year, max(year) AS last_year, coalesce(fsum(revenue), 0) AS total_revenue,
        avg(score) AS avg_score, any_value(genre) AS main_genre
    FROM parts LEFT JOIN (
        SELECT actor, genre FROM (SELECT actor, unnest(genres) AS genre FROM parts) GROUP BY actor, genre
        QUALIFY row_number() OVER (PARTITION BY actor ORDER BY count(*) DESC, genre) = 1) USING (actor)
    GROUP BY actor""",
    _PARTS,
)

COSTAR_PAIRS = build_query(
    """SELECT a.actor AS actor_a, b.actor AS actor_b, count(DISTINCT a.uuid) AS shared_ids, count(*) AS shared_rows,
        coalesce(fsum(a.revenue), 0) AS total_revenue
    FROM parts a JOIN parts b ON a.seq = b.seq AND a.actor < b.actor
    GROUP BY actor_a, actor_b HAVING shared_ids >= 2""",
    _PARTS,
)

SIMILAR_CASTS = build_query(
    """SELECT a.seq AS seq_a, b.seq AS seq_b, count(*)::INT AS shared_actors,
        count(*) / (a.cast_size + b.cast_size - count(*)) AS similarity
    FROM parts a JOIN parts b ON a.actor = b.actor AND a.seq < b.seq AND a.uuid <> b.uuid
    WHERE a.cast_size >= 4 AND b.cast_size >= 4
    GROUP BY a.seq, b.seq, a.cast_size, b.cast_size HAVING similarity >= 0.6""",
    _PARTS,
)

APPROX_FREQUENT_TERMS = f"""
    SELECT term, count(*) AS occurrence_estimate, (sum(count(*)) OVER ())::BIGINT AS total_terms
    FROM (SELECT unnest({sql.terms("overview")}) AS term FROM bronze_movies)
    GROUP BY term QUALIFY 1000 * occurrence_estimate >= total_terms
"""
