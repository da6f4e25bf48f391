"""DuckDB reference queries for `filmlake.plans.lake`."""

from __future__ import annotations

from filmlake.plans import common_sql as sql
from filmlake.plans.changes_sql import DELETES, UPDATES, update_ctes
from filmlake.plans.common_sql import FILMS, build_query
from filmlake.plans.ingest_sql import LOADED_FEED, LOADED_FILES
from filmlake.plans.search_sql import UPSERT_DOCUMENTS
from filmlake.plans.star_sql import STAR
from filmlake.schemas import GOLD, SILVER
from filmlake.search.postings import WEIGHTS_WITH_STATUS

INIT_LAKE = """
    SELECT 'bronze' AS layer, 'bronze_movies' AS table_name, 16 AS column_count, count(*) AS row_count
    FROM bronze_movies
    UNION ALL SELECT *, 0 FROM (VALUES
        ('silver', 'dim_date', 6), ('silver', 'dim_genre', 2), ('silver', 'dim_language', 2),
        ('silver', 'dim_country', 2), ('silver', 'dim_movie', 11), ('silver', 'dim_crew', 2),
        ('silver', 'dim_role', 2), ('silver', 'bridge_movie_genre', 3), ('silver', 'bridge_movie_crew', 5),
        ('silver', 'fact_movie_performance', 9), ('gold', 'revenue_by_genre', 3), ('gold', 'avg_score_by_year', 3))
"""

FULL_REFRESH = build_query(
    f"""SELECT 'index' AS layer, 'search_index' AS table_name, count(DISTINCT {sql.film_uuid()}) AS row_count
    FROM films
    {sql.render_each("UNION ALL SELECT 'silver', '$', count(*) FROM $", SILVER, " ")}
    {sql.render_each("UNION ALL SELECT 'gold', '$', count(*) FROM gold WHERE gold_table = '$'", GOLD, " ")}""",
    FILMS,
    STAR,
    sql.gold_ctes(),
)

_SELECT_STACKED_GOLD = "SELECT gold_table, group_key, amount FROM gold"

SEED_FILES_TO_GOLD = build_query(
    _SELECT_STACKED_GOLD, LOADED_FILES, sql.film_ctes("grown"), sql.gold_ctes()
)

PUBLISH_GOLD_TO_SQL = build_query(_SELECT_STACKED_GOLD, FILMS, sql.gold_ctes())

RECONCILE_GOLD_WITH_STAR = build_query(
    "SELECT gold_table, group_key, amount AS gold_amount, amount AS star_amount FROM gold",
    FILMS,
    sql.gold_ctes(),
)

REVENUE_BY_GENRE = build_query(
    "SELECT group_key AS genre_name, amount AS total_revenue FROM gold WHERE gold_table = 'revenue_by_genre'",
    FILMS,
    sql.gold_ctes(),
)

AVG_SCORE_BY_YEAR = build_query(
    "SELECT year, avg(score) AS avg_score FROM films WHERE year IS NOT NULL GROUP BY year",
    FILMS,
)

RESUME_INTERRUPTED_LOAD = build_query(
    """SELECT genre_name, count(*) AS link_count, coalesce(fsum(revenue), 0) AS total_revenue,
        (SELECT count(*) FROM collection WHERE list_contains(genres, genre_name)) AS document_count
    FROM (SELECT unnest(genre_links) AS genre_name, revenue FROM films) GROUP BY genre_name""",
    LOADED_FEED,
    sql.film_ctes("grown"),
    sql.DOCUMENTS,
)

RECOVER_LIVE_LAKE = build_query(
    """SELECT id, name, overview, status, release_date, revenue, score, is_deleted,
        (SELECT count(*) FROM films WHERE uuid = id) AS source_rows,
        (SELECT count(*) FROM postings WHERE postings.id = recovered.id) AS posting_count
    FROM recovered""",
    (f"imported AS ({UPSERT_DOCUMENTS})",),
    DELETES,
    LOADED_FEED,
    update_ctes("grown"),
    sql.film_ctes("updated"),
    sql.posting_ctes(
        WEIGHTS_WITH_STATUS,
        "recovered",
        "flagged AS (SELECT id FROM imported WHERE is_deleted OR id IN (SELECT id FROM deletes))",
        "touched AS (SELECT uuid FROM added UNION SELECT unnest([uuid, stored_uuid]) FROM updated WHERE changed)",
        "heirs AS (SELECT uuid FROM updated GROUP BY uuid HAVING arg_max(stored_uuid, seq) IN (FROM flagged))",
        """recovered AS (
            SELECT * REPLACE (id IN (FROM flagged UNION FROM heirs) AS is_deleted)
            FROM (FROM collection WHERE id IN (FROM touched)
                  UNION ALL BY NAME FROM imported WHERE id NOT IN (FROM touched)))""",
    ),
)

# Byte sizes depend on how the files are written, so this reference query covers only the other columns.
ROWS_AFTER_RECLAIMING = build_query(
    f"""SELECT 'bronze' AS layer, 'bronze_movies' AS table_name, count(*) AS row_count FROM films
    UNION ALL SELECT 'index', 'search_documents', count(*) FROM collection
    UNION ALL SELECT 'index', 'search_postings', count(*) FROM postings
    {sql.render_each("UNION ALL SELECT 'silver', '$', count(*) FROM $", SILVER, " ")}
    {sql.render_each("UNION ALL SELECT 'gold', '$', count(*) FROM gold WHERE gold_table = '$'", GOLD, " ")}""",
    UPDATES,
    DELETES,
    ("remaining AS (FROM updated WHERE uuid NOT IN (SELECT id FROM deletes))",),
    sql.film_ctes("remaining"),
    STAR,
    sql.gold_ctes(),
    sql.POSTINGS,
)

INIT_GOLD_DATABASE = build_query(
    """SELECT layout.*, 0::BIGINT AS rows_at_start, count(group_key) AS rows_published,
        rows_published AS rows_after_restart
    FROM (VALUES ('revenue_by_genre', 'genre_name,total_revenue,updated_at', 'genre_name'),
                 ('avg_score_by_year', 'year,avg_score,updated_at', 'year')
         ) layout(gold_table, column_names, primary_key)
    LEFT JOIN gold USING (gold_table) GROUP BY 1, 2, 3""",
    FILMS,
    sql.gold_ctes(),
)
