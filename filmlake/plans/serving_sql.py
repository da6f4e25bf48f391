"""DuckDB statements for the queries in `filmlake.plans.serving`."""

from __future__ import annotations

from filmlake.plans import common_sql as sql
from filmlake.plans.changes_sql import DELETES, update_ctes
from filmlake.plans.common_sql import FILMS, STORED, build_query
from filmlake.plans.ingest_sql import LOADED_FEED

_REQUESTED_IDENTIFIERS = (
    f"""asked AS (
        SELECT identifier, {sql.normalize_id("identifier")} AS id, count(*) AS request_count
        FROM lookup_requests WHERE identifier IS NOT NULL GROUP BY identifier)""",
)
_LOOKUPS = """
    SELECT identifier, 'uuid' AS matched_by, request_count, seq, uuid, name, orig_title, date_x, score, revenue
    FROM asked LEFT JOIN $ ON uuid = id WHERE id IS NOT NULL
    UNION ALL
    SELECT identifier, 'name', request_count, seq, uuid, name, orig_title, date_x, score, revenue
    FROM asked LEFT JOIN $ ON name = identifier WHERE id IS NULL"""

LOOKUP_RECORDS = build_query(
    sql.render_each(_LOOKUPS, ["stored"]), STORED, _REQUESTED_IDENTIFIERS
)

LOOKUP_AFTER_CHANGES = build_query(
    sql.render_each(_LOOKUPS, ["updated"]),
    LOADED_FEED,
    update_ctes("grown"),
    _REQUESTED_IDENTIFIERS,
)

PAGE_BRONZE = build_query(
    """SELECT request_id, page, page_size, total_records, ceil(total_records / page_size)::BIGINT AS total_pages,
        movie_id AS row_no, seq, uuid, name
    FROM (SELECT request_id, coalesce(page, 1) AS page, coalesce(page_size, 10) AS page_size,
              (SELECT count(*) FROM stored) AS total_records
          FROM page_requests)
    LEFT JOIN films ON movie_id > (page::BIGINT - 1) * page_size AND movie_id <= page::BIGINT * page_size
    WHERE page >= 1 AND page_size BETWEEN 1 AND 100""",
    FILMS,
)

_FILTERED_PAGES = """
    FROM filter_requests r JOIN films f
        ON (r.country IS NULL OR r.country = f.country) AND (r.language IS NULL OR r.language = orig_lang)
        AND (min_score IS NULL OR score >= min_score)
        AND (start_date IS NULL OR released >= start_date) AND (end_date IS NULL OR released <= end_date)
    WHERE coalesce(page_offset, 0) >= 0
    QUALIFY match_no - coalesce(page_offset, 0) BETWEEN 1 AND coalesce(page_limit, 10)"""

FILTER_MOVIES = build_query(
    f"""SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY seq) AS match_no, seq, name,
        released AS release_date, f.country, orig_lang AS language, score, revenue {_FILTERED_PAGES}""",
    FILMS,
)

SERVE_STORED_WAREHOUSE = build_query(
    f"""SELECT stage, request_id, row_number() OVER (PARTITION BY stage, request_id ORDER BY seq) AS match_no,
        count(*) OVER (PARTITION BY stage, request_id) AS total_matches, movie_id, name, released AS release_date,
        f.country, orig_lang AS language, score, revenue - budget_x AS profit, genre_links AS genres, credits AS crew
    {_FILTERED_PAGES}""",
    STORED,
    DELETES,
    ("remaining AS (FROM stored WHERE uuid NOT IN (SELECT id FROM deletes))",),
    sql.film_ctes("stored", "old_star"),
    sql.film_ctes("remaining", "new_star"),
    (
        "films AS (SELECT 'failed' AS stage, * FROM old_star UNION ALL SELECT 'rebuilt', * FROM new_star)",
    ),
)
