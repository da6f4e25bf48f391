"""DuckDB reference queries for `filmlake.plans.search`."""

from __future__ import annotations

from filmlake.plans import common_sql as sql
from filmlake.plans.changes_sql import DELETES
from filmlake.plans.common_sql import (
    DOCUMENTS,
    FILMS,
    POSTINGS,
    STORED,
    CteBlock,
    build_query,
)
from filmlake.schemas import (
    DOCUMENT_FIELDS,
    DOCUMENT_NUMBER_FIELDS,
    LIST_FIELDS,
    TEXT_FIELDS,
)

SEARCH_DOCUMENTS = build_query("SELECT * FROM collection", FILMS, DOCUMENTS)

SEARCH_DOCUMENTS_LENIENT = build_query(
    "SELECT * FROM collection",
    STORED,
    (
        f"""films AS (
            SELECT *, coalesce({sql.parse_release_date("date_x")}, {sql.parse_iso_date(sql.strip_whitespace("date_x"))}) AS released,
                if(genre <> '', string_split(genre, ', '), []) AS genre_tokens,
                [{sql.strip_whitespace("token")} FOR token IN string_split(coalesce(crew, ''), ', ')
                    IF {sql.strip_whitespace("token")} <> ''] AS crew_tokens,
                {sql.pair_credits("crew_tokens", "len(crew_tokens) - 1")} AS credits
            FROM stored QUALIFY seq = min(seq) OVER (PARTITION BY uuid))""",
    ),
    DOCUMENTS,
)

SEARCH_POSTINGS = build_query(
    "SELECT term, id, field, frequency FROM postings", FILMS, POSTINGS
)

_CLEANED_TEXT = ", ".join(
    f"{sql.clean_field(field, field)} AS {field}"
    for field in (*TEXT_FIELDS, *LIST_FIELDS)
)

REBUILD_SEARCH_INDEX = build_query(
    """SELECT id, source_seq, source_rows, name, release_date,
        count(term) AS posting_count, coalesce(sum(frequency), 0)::BIGINT AS term_count
    FROM (SELECT uuid AS id, max(seq) AS source_seq, count(*) AS source_rows FROM films GROUP BY uuid)
    JOIN collection USING (id) LEFT JOIN postings USING (id) GROUP BY ALL""",
    STORED,
    (
        f"repaired AS (SELECT * REPLACE ({sql.film_uuid()} AS uuid, {_CLEANED_TEXT}) FROM stored)",
    ),
    sql.film_ctes("repaired"),
    POSTINGS,
)


def hit_ctes(
    cost_expr: str, documents: str = "collection", requests: str = "search_requests"
) -> CteBlock:
    """Return CTEs for each request's ``hits`` and ``paged`` results, scoring word-term matches by ``cost_expr``."""
    return (
        f"""query_words AS (
            SELECT request_id, len(words) AS word_count, generate_subscripts(words, 1) AS slot, unnest(words) AS word
            FROM (SELECT request_id, {sql.terms("query_text")} AS words FROM {requests}))""",
        f"""word_matches AS (
            SELECT *, {cost_expr} AS cost FROM query_words, (SELECT DISTINCT term FROM postings) WHERE cost >= 0)""",
        f"""hits AS (
            SELECT request_id, id, sum(best[1])::INT AS cost, -sum(best[2])::INT AS weight
            FROM (SELECT request_id, id, word_count, slot, min([cost, -weight]) AS best
                  FROM word_matches JOIN postings USING (term) GROUP BY ALL)
            WHERE id IN (SELECT id FROM {documents})
            GROUP BY request_id, id, word_count HAVING count(*) = word_count
            UNION ALL
            SELECT request_id, id, 0, 0 FROM {requests}, {documents} WHERE {sql.strip_whitespace("query_text")} = '*')""",
        f"""paged AS (
            SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY cost, weight DESC, id) AS hit_rank,
                id, cost, weight, count(*) OVER (PARTITION BY request_id) AS total_hits
            FROM hits JOIN {requests} USING (request_id)
            WHERE coalesce(page_limit, 10) >= 1 AND coalesce(page_offset, 0) >= 0
            QUALIFY (hit_rank - 1) // coalesce(page_limit, 10)
                = coalesce(page_offset, 0) // coalesce(page_limit, 10))""",
    )


def _encode_single_byte(expr: str) -> str:
    """Encode each character by its position in the query word, since DuckDB measures edit distance in bytes."""
    return f"array_to_string([chr(1 + instr(word, letter)::INT) FOR letter IN string_split({expr}, '')], '')"


_MAX_TYPOS = "((length(word) >= 4)::INT + (length(word) >= 7)::INT)"
_EDIT_DISTANCE = f"""if(strlen(word || term) = length(word || term), levenshtein(word, term),
    levenshtein({_encode_single_byte("word")}, {_encode_single_byte("term")}))"""
FUZZY_MATCH_COST = f"""CASE WHEN term = word THEN 0 WHEN slot = word_count AND starts_with(term, word) THEN 1
    WHEN abs(length(term) - length(word)) > {_MAX_TYPOS} THEN NULL
    WHEN {_EDIT_DISTANCE} <= {_MAX_TYPOS} THEN 1 + {_EDIT_DISTANCE} END"""

_EXACT_HITS = FILMS + POSTINGS + hit_ctes("if(term = word, 0, NULL)")
_FUZZY_HITS = FILMS + POSTINGS + hit_ctes(FUZZY_MATCH_COST)

SEARCH_KEYWORDS = build_query(
    "SELECT request_id, hit_rank, id, name, weight, total_hits FROM paged JOIN collection USING (id)",
    _EXACT_HITS,
)

SEARCH_FUZZY = build_query("SELECT * FROM paged", _FUZZY_HITS)

SEARCH_MOVIES = build_query(
    f"""SELECT request_id, hit_rank,
        collection.* EXCLUDE (id) REPLACE ({sql.parse_iso_date("release_date")} AS release_date)
    FROM paged JOIN collection USING (id)""",
    _FUZZY_HITS,
)

SEARCH_LIVE_MOVIES = build_query(
    "SELECT * FROM paged",
    FILMS,
    POSTINGS,
    DELETES,
    ("live AS (FROM collection WHERE id NOT IN (SELECT id FROM deletes))",),
    hit_ctes(FUZZY_MATCH_COST, "live"),
)

SEARCH_FACETS = build_query(
    """SELECT request_id, facet, facet_value, count(*) AS hits, fsum(revenue) AS total_revenue
    FROM hits JOIN (
        SELECT id, revenue, 'genre' AS facet, unnest([g FOR g IN list_distinct(genres) IF g <> '']) AS facet_value
        FROM collection
        UNION ALL SELECT id, revenue, 'language', language FROM collection
        UNION ALL SELECT id, revenue, 'country', country FROM collection
        UNION ALL SELECT id, revenue, 'year', if(release_date = 'Unknown', 'Unknown', release_date[:4])
        FROM collection) USING (id)
    GROUP BY ALL""",
    _EXACT_HITS,
)

_TYPED_FIELDS = (*DOCUMENT_NUMBER_FIELDS, "is_deleted")

IMPORT_LINES = (
    f"""lines AS (
        SELECT * REPLACE ({sql.render_each(sql.number("$") + " AS $", DOCUMENT_NUMBER_FIELDS)},
                CASE lower({sql.strip_whitespace("is_deleted")}) WHEN 'true' THEN true WHEN '1' THEN true
                    WHEN 'false' THEN false WHEN '0' THEN false END AS is_deleted),
            {sql.render_each("(given.$ IS NOT NULL)::INT", _TYPED_FIELDS, " + ")} AS given_values,
            CASE WHEN coalesce(id, '') = '' THEN 'no_id' WHEN action IN ('upsert', 'update', 'delete') THEN 'ok'
                ELSE 'bad_action' END AS verdict
        FROM (SELECT DISTINCT * FROM document_imports) given)""",
    f"""upserts AS (
        SELECT id, line_id, coalesce(l.name, '') AS name, coalesce(orig_title, l.name, '') AS orig_title,
            coalesce(overview, '') AS overview, coalesce(status, 'Unknown') AS status,
            coalesce(release_date, 'Unknown') AS release_date, coalesce(genres, []) AS genres,
            coalesce(crew, {sql.EMPTY_CREDITS}) AS crew, coalesce(country, '') AS country,
            coalesce(language, '') AS language, {sql.render_each("coalesce($, 0) AS $", DOCUMENT_NUMBER_FIELDS)},
            coalesce(is_deleted, false) AS is_deleted
        FROM lines l WHERE verdict = 'ok' AND action = 'upsert'
        QUALIFY line_id = max(line_id) OVER (PARTITION BY id))""",
    "edits AS (FROM lines WHERE verdict = 'ok' AND action = 'update')",
    "removals AS (FROM lines WHERE verdict = 'ok' AND action = 'delete')",
)

CONFORM_DOCUMENTS = build_query(
    f"""SELECT line_id, id, verdict, {", ".join(_TYPED_FIELDS)},
        given_values - {sql.render_each("($ IS NOT NULL)::INT", _TYPED_FIELDS, " - ")} AS dropped_values
    FROM lines""",
    IMPORT_LINES,
)

_UPSERTED = (
    *FILMS,
    *DOCUMENTS,
    *IMPORT_LINES,
    """upserted AS (
        FROM upserts UNION ALL BY NAME FROM collection WHERE id NOT IN (SELECT id FROM upserts))""",
)

UPSERT_DOCUMENTS = build_query(
    """SELECT id, CASE WHEN line_id IS NULL THEN 'kept' WHEN id IN (SELECT id FROM collection) THEN 'replaced'
        ELSE 'inserted' END AS outcome, * EXCLUDE (id)
    FROM upserted""",
    _UPSERTED,
)

_UPDATED_VALUE_TEMPLATE = (
    "coalesce(last(e.$ ORDER BY e.line_id) FILTER (e.$ IS NOT NULL), any_value(d.$))"
)

UPDATE_DOCUMENTS = build_query(
    f"""SELECT e.id, count(*) AS line_count, count(d.id) > 0 AS succeeded,
        {sql.render_each(f"if(count(d.id) > 0, {_UPDATED_VALUE_TEMPLATE}, NULL) AS $", DOCUMENT_FIELDS)}
    FROM edits e LEFT JOIN collection d ON d.id = e.id GROUP BY e.id""",
    FILMS,
    DOCUMENTS,
    IMPORT_LINES,
)

DELETE_DOCUMENTS = build_query(
    """SELECT field, term, count(*) AS document_count, sum(frequency)::BIGINT AS occurrences
    FROM postings WHERE id NOT IN (SELECT id FROM removals) GROUP BY field, term""",
    FILMS,
    POSTINGS,
    IMPORT_LINES,
)

SOFT_DELETE_DOCUMENTS = build_query(
    "SELECT id, name, release_date, revenue, id IN (SELECT id FROM deletes) AS is_deleted FROM collection",
    FILMS,
    DOCUMENTS,
    DELETES,
)

MAINTAINED_INDEX = _UPSERTED + (
    f"""maintained AS (
        SELECT d.id, (SELECT max(line_id) FROM lines l WHERE l.id = d.id AND verdict = 'ok') AS last_line_id,
            {sql.render_each(f"{_UPDATED_VALUE_TEMPLATE} AS $", DOCUMENT_FIELDS)}
        FROM upserted d LEFT JOIN edits e ON e.id = d.id AND coalesce(e.line_id > d.line_id, true)
        WHERE NOT EXISTS (FROM removals r WHERE r.id = d.id AND coalesce(r.line_id > d.line_id, true))
        GROUP BY d.id)""",
)

INDEX_DRIFT_AUDIT = build_query(
    f"""SELECT id, drift, if(drift = 'different', differing, NULL) AS fields
    FROM (SELECT id,
              CASE WHEN a.name IS NULL THEN 'missing' WHEN e.name IS NULL THEN 'orphan' ELSE 'different' END AS drift,
              concat_ws(',', {sql.render_each("if(a.$ IS DISTINCT FROM e.$, '$', NULL)", sorted(DOCUMENT_FIELDS))})
                  AS differing
          FROM collection e FULL JOIN maintained a USING (id))
    WHERE differing <> ''""",
    MAINTAINED_INDEX,
)
