"""DuckDB reference SQL for the queries in `filmlake.plans.changes`."""

from __future__ import annotations

from filmlake.plans import common_sql as sql
from filmlake.plans.common_sql import FIELDS, STORED, CteBlock, build_query
from filmlake.plans.ingest_sql import LOADED_CREATES, RENORMALIZE_BRONZE
from filmlake.schemas import (
    FILM_FIELDS,
    LIST_FIELDS,
    NUMBER_FIELDS,
    TEXT_FIELDS,
    TITLE_FIELDS,
)

_ID_FAULT = "WHEN uuid IS NULL THEN 'missing_id' WHEN id IS NULL THEN 'malformed_id'"

DELETES = (
    f"""delete_entries AS (
        SELECT *, {sql.normalize_id("uuid")} AS id, CASE {_ID_FAULT} END AS fault FROM delete_requests)""",
    "deletes AS (FROM delete_entries QUALIFY count(fault) OVER (PARTITION BY request_id) = 0)",
)


def update_ctes(table: str, rejected_by: str = "request_id") -> CteBlock:
    """Build CTEs for the accepted ``updates``, their field values (``settings``) and the ``updated`` rows of ``table``.

    A validation error rejects all entries with the same value of ``rejected_by``.
    """

    def patch_field_sql(field: str) -> str:
        value = f"net['{field}'].{'number' if field in NUMBER_FIELDS else 'text'}"
        return f"if(map_contains(net, '{field}'), {value}, old.{field}) AS {field}"

    return (
        f"""update_entries AS (
            SELECT *, CASE {_ID_FAULT}
                WHEN id IN (SELECT uuid FROM {table}) AND len([one FOR one IN patch
                    IF one IS NOT NULL AND coalesce(one.field, '') NOT IN {(*FILM_FIELDS, "names")}]) > 0
                THEN 'unknown_field' END AS fault
            FROM (SELECT *, {sql.normalize_id("uuid")} AS id FROM update_requests))""",
        f"updates AS (FROM update_entries QUALIFY count(fault) OVER (PARTITION BY {rejected_by}) = 0)",
        """elements AS (
            SELECT id, ordinal, received_at, if(one.field = 'names', 'name', one.field) AS field, one.value AS raw
            FROM (SELECT *, unnest(patch) AS one, generate_subscripts(patch, 1) AS place FROM updates)
            WHERE one.field IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY ordinal, field ORDER BY one.field = 'names', place DESC) = 1)""",
        f"""settings AS (
            SELECT id, ordinal, received_at, field,
                CASE WHEN field IN {TEXT_FIELDS} THEN {sql.clean_field("name", "raw")}
                    WHEN field IN {LIST_FIELDS} THEN {sql.clean_field("genre", "raw")}
                    WHEN field = 'date_x' THEN raw END AS text,
                if(field IN {NUMBER_FIELDS}, {sql.number("raw")}, NULL) AS number
            FROM elements)""",
        """net_settings AS (
            SELECT id, map_from_entries(list((field, {'text': text, 'number': number}))) AS net
            FROM (FROM settings QUALIFY ordinal = max(ordinal) OVER (PARTITION BY id, field)) GROUP BY id)""",
        f"""updated AS (
            SELECT old.seq AS seq, old.uuid AS stored_uuid,
                if({sql.render_each("$ IS DISTINCT FROM old.$", TITLE_FIELDS, " OR ")}, {sql.film_uuid()}, old.uuid) AS uuid,
                {FIELDS}, {sql.render_each("$ IS DISTINCT FROM old.$", FILM_FIELDS, " OR ")} AS changed
            FROM (SELECT old, {", ".join(map(patch_field_sql, FILM_FIELDS))}
                  FROM {table} old LEFT JOIN net_settings ON id = uuid))""",
    )


UPDATES = STORED + update_ctes("stored")

_PERIOD = (
    *LOADED_CREATES,
    *update_ctes("grown"),
    *DELETES,
    "remaining AS (FROM updated WHERE uuid NOT IN (SELECT id FROM deletes))",
    *sql.film_ctes("remaining"),
)

VALIDATE_CHANGE_REQUESTS = build_query(
    """SELECT operation, request_id, count(*) AS entries, count(fault) = 0 AS accepted,
        min(ordinal) FILTER (fault IS NOT NULL) AS bad_ordinal,
        first(fault ORDER BY ordinal) FILTER (fault IS NOT NULL) AS reason
    FROM (SELECT 'update' AS operation, request_id, ordinal, fault FROM update_entries
          UNION ALL SELECT 'delete', request_id, ordinal, fault FROM delete_entries)
    GROUP BY operation, request_id""",
    UPDATES,
    DELETES,
)

_UPDATE_OUTCOMES = UPDATES + (
    """update_outcomes AS (
        SELECT id AS uuid, entries, matched_rows, changed_rows,
            CASE WHEN matched_rows = 0 THEN 'not_found' WHEN changed_rows = 0 THEN 'unchanged'
                ELSE 'updated' END AS outcome,
            new_uuid,
            EXISTS (FROM updated WHERE updated.uuid = new_uuid AND stored_uuid <> id AND new_uuid <> id) AS collides
        FROM (SELECT id, entries, count(seq) AS matched_rows, count(*) FILTER (changed) AS changed_rows,
                  arg_min(uuid, seq) AS new_uuid
              FROM (SELECT id, count(*) AS entries FROM updates GROUP BY id) LEFT JOIN updated ON stored_uuid = id
              GROUP BY id, entries))""",
)
UPDATE_OUTCOMES = build_query("SELECT * FROM update_outcomes", _UPDATE_OUTCOMES)

_DELETE_OUTCOMES = (
    *STORED,
    *DELETES,
    """delete_outcomes AS (
        SELECT id AS uuid, count(*) AS entries, min(ordinal) AS first_ordinal,
            if(id IN (SELECT uuid FROM stored), 'deleted', 'not_found') AS outcome,
            (SELECT count(*) FROM stored WHERE stored.uuid = id) AS removed_rows
        FROM deletes GROUP BY id)""",
)
DELETE_OUTCOMES = build_query("SELECT * FROM delete_outcomes", _DELETE_OUTCOMES)

_COUNT_UPDATES = (
    "UNION ALL SELECT 'update', '$', count(*) FROM update_outcomes WHERE outcome = '$'"
)
_COUNT_DELETES = (
    "UNION ALL SELECT 'delete', '$', count(*) FROM delete_outcomes WHERE outcome = '$'"
)
_COUNT_REJECTED = "UNION ALL SELECT '$', 'rejected', count(DISTINCT request_id) FROM $_entries WHERE fault > ''"

CHANGE_SUMMARY = build_query(
    f"""SELECT 'create' AS operation, 'inserted' AS outcome, count(*) AS total FROM added
    UNION ALL SELECT 'create', 'skipped', count(*) - (SELECT count(*) FROM added) FROM request_films
    UNION ALL SELECT 'create', 'rejected', count(*) FROM bodies WHERE status <> 'accepted'
    {sql.render_each(_COUNT_UPDATES, ("updated", "unchanged", "not_found"), " ")}
    {sql.render_each(_COUNT_DELETES, ("deleted", "not_found"), " ")}
    {sql.render_each(_COUNT_REJECTED, ("update", "delete"), " ")}""",
    LOADED_CREATES,
    _UPDATE_OUTCOMES,
    _DELETE_OUTCOMES,
)

UPDATE_RECORDS = build_query("SELECT * EXCLUDE (stored_uuid) FROM updated", UPDATES)

DELETE_RECORDS = build_query(
    "SELECT * FROM stored WHERE uuid NOT IN (SELECT id FROM deletes)", STORED, DELETES
)

GOLD_AFTER_CHANGES = build_query(
    """SELECT gold_table, group_key, gold_before.amount AS amount_before, gold.amount AS amount_after
    FROM gold_before FULL JOIN gold USING (gold_table, group_key)""",
    _PERIOD,
    sql.gold_ctes(),
    sql.film_ctes("stored", "films_before"),
    sql.gold_ctes("films_before", "gold_before"),
)

INDEX_AFTER_CHANGES = build_query(
    """SELECT id, name, status, release_date, revenue, score,
        (SELECT count(*) FROM postings WHERE postings.id = collection.id) AS posting_count
    FROM collection""",
    _PERIOD,
    sql.POSTINGS,
)

REPAIR_STORED_BRONZE = f"SELECT seq, uuid, {FIELDS} FROM ({RENORMALIZE_BRONZE}) WHERE id_changed OR text_changed"

_STORED_VALUES = " ".join(
    f"UNION ALL SELECT uuid, NULL, NULL, '{field}', "
    f"{f'NULL, {field}' if field in NUMBER_FIELDS else f'{field}, NULL'} FROM first_rows"
    for field in FILM_FIELDS
)

FIELD_CHANGE_HISTORY = build_query(
    """SELECT id AS uuid, field, (row_number() OVER history)::INT AS version, ordinal, received_at AS changed_at,
        old_text, text AS new_text, old_number, number AS new_number, lead(ordinal) OVER history AS next_ordinal
    FROM timeline
    WHERE ordinal IS NOT NULL AND (text IS DISTINCT FROM old_text OR number IS DISTINCT FROM old_number)
    WINDOW history AS (PARTITION BY id, field ORDER BY ordinal)""",
    UPDATES,
    (
        "first_rows AS (FROM stored QUALIFY seq = min(seq) OVER (PARTITION BY uuid))",
        f"""timeline AS (
            SELECT *, lag(text) OVER earlier AS old_text, lag(number) OVER earlier AS old_number
            FROM (FROM settings WHERE id IN (SELECT uuid FROM stored) {_STORED_VALUES})
            WINDOW earlier AS (PARTITION BY id, field ORDER BY ordinal NULLS FIRST))""",
    ),
)

RESOLVE_RENAME_CHAINS = build_query(
    """SELECT seq, stored_uuid, uuid AS final_uuid, name, orig_title, renames FROM walk
    QUALIFY entries = max(entries) OVER (PARTITION BY seq) AND renames > 0""",
    UPDATES,
    (
        f"""retitlings AS (
            SELECT id, ordinal, map_from_entries(list((field, text))) AS titles
            FROM settings WHERE field IN {TITLE_FIELDS} GROUP BY id, ordinal)""",
        f"""walk AS (
            SELECT seq, uuid AS stored_uuid, uuid, name, orig_title, NULL::BIGINT AS since, 0 AS renames, 0 AS entries
            FROM stored
            UNION ALL
            SELECT seq, stored_uuid, new_uuid, new_name, new_orig_title, ordinal,
                renames + (new_uuid <> uuid)::INT, entries + 1
            FROM (SELECT *, {sql.render_each("if(map_contains(titles, '$'), titles['$'], $) AS new_$", TITLE_FIELDS)},
                      if({sql.render_each("new_$ IS DISTINCT FROM $", TITLE_FIELDS, " OR ")},
                         {sql.film_uuid("new_name", "new_orig_title")}, uuid) AS new_uuid
                  FROM walk JOIN retitlings ON id = uuid WHERE since IS NULL OR ordinal > since
                  QUALIFY ordinal = min(ordinal) OVER (PARTITION BY seq)))""",
    ),
)

_AS_STORED = ("uuid", "name", "orig_title", "overview", "date_x")


def _merged(field: str) -> str:
    not_null_filter = "" if field in _AS_STORED else f" FILTER ({field} IS NOT NULL)"
    return f"first({field} ORDER BY seq){not_null_filter} AS {field}"


MERGE_DUPLICATE_FILMS = build_query(
    f"""SELECT min(seq) AS seq, {", ".join(map(_merged, ("uuid", *FILM_FIELDS)))}, count(*) AS source_rows
    FROM (SELECT *, {sql.parse_release_date("date_x")} AS released,
                 {sql.render_each(sql.terms("$") + " AS $_terms", ("name", "orig_title", "overview"))} FROM stored)
    GROUP BY released, name_terms, orig_title_terms, overview_terms,
        if(released IS NULL OR len(name_terms) = 0 OR len(overview_terms) = 0, seq, NULL)""",
    STORED,
)
