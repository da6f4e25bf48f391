"""DuckDB reference queries for `filmlake.plans.ingest`."""

from __future__ import annotations

from filmlake.plans import common_sql as sql
from filmlake.plans.common_sql import FIELDS, STORED, CteBlock, build_query
from filmlake.schemas import FILM_FIELDS, LIST_FIELDS, NUMBER_FIELDS, TEXT_FIELDS


def _parse_json_objects(expr: str) -> str:
    """Return SQL that parses a JSON object or array of objects into a list, yielding NULL for other input."""
    return f"""CASE WHEN NOT json_valid({expr}) THEN NULL
        WHEN json_type({expr}) = 'OBJECT' THEN [{expr}::JSON]
        WHEN json_type({expr}) = 'ARRAY'
            AND len([kind FOR kind IN json_type({expr}, '$[*]') IF kind IS DISTINCT FROM 'OBJECT']) = 0
        THEN json_extract({expr}, '$[*]') END"""


def _parse_json_records(expr: str) -> str:
    record = "{'keys': json_keys(one), 'cells': json_extract_string(one, '$.*')}"
    return f"[{record} FOR one IN {_parse_json_objects(expr)}]"


def _cell(key: str) -> str:
    return f"record.cells[list_position(record.keys, '{key}')]"


def _request_cell(field: str) -> str:
    if field == "name":
        return (
            f"if(list_contains(record.keys, 'name'), {_cell('name')}, {_cell('names')})"
        )
    return _cell(field)


def _file_cell(field: str) -> str:
    if field == "date_x":
        return f"coalesce({_cell('date_x')}, {_cell('release_date')}, {_cell('date')})"
    return _request_cell(field)


def _admission_ctes(source: str, batch_col: str, order_col: str) -> CteBlock:
    """Return CTEs for the new source records (``added``) and for bronze after appending them (``grown``)."""
    return STORED + (
        f"""added AS (
            SELECT (SELECT coalesce(max(seq), 0) FROM stored)
                + row_number() OVER (ORDER BY {batch_col}, {order_col}) AS seq, *
            FROM (FROM {source} QUALIFY {batch_col} = min({batch_col}) OVER (PARTITION BY uuid))
            WHERE uuid NOT IN (SELECT uuid FROM stored))""",
        f"grown AS (SELECT seq, uuid, {FIELDS} FROM stored UNION ALL SELECT seq, uuid, {FIELDS} FROM added)",
    )


FILES = (
    r"""file_rows AS (
        SELECT file_id, lower(string_split(file_name, '.')[-1]) AS file_type, content,
            [[nullif(if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell), '')
                FOR cell IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1)]
             FOR line IN regexp_extract_all(
                regexp_replace(content, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\r\n])+')] AS lines
        FROM upload_files)""",
    f"""file_contents AS (
        SELECT file_id, file_type,
            CASE WHEN file_type = 'json' THEN {_parse_json_records("content")}
                WHEN file_type = 'csv' AND len(string_split(content, '"')) % 2 = 1
                    AND list_max([len(line) FOR line IN lines]) = len(lines[1])
                THEN [{{'keys': [coalesce(title, '') FOR title IN lines[1]], 'cells': line}} FOR line IN lines[2:]]
            END AS parsed
        FROM file_rows)""",
    """files AS (
        SELECT *, flatten([record.keys FOR record IN parsed]) AS keys,
            CASE WHEN file_type NOT IN ('csv', 'json') THEN 'unsupported'
                WHEN parsed IS NULL THEN 'unreadable'
                WHEN len(parsed) = 0 THEN 'no_records'
                WHEN list_has_any(keys, ['name', 'names'])
                    AND list_has_any(keys, ['date_x', 'release_date', 'date']) THEN 'ok'
                ELSE 'missing_columns' END AS status
        FROM file_contents)""",
    """file_records AS (
        SELECT file_id, file_type, generate_subscripts(parsed, 1)::INT AS record_no, unnest(parsed) AS record
        FROM files WHERE status = 'ok')""",
)

LOADED_FILES = (
    *FILES,
    f"file_films AS (SELECT file_id, record_no, record, {sql.cleaned_film_columns(_file_cell)} FROM file_records)",
    *_admission_ctes("file_films", "file_id", "record_no"),
)

FEED = (
    f"""feed AS (
        SELECT row_id, batch_id, sent_at,
            {sql.cleaned_film_columns(lambda field: "raw.names" if field == "name" else f"raw.{field}")}
        FROM (SELECT DISTINCT * FROM raw_movies) raw)""",
)

LOADED_FEED = FEED + _admission_ctes("feed", "batch_id", "row_id")

CREATES = (
    f"""bodies AS (
        SELECT request_id, parsed,
            [[field FOR field IN {sorted(FILM_FIELDS)} IF NOT list_contains(record.keys, field)
                AND NOT (field = 'name' AND list_contains(record.keys, 'names'))]
             FOR record IN parsed] AS lacking,
            list_position([len(fields) > 0 FOR fields IN lacking], true) AS bad_record,
            CASE WHEN parsed IS NULL THEN 'malformed' WHEN bad_record IS NULL THEN 'accepted'
                ELSE 'missing_keys' END AS status
        FROM (SELECT request_id, {_parse_json_records("body")} AS parsed FROM create_requests))""",
    f"""request_films AS (
        SELECT request_id, record_no, {sql.cleaned_film_columns(_request_cell)}
        FROM (SELECT request_id, generate_subscripts(parsed, 1)::INT AS record_no, unnest(parsed) AS record
              FROM bodies WHERE status = 'accepted'))""",
)

LOADED_CREATES = CREATES + _admission_ctes("request_films", "request_id", "record_no")

CHECK_UPLOADED_FILES = build_query(
    "SELECT file_id, file_type, status, len(parsed) AS records FROM files", FILES
)

_RAW_CELLS = ", ".join(f"{_file_cell(field)} AS {field}" for field in FILM_FIELDS)

READ_CSV_UPLOADS = build_query(
    f"SELECT file_id, record_no, {_RAW_CELLS} FROM file_records WHERE file_type = 'csv'",
    FILES,
)

READ_JSON_UPLOADS = build_query(
    f"""SELECT * REPLACE ({sql.render_each(sql.number("$") + " AS $", NUMBER_FIELDS)})
    FROM (SELECT file_id, record_no, {_RAW_CELLS} FROM file_records WHERE file_type = 'json')""",
    FILES,
)

CLEAN_RAW_MOVIES = build_query(f"SELECT row_id, uuid, {FIELDS} FROM feed", FEED)

_CLEANED_TEXT = {
    field: sql.clean_field(field, f"s.{field}")
    for field in (*TEXT_FIELDS, *LIST_FIELDS)
}

RENORMALIZE_BRONZE = build_query(
    f"""SELECT seq, {sql.film_uuid("s.name", "s.orig_title")} AS uuid,
        {", ".join(f"{_CLEANED_TEXT.get(field, field)} AS {field}" for field in FILM_FIELDS)}, created_at,
        {sql.film_uuid("s.name", "s.orig_title")} <> s.uuid AS id_changed,
        {" OR ".join(f"{expr} IS DISTINCT FROM s.{field}" for field, expr in _CLEANED_TEXT.items())} AS text_changed
    FROM stored s""",
    STORED,
)

SKIP_EXISTING_NAMES = build_query(
    """SELECT row_id, name, uuid, if(name IN (SELECT name FROM stored), 'skipped', 'loaded') AS outcome,
        uuid IN (SELECT uuid FROM stored) AS identity_known
    FROM feed""",
    STORED,
    FEED,
)

VALIDATE_CREATE_REQUESTS = build_query(
    """SELECT request_id, status, len(parsed)::INT AS records, bad_record::INT AS bad_record,
        array_to_string(lacking[bad_record], ',') AS missing_keys
    FROM bodies""",
    CREATES,
)

SEED_FILES_TO_BRONZE = build_query(
    f"SELECT file_id, record_no, seq, uuid, {FIELDS} FROM added", LOADED_FILES
)

APPEND_EXTRA_COLUMNS = build_query(
    f"""SELECT file_id, record_no, uuid, column_name, record.cells[list_position(record.keys, column_name)] AS cell
    FROM (SELECT *, unnest(list_distinct(record.keys)) AS column_name FROM added)
    WHERE cell IS NOT NULL AND column_name NOT IN
        {(*FILM_FIELDS, "names", "release_date", "date", "seq", "uuid", "created_at", "updated_at")}""",
    LOADED_FILES,
)

INGEST_RAW_BATCHES = build_query(
    f"SELECT row_id, batch_id, seq, uuid, {FIELDS} FROM added", LOADED_FEED
)

CREATE_RECORDS = build_query(
    f"SELECT request_id, record_no, seq, uuid, {FIELDS} FROM added", LOADED_CREATES
)

INDEX_ONLY_INSERTED = build_query(
    """SELECT id, request_id, record_no, collection.* EXCLUDE (id)
    FROM collection JOIN (SELECT uuid AS id, request_id, max(record_no) AS record_no FROM added GROUP BY ALL)
        USING (id)""",
    LOADED_CREATES,
    sql.film_ctes("added"),
    sql.DOCUMENTS,
)
