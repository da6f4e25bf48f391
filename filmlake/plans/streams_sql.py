"""DuckDB statements for the queries in `filmlake.plans.streams`. Final streaming results must match batch results."""

from __future__ import annotations

from filmlake.plans import common_sql as sql
from filmlake.plans.changes_sql import update_ctes
from filmlake.plans.common_sql import FIELDS, STORED, build_query
from filmlake.plans.ingest_sql import FEED, LOADED_FEED, LOADED_FILES
from filmlake.plans.search_sql import MAINTAINED_INDEX

STREAM_LANDING_FOLDER = build_query(
    """SELECT file_id,
        CASE WHEN status <> 'ok' THEN status WHEN new_records > 0 THEN 'loaded' ELSE 'nothing_new' END AS status,
        len(parsed) AS records, coalesce(new_records, 0) AS new_records
    FROM files LEFT JOIN (SELECT file_id, count(*) AS new_records FROM added GROUP BY file_id) USING (file_id)""",
    LOADED_FILES,
)

STREAM_NEW_IDENTITIES = build_query(
    f"""SELECT uuid, row_id, batch_id, {FIELDS} FROM feed WHERE uuid NOT IN (SELECT uuid FROM stored)
    QUALIFY row_id = min(row_id) OVER (PARTITION BY uuid)""",
    STORED,
    FEED,
)

STREAM_GOLD_TOTALS = build_query(
    "SELECT * FROM gold", LOADED_FEED, sql.film_ctes("grown"), sql.gold_ctes()
)

STREAM_GOLD_CORRECTIONS = build_query(
    "SELECT * FROM gold",
    STORED,
    update_ctes("stored", rejected_by="ordinal"),
    sql.film_ctes("updated"),
    sql.gold_ctes(),
)

STREAM_APPLY_UPDATES = build_query(
    f"""SELECT seq, uuid, {FIELDS}, (SELECT max(ordinal) FROM updates WHERE id = stored_uuid) AS last_ordinal
    FROM updated WHERE changed""",
    STORED,
    update_ctes("stored", rejected_by="ordinal"),
)

STREAM_INDEX_MAINTENANCE = build_query("SELECT * FROM maintained", MAINTAINED_INDEX)

STREAM_FEED_MONITOR = build_query(
    f"""SELECT to_timestamp(floor(epoch(sent_at) / 3600) * 3600) AS hour_start, count(*) AS row_count,
        count(*) FILTER (uuid IN (SELECT uuid FROM stored)) AS known_rows,
        count(*) - count({sql.parse_release_date("date_x")}) AS undated_rows, count(*) - count(score) AS unscored_rows,
        coalesce(fsum(revenue), 0) AS total_revenue
    FROM feed WHERE sent_at IS NOT NULL GROUP BY hour_start""",
    STORED,
    FEED,
)
