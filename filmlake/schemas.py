"""Column lists and table schemas as DDL strings."""

FILM_FIELDS = (
    "name",
    "date_x",
    "score",
    "genre",
    "overview",
    "crew",
    "orig_title",
    "status",
    "orig_lang",
    "budget_x",
    "revenue",
    "country",
)
TITLE_FIELDS = ("name", "orig_title")
TEXT_FIELDS = (*TITLE_FIELDS, "overview", "status", "orig_lang", "country")
LIST_FIELDS = ("genre", "crew")
NUMBER_FIELDS = ("score", "budget_x", "revenue")

# Source column names accepted for the title and release date, in order of precedence.
TITLE_ALIASES = ("name", "names")
DATE_ALIASES = ("date_x", "release_date", "date")

CREDITS = "array<struct<actor_name: string, character_name: string>>"

FILM_TYPES = {
    field: "double" if field in NUMBER_FIELDS else "string" for field in FILM_FIELDS
}
FILM = ", ".join(f"{field} {dtype}" for field, dtype in FILM_TYPES.items())

BRONZE_COLUMNS = ("seq", "uuid", *FILM_FIELDS, "created_at", "updated_at")
BRONZE = f"seq bigint, uuid string, {FILM}, created_at timestamp, updated_at timestamp"

# Bronze fields that downstream layers use as keys or aggregate, and therefore need in order to retract a row.
_TRACKED_FIELDS = (*TITLE_FIELDS, "date_x", "genre", "score", "revenue")
TRACKED_COLUMNS = ("seq", "uuid", *_TRACKED_FIELDS)
SUPERSEDED = f"seq bigint, uuid string, {', '.join(f'{field} {FILM_TYPES[field]}' for field in _TRACKED_FIELDS)}, version int"
REPORT = "reported_at timestamp"

# The first column of each silver table is its surrogate key.
SILVER = {
    "dim_date": "date_id bigint, date_x date, year int, month int, day int, quarter int",
    "dim_genre": "genre_id bigint, genre_name string",
    "dim_language": "language_id bigint, language_name string",
    "dim_country": "country_id bigint, country_name string",
    "dim_crew": "crew_id bigint, crew_name string",
    "dim_role": "role_id bigint, role string",
    "dim_movie": (
        "movie_id bigint, name string, orig_title string, overview string, status string, "
        f"crew_pairs {CREDITS}, date_x date, date_id bigint, language_id bigint, country_id bigint, "
        "genre_list array<string>"
    ),
    "bridge_movie_genre": "movie_genre_id bigint, movie_id bigint, genre_id bigint",
    "bridge_movie_crew": (
        "movie_crew_id bigint, movie_id bigint, crew_id bigint, role_id bigint, character_name string"
    ),
    "fact_movie_performance": (
        "financial_id bigint, movie_id bigint, date_id bigint, language_id bigint, country_id bigint, "
        "score double, budget double, revenue double, profit double"
    ),
}
SILVER_KEYS = {table: ddl.split()[0] for table, ddl in SILVER.items()}

GOLD = {
    "revenue_by_genre": "genre_name string, total_revenue double, updated_at timestamp",
    "avg_score_by_year": "year int, avg_score double, updated_at timestamp",
}
EXACT_SUM_TYPE = "decimal(38, 16)"
GOLD_TOTALS = f"genre_name string, year int, exponent int, total {EXACT_SUM_TYPE}, value_count bigint, row_count bigint"

DOCUMENT_TYPES = {
    "name": "string",
    "orig_title": "string",
    "overview": "string",
    "status": "string",
    "release_date": "string",
    "genres": "array<string>",
    "crew": CREDITS,
    "country": "string",
    "language": "string",
    "budget": "double",
    "revenue": "double",
    "score": "double",
    "is_deleted": "boolean",
}
DOCUMENT_FIELDS = tuple(DOCUMENT_TYPES)
DOCUMENT_NUMBER_FIELDS = ("budget", "revenue", "score")
DOCUMENTS = "id string, " + ", ".join(
    f"{field} {dtype}" for field, dtype in DOCUMENT_TYPES.items()
)
POSTINGS = "term string, id string, field string, frequency int"

INPUTS = {
    "bronze_movies": BRONZE,
    "raw_movies": (
        "row_id bigint, batch_id bigint, sent_at timestamp, names string, date_x string, score string, "
        "genre string, overview string, crew string, orig_title string, status string, orig_lang string, "
        "budget_x string, revenue string, country string"
    ),
    "upload_files": "file_id bigint, file_name string, uploaded_at timestamp, content string",
    "create_requests": "request_id bigint, received_at timestamp, body string",
    "update_requests": (
        "ordinal bigint, request_id bigint, received_at timestamp, uuid string, "
        "patch array<struct<field: string, value: string>>"
    ),
    "delete_requests": "ordinal bigint, request_id bigint, received_at timestamp, uuid string",
    "lookup_requests": "request_id bigint, received_at timestamp, identifier string",
    "document_imports": (
        "line_id bigint, sent_at timestamp, action string, id string, name string, orig_title string, "
        f"overview string, status string, release_date string, genres array<string>, crew {CREDITS}, "
        "country string, language string, budget string, revenue string, score string, is_deleted string"
    ),
    "search_requests": "request_id bigint, query_text string, page_limit int, page_offset int",
    "filter_requests": (
        "request_id bigint, country string, language string, min_score double, start_date date, "
        "end_date date, page_limit int, page_offset int"
    ),
    "page_requests": "request_id bigint, page int, page_size int",
}
