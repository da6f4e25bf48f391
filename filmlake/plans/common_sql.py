"""Shared SQL fragments for the DuckDB reference queries that define each named query's expected results.

The reference queries run on a single node against views named after the input tables. They favor readability
over performance, using unpartitioned windows and cross joins, and share no logic with the Spark code.
A CTE block is a tuple of common table expressions that includes all of its dependencies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from filmlake.schemas import FILM_FIELDS, LIST_FIELDS, NUMBER_FIELDS, TEXT_FIELDS

CteBlock = tuple[str, ...]

WHITESPACE_CHARS = r"\t-\r\x1c-\x1f\x{85}\p{Z}"
FIELDS = ", ".join(FILM_FIELDS)
EMPTY_CREDITS = "[]::STRUCT(actor_name VARCHAR, character_name VARCHAR)[]"


def build_query(select: str, *blocks: CteBlock) -> str:
    ctes = dict.fromkeys(cte for block in blocks for cte in block)
    return "WITH RECURSIVE " + ",\n".join(ctes) + "\n" + select if ctes else select


def render_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    return separator.join(template.replace("$", name) for name in names)


def strip_whitespace(expr: str) -> str:
    return f"regexp_replace({expr}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+\\z', '', 'g')"


def finite_or_null(expr: str) -> str:
    return f"if(isfinite({expr}), {expr}, NULL)"


def number(expr: str) -> str:
    parsed = finite_or_null(f"try_cast({strip_whitespace(expr)} AS DOUBLE)")
    return rf"if(regexp_full_match({strip_whitespace(expr)}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), {parsed}, NULL)"


def parse_date(expr: str, pattern: str, date_format: str) -> str:
    parsed = f"try_strptime({expr}, '{date_format}')::DATE"
    return f"if(regexp_full_match({expr}, '{pattern}') AND year({parsed}) > 0, {parsed}, NULL)"


def parse_release_date(expr: str) -> str:
    return parse_date(strip_whitespace(expr), r"\d\d?/\d\d?/\d{4}", "%m/%d/%Y")


def parse_iso_date(expr: str) -> str:
    return parse_date(expr, r"\d{4}-\d\d-\d\d", "%Y-%m-%d")


def terms(expr: str) -> str:
    normalized = rf"regexp_replace(lower(coalesce({expr}, '')), '[^\pL\pN{WHITESPACE_CHARS}]', '', 'g')"
    return rf"regexp_extract_all({normalized}, '[\pL\pN]+')"


def pair_credits(tokens: str, last_index: str) -> str:
    """Return SQL that pairs tokens into credits, with actors at the odd positions up to ``last_index``."""
    credit = f"{{'actor_name': {tokens}[i], 'character_name': coalesce({tokens}[i + 1], 'Self')}}"
    return f"[{credit} FOR i IN generate_series(1, {last_index}, 2)]"


def film_uuid(name: str = "name", orig_title: str = "orig_title") -> str:
    key_bytes = (
        f"encode(concat({strip_whitespace(name)}, '|', {strip_whitespace(orig_title)}))"
    )
    digest = f"sha1(unhex('6ba7b8109dad11d180b400c04fd430c8') || {key_bytes})"
    variant = "lower(hex(('0x' || h[17])::INT & 3 | 8))"
    formatted = f"concat_ws('-', h[1:8], h[9:12], '5' || h[14:16], {variant} || h[18:20], h[21:32])"
    return f"[{formatted} FOR h IN [{digest}]][1]"


def normalize_id(expr: str) -> str:
    digits = f"regexp_replace(replace({expr}, 'urn:uuid:', ''), '[{{}}-]', '', 'g')"
    return f"if(regexp_full_match({digits}, '[0-9a-fA-F]{{32}}'), try_cast({digits} AS UUID)::VARCHAR, NULL)"


def clean_field(field: str, expr: str) -> str:
    if field in NUMBER_FIELDS:
        return number(expr)
    if field in LIST_FIELDS:
        return strip_whitespace(f"coalesce(nullif({expr}, 'nan'), '')")
    return strip_whitespace(expr) if field in TEXT_FIELDS else expr


def cleaned_film_columns(get_raw_expr: Callable[[str], str]) -> str:
    """Return the select list for a film's UUID and twelve cleaned fields, reading each via ``get_raw_expr``."""
    fields = ", ".join(
        f"{clean_field(field, get_raw_expr(field))} AS {field}" for field in FILM_FIELDS
    )
    return f"{film_uuid(get_raw_expr('name'), get_raw_expr('orig_title'))} AS uuid, {fields}"


STORED = (
    f"stored AS (SELECT * REPLACE ({render_each(finite_or_null('$') + ' AS $', NUMBER_FIELDS)}) FROM bronze_movies)",
)


def film_ctes(source: str, name: str = "films") -> CteBlock:
    """Return a CTE block that adds a row number, release date and parsed lists to bronze rows."""
    return (
        f"""{name} AS (
            SELECT *, row_number() OVER (ORDER BY seq) AS movie_id,
                {parse_release_date("date_x")} AS released, year(released)::INT AS year,
                regexp_split_to_array(coalesce(genre, ''), ',[{WHITESPACE_CHARS}]+') AS genre_tokens,
                [token FOR token IN genre_tokens IF token <> ''] AS genre_links,
                list_distinct(genre_links) AS genres,
                if(crew <> '', string_split(crew, ', '), []) AS crew_tokens,
                {pair_credits("crew_tokens", "len(crew_tokens)")} AS credits,
                list_distinct([credit.actor_name FOR credit IN credits IF credit.actor_name <> '']) AS actors
            FROM {source})""",
    )


FILMS = STORED + film_ctes("stored")


def gold_ctes(source: str = "films", name: str = "gold") -> CteBlock:
    return (
        f"""{name} AS (
            SELECT 'revenue_by_genre' AS gold_table, genre_name AS group_key,
                coalesce(fsum(revenue), 0) AS amount, count(revenue) AS value_count
            FROM (SELECT unnest(genre_links) AS genre_name, revenue FROM {source}) GROUP BY genre_name
            UNION ALL
            SELECT 'avg_score_by_year', year::VARCHAR, avg(score), count(score)
            FROM {source} WHERE year IS NOT NULL GROUP BY year)""",
    )


# Requires a table or CTE named films.
DOCUMENTS = (
    """collection AS (
        SELECT uuid AS id, coalesce(f.name, '') AS name, coalesce(orig_title, f.name, '') AS orig_title,
            coalesce(overview, '') AS overview, coalesce(status, 'Unknown') AS status,
            coalesce(released::VARCHAR, 'Unknown') AS release_date, genre_tokens AS genres, credits AS crew,
            coalesce(country, '') AS country, coalesce(orig_lang, '') AS language,
            coalesce(budget_x, 0) AS budget, coalesce(revenue, 0) AS revenue, coalesce(score, 0) AS score,
            false AS is_deleted
        FROM films f QUALIFY seq = max(seq) OVER (PARTITION BY uuid))""",
)


def posting_ctes(
    weights: Mapping[str, int], source: str = "collection", *upstream_ctes: str
) -> CteBlock:
    text_exprs = ", ".join(
        "array_to_string(genres, ' ')" if field == "genres" else field
        for field in weights
    )
    return (
        *DOCUMENTS,
        *upstream_ctes,
        f"""field_texts AS (
            SELECT id, unnest({list(weights)}) AS field, unnest({list(weights.values())}) AS weight,
                unnest([{text_exprs}]) AS text
            FROM {source})""",
        f"""postings AS (
            SELECT term, id, field, weight, count(*)::INT AS frequency
            FROM (SELECT id, field, weight, unnest({terms("text")}) AS term FROM field_texts) GROUP BY ALL)""",
    )


POSTINGS = posting_ctes(
    {"name": 5, "overview": 4, "genres": 3, "country": 2, "language": 1}
)
