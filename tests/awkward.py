"""Small input tables covering edge cases. All data, including the malformed files, is synthetic."""

from __future__ import annotations

import json
from datetime import date, timedelta

from tests.support import (
    NBSP,
    NOW,
    make_change_entry,
    make_bronze_row,
    film_id,
    id_for_title,
    make_raw_row,
    make_record,
)

STALE_ID = "0f0f0f0f-0000-4000-8000-00000000000a"
UNKNOWN_ID = "12345678-1234-4234-8234-123456789abc"
ALPHA = id_for_title("Alpha")
BETA = film_id("Beta", "Beta Orig")
GAMMA = id_for_title("Gamma")
DELTA = id_for_title("Delta")
NULL_RECORD = dict.fromkeys(make_record(None))
CAST = "Ann, a, Bob, b, Cy, c, Dee, d"

BRONZE = [
    make_bronze_row(
        -4,
        "Alpha",
        date_x="03/02/2023 ",
        genre="Drama, Action",
        crew="Ann, Hero, Bob, Villain",
        overview="A boxer",
    ),
    make_bronze_row(
        2,
        "Beta",
        orig_title="Beta Orig",
        date_x="1/5/2023",
        genre=f"Action,{NBSP}Comedy",
        crew="Ann, Lead, Cy",
    ),
    make_bronze_row(
        3,
        "Gamma",
        date_x="2022-12-15",
        crew=None,
        country=None,
        overview="Alpha wolves, at HOME; at home!",
    ),
    make_bronze_row(
        7,
        "Delta",
        date_x="12/15/2022",
        score=None,
        genre=None,
        crew="Dee Jr., Boss",
        revenue=-7.25,
        country="NA",
    ),
    make_bronze_row(
        8,
        "Alpha",
        score=90.0,
        crew="Bob, Coach",
        revenue=500.1,
        country="US",
        overview="Two boxers open a bakery",
    ),
    make_bronze_row(
        9,
        "Étoile",
        orig_title="星",
        date_x="02/30/2021",
        genre="Féerie",
        crew="Eve, Smith, Jr., Fay",
        revenue=None,
    ),
    make_bronze_row(10, None, **NULL_RECORD),
    make_bronze_row(
        11,
        "",
        orig_title=None,
        genre="A, , B,C, A",
        crew=", , x,y, ",
        country="",
        orig_lang="",
        date_x="1/1/0001",
    ),
    make_bronze_row(
        12,
        " gamma! ",
        uuid=STALE_ID,
        date_x="12/15/2022",
        genre="nan",
        crew=" nan ",
        status=None,
        budget_x=0.0,
    ),
    make_bronze_row(
        13,
        "Other",
        uuid=STALE_ID,
        revenue=float("nan"),
        score=float("inf"),
        date_x="1/1/0000",
    ),
    make_bronze_row(
        14,
        "GAMMA",
        date_x="12/15/2022",
        overview="Mock-Epic 47 🌙 naïve İz ß",
        orig_lang="Spanish, Castilian",
    ),
    make_bronze_row(15, "Twin", crew=CAST, date_x="10/10/1582"),
    make_bronze_row(16, "Twin", crew=CAST, date_x="10/10/1582"),
    make_bronze_row(
        17,
        "Twin II",
        crew=CAST + ", Ann, again",
        date_x="12/31/9999",
        genre="Drama, Drama, drama",
    ),
    make_bronze_row(
        2**40, "Twin III", crew="Ann, a, Bob, b, Cy, c, Eve, e", revenue=100.0
    ),
]

RAW = [
    make_raw_row(
        1,
        5,
        f" New{NBSP}",
        score="7d",
        revenue=" 1e3\n",
        budget_x="-.5",
        genre="nan",
        crew=None,
    ),
    make_raw_row(
        2,
        4,
        "New",
        NOW - timedelta(days=3),
        score="NaN",
        revenue="1,000",
        genre="Western, Drama",
    ),
    make_raw_row(
        2,
        4,
        "New",
        NOW - timedelta(days=3),
        score="NaN",
        revenue="1,000",
        genre="Western, Drama",
    ),
    make_raw_row(
        3,
        4,
        "New",
        NOW + timedelta(minutes=59),
        revenue="1e999",
        crew="Zed, Lead, Ann",
        country="\x1fZZ",
    ),
    make_raw_row(4, 4, "new", None, date_x=" 2/29/2024 ", orig_lang=None),
    make_raw_row(6, 1, "Alpha", NOW + timedelta(hours=1)),
    make_raw_row(7, 9, "Beta", budget_x="5.", date_x="2/29/2023"),
    make_raw_row(9, 9, None, **NULL_RECORD),
]

HEADER = "names,date_x,revenue"
UPLOAD_FILES = {
    "plain.csv": f"{HEADER},studio\nOne,1/1/2020,5,North\nOne,1/2/2020,6,\nShort\n",
    "QUOTED.CSV": '\N{BYTE ORDER MARK}date,name,names,name\r\n\r\n1/1/2020,"a ""b"",\r\nc\\",x,y\r\n"",NA,,\r\n',
    "clash.csv": "release_date,date_x,names,Score,Studio,_seq,a.`b`,uuid,file_id,\n1/1/2021,,Two,1,2,3,4,5,6,7",
    "csv": f"{HEADER}\nOne,1/1/2020,5\n \n",
    "long.csv": f"{HEADER}\nThree,1/1/2020,5,6\n",
    "cut.csv": f'{HEADER}\n"Three,1/1',
    "header only.csv": f"{HEADER}\n\n",
    "empty.csv": "",
    "undated.csv": "names,Date\nThree,1/1/2020\n",
    "100% + ../sélection: *?.json": json.dumps(
        make_record("Four", runtime=95, studio=None, score="7", revenue=1.5e3)
    ),
    "uneven.json": json.dumps(
        [{"names": 1984}, {"name": None, "names": "Five", "date": ""}, {}], indent=2
    ),
    "known.json": json.dumps([make_record("Alpha")]),
    "lines.json": json.dumps(make_record("Six"))
    + "\n"
    + json.dumps(make_record("Seven")),
    "trailing.json": json.dumps([make_record("Six")]) + "]",
    "mixed.json": json.dumps([make_record("Six"), None]),
    "none.json": " [ ] ",
    "empty.json": "",
    "_hidden.csv._COPYING_": f"{HEADER}\nEight,1/1/2020,5\n",
    "": "",
}

BROKEN_JSON = [
    "",
    "null",
    "3",
    '"{}"',
    "[3]",
    '["{}"]',
    "[{}, null]",
    "[[{}]]",
    "{}\n{}",
    "{},{}",
    "{} x",
    "[{} {}]",
]
BROKEN_JSON += [
    "[{}]]",
    "[{},]",
    '{}],[{"seal":""}]]',
    "{'a': 1}",
    '{"a": "cut',
    '{"a": 1',
    "{}}",
    "}{",
    "[{}",
]
BROKEN_JSON += [
    '{"a": nan}',
    '{"a": +INF}',
    '{"a": "\\q"}',
    '{"a": [1}',
    '{"a": 1,}',
    "[,{}]",
    "\N{BYTE ORDER MARK}{}",
]

REQUEST_BODIES = [
    json.dumps(
        [
            make_record("Made", score="bad", extra=1),
            make_record(" Made", revenue=None, genre=None),
            make_record("Alpha"),
        ]
    ),
    json.dumps(make_record("Made", revenue=1)),
    json.dumps(
        {
            key.replace("name", "names"): value
            for key, value in make_record("Aliased").items()
        }
    ),
    json.dumps([make_record("Refused"), {"name": "x", "release_date": "1/1/2020"}, {}]),
    json.dumps(make_record("Delta", score=1)),
    "[]",
    "[1]",
    '"text"',
    '{"name": "cut',
    None,
]


def _make_patch(*elements) -> dict:
    return {
        "patch": [
            element and {"field": element[0], "value": element[1]}
            for element in elements
        ]
    }


UPDATES = [
    make_change_entry(1, BETA.upper(), score="55"),
    make_change_entry(2, "{" + BETA + "}", score=None, genre=None),
    make_change_entry(3, "urn:uuid:" + GAMMA, names=" Omega "),
    make_change_entry(4, film_id("Omega", "Gamma"), minute=1, orig_title="Omega"),
    make_change_entry(
        5, id_for_title("Omega"), minute=2, name="Gamma", orig_title="Gamma"
    ),
    make_change_entry(6, ALPHA, request_id=6, score="70"),
    make_change_entry(7, UNKNOWN_ID, request_id=6, tagline="harmless"),
    make_change_entry(8, DELTA.replace("-", ""), name="Alpha", orig_title="Alpha"),
    make_change_entry(9, STALE_ID, name="Other"),
    make_change_entry(10, ALPHA, request_id=10, status="Rejected with the next"),
    make_change_entry(11, BETA, request_id=10, Score="1"),
    make_change_entry(12, f" {ALPHA}", score="1"),
    make_change_entry(13, None, score="1"),
    make_change_entry(14, id_for_title("Twin"))
    | _make_patch(
        None, ("name", "Twin"), ("names", "Ignored"), ("score", "1"), ("score", "70")
    ),
    make_change_entry(15, id_for_title("Twin II")) | {"patch": None},
    make_change_entry(16, id_for_title("Twin III")) | _make_patch((None, "x")),
    make_change_entry(17, id_for_title("GAMMA"), minute=-5, revenue="1"),
    make_change_entry(18, id_for_title("GAMMA"), minute=-9, revenue="300"),
]

DELETES = [
    make_change_entry(1, id_for_title("Twin").upper()),
    make_change_entry(2, id_for_title("Twin"), request_id=1),
    make_change_entry(3, UNKNOWN_ID),
    make_change_entry(4, BETA, request_id=4),
    make_change_entry(5, "not an id", request_id=4),
    make_change_entry(6, None),
    make_change_entry(7, id_for_title("Aliased"), minute=9),
]


def _make_import_line(
    line_id: int, action: str | None, target_id: str | None, **fields
) -> dict:
    sent_at = None if line_id == 2 else NOW - timedelta(hours=line_id)
    return {
        "line_id": line_id,
        "sent_at": sent_at,
        "action": action,
        "id": target_id,
        **fields,
    }


IMPORTS = [
    _make_import_line(
        1, "update", ALPHA, name="", genres=[], score="bad", is_deleted=" TRUE "
    ),
    _make_import_line(2, "update", "new", name="Too early"),
    _make_import_line(
        3,
        "upsert",
        "new",
        genres=["Noir", None],
        crew=[None, {"actor_name": "Ann"}],
        budget="",
    ),
    _make_import_line(
        3,
        "upsert",
        "new",
        genres=["Noir", None],
        crew=[None, {"actor_name": "Ann"}],
        budget="",
    ),
    _make_import_line(4, "update", "new", overview="In time", revenue="1e2"),
    _make_import_line(5, "delete", BETA),
    _make_import_line(6, "update", BETA, name="Gone"),
    _make_import_line(7, "delete", GAMMA),
    _make_import_line(
        8, "upsert", GAMMA, name="Back", release_date="2019-02-30", is_deleted="maybe"
    ),
    _make_import_line(9, "upsert", "", name="No id"),
    _make_import_line(10, "upsert", None, name="No id"),
    _make_import_line(11, "UPSERT", DELTA),
    _make_import_line(12, None, DELTA),
    _make_import_line(13, "delete", DELTA.upper()),
]

QUERIES = [
    "alpha",
    "boxer",
    "bakary",
    "drama home",
    " * ",
    "**",
    "",
    None,
    "a",
    "QUIET quiet",
    "etoile",
    "mock-epik",
]
PAGING = [(None, None), (2, 3), (1, 0), (0, 0), (5, -1), (2**31 - 1, 0), (3, 2**31 - 1)]
FILTERS = [
    {},
    {"country": "AU", "language": "English"},
    {"country": "au"},
    {"language": ""},
    {"min_score": 70.0},
    {"start_date": date(2022, 12, 15), "end_date": date(2023, 1, 5)},
    {"start_date": date(2023, 1, 5), "end_date": date(2022, 12, 15)},
]
PAGES = [
    (None, None),
    (2, 4),
    (4, 4),
    (5, 4),
    (0, 4),
    (1, 0),
    (1, 101),
    (2**31 - 1, 100),
]
IDENTIFIERS = [
    ALPHA,
    ALPHA,
    ALPHA.upper(),
    STALE_ID,
    UNKNOWN_ID,
    "Alpha",
    "alpha",
    " gamma! ",
    "",
    None,
    ALPHA[:-1],
]


def _numbered(rows) -> list[dict]:
    return [
        {"request_id": request_id, "received_at": NOW, **row}
        for request_id, row in enumerate(rows, start=1)
    ]


def _with_paging_cases(rows) -> list[dict]:
    return _numbered(
        row | {"page_limit": limit, "page_offset": offset}
        for row in rows
        for limit, offset in PAGING
    )


TABLES = {
    "bronze_movies": BRONZE,
    "raw_movies": RAW,
    "upload_files": [
        {
            "file_id": 3 * index - 3,
            "file_name": name,
            "uploaded_at": NOW,
            "content": content,
        }
        for index, (name, content) in enumerate(
            [*UPLOAD_FILES.items(), ("plain.csv", UPLOAD_FILES["plain.csv"])]
        )
    ],
    "create_requests": _numbered({"body": body} for body in REQUEST_BODIES),
    "update_requests": UPDATES,
    "delete_requests": DELETES,
    "lookup_requests": _numbered(
        {"identifier": identifier} for identifier in IDENTIFIERS
    ),
    "document_imports": IMPORTS,
    "search_requests": _with_paging_cases({"query_text": text} for text in QUERIES),
    "filter_requests": _with_paging_cases(FILTERS),
    "page_requests": _numbered(
        {"page": page, "page_size": size} for page, size in PAGES
    ),
}
