"""Tests for change log replay, checked against a reference that applies requests sequentially."""

from __future__ import annotations

import json
import random
from datetime import timedelta

import pytest

from filmlake.jobs.restore import restore_bronze
from filmlake.plans import changes, changes_sql
from filmlake.schemas import FILM_FIELDS, NUMBER_FIELDS
from tests.support import (
    NOW,
    STORED_AT,
    assert_same_rows,
    make_change_entry,
    make_bronze_row,
    film_id,
    make_df,
    id_for_title,
    make_record,
    run_sql,
    collect_sorted_tuples,
    write_inputs,
)


def create(request_id: int, minute: int, *records: dict) -> dict:
    return {
        "request_id": request_id,
        "received_at": NOW + timedelta(minutes=minute),
        "body": json.dumps(records),
    }


def apply_patch(row: dict, patch: list[dict]) -> None:
    previous_titles = row["name"], row["orig_title"]
    for field_update in patch:
        field = field_update["field"]
        value = field_update["value"]
        row[field] = value and (
            float(value) if field in NUMBER_FIELDS else value.strip()
        )
    if previous_titles != (row["name"], row["orig_title"]):
        row["uuid"] = film_id(row["name"], row["orig_title"])


def reference_replay(
    bronze_movies, create_requests, update_requests, delete_requests
) -> list[dict]:
    """Apply requests sequentially and return the final rows. Assumes valid requests with clean records."""
    change_log = []
    for operation, entries in enumerate(
        (create_requests, update_requests, delete_requests)
    ):
        for entry in entries:
            received_at = min(
                other["received_at"]
                for other in entries
                if other["request_id"] == entry["request_id"]
            )
            change_log.append(
                (
                    received_at,
                    operation,
                    entry["request_id"],
                    entry.get("ordinal"),
                    entry,
                )
            )

    rows = [
        {**row, "origin": "stored", "origin_id": row["seq"], "record_no": 0}
        for row in bronze_movies
    ]
    for _, operation, request_id, _, request in sorted(change_log):
        if operation == 0:
            existing_ids = {row["uuid"] for row in rows}
            for record_no, record in enumerate(json.loads(request["body"]), start=1):
                if (
                    uuid := film_id(record["name"], record["orig_title"])
                ) not in existing_ids:
                    rows.append(
                        dict(
                            record,
                            uuid=uuid,
                            origin="created",
                            origin_id=request_id,
                            record_no=record_no,
                        )
                    )
        elif operation == 1:
            for row in [row for row in rows if row["uuid"] == request["uuid"]]:
                apply_patch(row, request["patch"])
        else:
            rows = [row for row in rows if row["uuid"] != request["uuid"]]
    return [
        {
            key: row[key]
            for key in ("origin", "origin_id", "record_no", "uuid", *FILM_FIELDS)
        }
        for row in rows
    ]


def make_conflicting_change_log(
    seed: int, num_clusters: int = 25
) -> dict[str, list[dict]]:
    """Generate colliding renames, deletes and re-creates within small clusters of titles."""
    rng = random.Random(seed)
    bronze, creates, updates, deletes = [], [], [], []
    for cluster in range(num_clusters):
        names, orig_titles = [f"{cluster}{letter}" for letter in "abc"], ["x", "", None]

        def make_random_id():
            return film_id(rng.choice(names), rng.choice(orig_titles))

        def make_random_record():
            return make_record(
                rng.choice(names),
                orig_title=rng.choice(orig_titles),
                score=float(rng.randrange(99)),
            )

        for _ in range(3):
            stale_id = {"uuid": make_random_id()} if rng.random() < 0.3 else {}
            padded_name = (
                {"name": f" {rng.choice(names)}"} if rng.random() < 0.2 else {}
            )
            bronze.append(
                make_bronze_row(
                    len(bronze), None, **make_random_record() | padded_name | stale_id
                )
            )
        for _ in range(6):
            creates.append(
                create(
                    len(creates),
                    rng.randrange(20),
                    make_random_record(),
                    make_random_record(),
                )
            )
        for _ in range(16):
            choices = {
                "name": names,
                "orig_title": orig_titles,
                "score": ["1", "2", None],
                "status": ["Cut", None],
            }
            fields = {
                field: rng.choice(choices[field])
                for field in rng.sample(list(choices), 2)
            }
            updates.append(
                make_change_entry(
                    len(updates),
                    make_random_id(),
                    len(updates) // 2,
                    rng.randrange(25),
                    **fields,
                )
            )
        for _ in range(3):
            deletes.append(
                make_change_entry(
                    len(deletes), make_random_id(), minute=rng.randrange(20)
                )
            )
    return {
        "bronze_movies": bronze,
        "create_requests": creates,
        "update_requests": updates,
        "delete_requests": deletes,
    }


def test_replay_matches_sequential_reference(spark, tmp_path):
    tables = make_conflicting_change_log(seed=7)
    assert_same_rows(
        changes.replay_change_log(spark, write_inputs(tmp_path, **tables)),
        reference_replay(**tables),
    )


@pytest.mark.parametrize(
    "name", ["resolve_rename_chains", "field_change_history", "update_outcomes"]
)
def test_conflicting_renames_match_reference_sql(spark, tmp_path, name):
    data_dir = write_inputs(tmp_path, **make_conflicting_change_log(seed=8))
    expected = run_sql(getattr(changes_sql, name.upper()), data_dir).to_pylist()
    assert_same_rows(getattr(changes, name)(spark, data_dir), expected)


def test_restore_bronze_keeps_existing_rows_and_appends_new_rows_in_arrival_order(
    spark, lake
):
    backup = [
        make_bronze_row(3, "Kept"),
        make_bronze_row(4, "Patched"),
        make_bronze_row(9, "Returns"),
    ]
    creates = [
        create(1, 9, make_record("Returns", score=1)),
        create(2, 0, make_record("Returns"), make_record("New", studio="N")),
    ]
    updates = [
        make_change_entry(1, id_for_title("Patched"), score="5"),
        make_change_entry(2, id_for_title("New"), score="6", tagline="ignored"),
    ]
    updates += [
        make_change_entry(3, id_for_title("Kept"), score="7"),
        make_change_entry(4, "malformed", request_id=3),
    ]
    restore_bronze(
        lake,
        make_df(spark, "bronze_movies", backup),
        make_df(spark, "create_requests", creates),
        make_df(spark, "update_requests", updates),
        make_df(
            spark,
            "delete_requests",
            [make_change_entry(1, id_for_title("Returns"), minute=5)],
        ),
        refresh=(),
        now=NOW,
    )
    assert collect_sorted_tuples(
        lake.bronze.read(), "seq", "name", "score", "created_at", "updated_at"
    ) == [
        (3, "Kept", 70, STORED_AT, STORED_AT),
        (4, "Patched", 5, STORED_AT, NOW),
        (10, "New", 6, NOW, NOW),
        (11, "Returns", 1, NOW, NOW),
    ]
    assert collect_sorted_tuples(
        lake.read_bronze(["studio"]).dropna(subset="studio"), "name", "studio"
    ) == [("New", "N")]
