"""Tests for reading landing directory uploads, each with its own schema. All malformed files are synthetic."""

from __future__ import annotations

import csv
import io
import json
import os
import random
import re

import pytest

from filmlake.jobs import load
from filmlake.operators.extras import extra_cells, extra_keys
from filmlake.sources import requests
from filmlake.streaming.landing import LandingStream
from tests.support import make_df, make_record, values


def make_uploads_df(spark, files: list[tuple[str, str]]):
    rows = [
        {"file_id": file_id, "file_name": name, "content": text}
        for file_id, (name, text) in enumerate(files)
    ]
    return make_df(spark, "upload_files", rows)


def test_6000_extra_columns_load_alongside_regular_files_via_batch_request_and_restarted_stream(
    spark, lake, tmp_path
):
    extra_fields = {f"key {i}": str(i) for i in range(6_000)}
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "1__wide.csv").write_text(
        f"name,date,{','.join(extra_fields)}\nBatch,,{','.join(extra_fields.values())}\n"
    )
    (landing_dir / "2__good.csv").write_text("name,date\nGood,\n")
    assert load.load_files(lake, str(landing_dir), refresh=()).count == 2
    assert (
        load.create_records(
            lake,
            requests.create_request(spark, make_record("Request", **extra_fields)),
            refresh=(),
        ).count
        == 1
    )
    for file_id, film in enumerate(
        [make_record("Stream", **extra_fields), make_record("Later")], start=3
    ):
        (landing_dir / f"{file_id}__film.json").write_text(json.dumps(film))
        LandingStream(lake, str(landing_dir), refresh=()).run()

    assert (
        extra_cells(lake.bronze.read()).count()
        == 3 * 6_000
        == 3 * extra_keys(lake.bronze.read()).count()
    )
    assert (
        len(lake.read_bronze().columns) == 17
        and len(lake.read_bronze(extra_fields).columns) == 17 + 6_000
    )
    assert values(lake.read_bronze(["key 5999"]), "key 5999", by="seq") == [
        "5999",
        None,
        "5999",
        "5999",
        None,
    ]
