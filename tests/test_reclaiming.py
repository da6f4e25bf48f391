"""Tests for listing and vacuuming superseded data files."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest

from filmlake import Lake
from filmlake.jobs.refresh import GOLD
from filmlake.sources import filesystem, requests
from tests.support import values


def data_files(directory: str | Path) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))


def referenced_files(lake: Lake) -> set[Path]:
    scans = (table.read() for table in lake.tables().values())
    return {
        Path(file.removeprefix("file:"))
        for scan in scans
        for file in filesystem.input_files(scan)
    }


def test_repeated_overwrites_retain_only_current_and_previous_versions(spark, tmp_path):
    table = Lake(spark, str(tmp_path), keep_editions=1).side_table(
        "state", "id long", key="id"
    )
    for step in range(6):
        previous_snapshot = table.read()
        table.replace(spark.range(step, step + 1, numPartitions=1))
    assert len(data_files(tmp_path)) == 2 == len(list((tmp_path / "state").iterdir()))
    assert (values(previous_snapshot, "id"), values(table.read(), "id")) == ([4], [5])
