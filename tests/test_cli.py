"""End-to-end tests for the CLI, starting from an empty lake."""

from __future__ import annotations

import json

import pytest
from filmlake.cli import main
from tests.support import make_bronze_row, id_for_title, write_rows


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_command(command: str, *args) -> list[dict]:
        main([command, str(tmp_path / "lake"), *map(str, args)])
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


@pytest.mark.parametrize(
    "arguments", ["page --size 101", "search x --limit 0", "filter --offset -1"]
)
def test_rejects_invalid_pagination_arguments(run, arguments):
    with pytest.raises(ValueError, match="must lie between"):
        run(*arguments.split())


def test_search_fields_are_configurable(run, tmp_path):
    films = [make_bronze_row(1, "Alpha"), make_bronze_row(2, "Beta", status="Rumoured")]
    run(
        "init",
        "--adopt",
        write_rows(tmp_path / "stored.parquet", "bronze_movies", films),
    )
    run("refresh", "--fields", "name=2,status=1")
    assert [row["name"] for row in run("search", "rumored")] == ["Beta"]
    (tmp_path / "hide.json").write_text(json.dumps(id_for_title("Beta")))
    assert run("soft-delete", tmp_path / "hide.json") == [{"documents": 1}]
    assert run("search", "rumored", "--hide-deleted") == []
    with pytest.raises(SystemExit):
        run("search", "70", "--fields", "score=1")
