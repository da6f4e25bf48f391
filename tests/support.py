"""Test helpers for building small input tables and comparing results."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta, timezone
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from filmlake import Lake, schemas
from filmlake.operators import gold, star
from filmlake.search.documents import build_documents
from filmlake.search.postings import build_postings

Row = Mapping[str, Any]

STORED_AT = datetime(2024, 6, 1, tzinfo=timezone.utc)
NOW = datetime(2025, 1, 15, tzinfo=timezone.utc)
NBSP = "\N{NO-BREAK SPACE}"


def film_id(name: str | None, orig_title: str | None) -> str:
    return str(
        uuid.uuid5(
            uuid.NAMESPACE_DNS,
            "|".join((title or "").strip() for title in (name, orig_title)),
        )
    )


def id_for_title(title: str) -> str:
    return film_id(title, title)


def make_record(title: str | None, **fields: Any) -> dict[str, Any]:
    """Build a film record with defaults for all twelve fields, using ``title`` as both name and original title."""
    defaults = {
        "name": title,
        "date_x": "3/2/2023",
        "score": 70.0,
        "genre": "Drama",
        "overview": "A quiet year",
        "crew": "Ann, Hero",
        "orig_title": title,
        "status": "Released",
        "orig_lang": "English",
        "budget_x": 100.0,
        "revenue": 300.0,
        "country": "AU",
    }
    return defaults | fields


def make_bronze_row(seq: int, title: str | None, **fields: Any) -> dict[str, Any]:
    """Build a bronze row, deriving ``uuid`` from its titles unless ``fields`` overrides it."""
    row = make_record(title, **fields)
    timestamps = {"created_at": STORED_AT, "updated_at": STORED_AT}
    return {
        "seq": seq,
        "uuid": film_id(row["name"], row["orig_title"]),
        **timestamps,
        **row,
    }


def make_raw_row(
    row_id: int,
    batch_id: int,
    title: str | None,
    sent_at: datetime | None = NOW,
    **fields: Any,
) -> dict:
    raw_fields = {
        key: None if value is None else str(value)
        for key, value in make_record(title, **fields).items()
    }
    return {
        "row_id": row_id,
        "batch_id": batch_id,
        "sent_at": sent_at,
        "names": raw_fields.pop("name"),
        **raw_fields,
    }


def make_change_entry(
    ordinal: int,
    target_id: str | None,
    request_id: int | None = None,
    minute: int = 0,
    **fields: Any,
) -> dict:
    """Build an update entry that sets ``fields``, or a delete entry. ``request_id`` defaults to ``ordinal``."""
    return {
        "ordinal": ordinal,
        "request_id": ordinal if request_id is None else request_id,
        "received_at": NOW + timedelta(minutes=minute),
        "uuid": target_id,
        "patch": [{"field": field, "value": value} for field, value in fields.items()],
    }


def _arrow_table(schema_spec: str, rows: Iterable[Row]) -> pa.Table:
    schema = to_arrow_schema(
        StructType.fromDDL(schemas.INPUTS.get(schema_spec, schema_spec))
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, schema_spec: str, rows: Iterable[Row]) -> DataFrame:
    """Create a DataFrame. ``schema_spec`` is a DDL string or an input table name; missing keys become null."""
    return spark.createDataFrame(_arrow_table(schema_spec, rows))


def write_rows(path: Path, schema_spec: str, rows: Iterable[Row]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_arrow_table(schema_spec, rows), path)
    return str(path)


def write_inputs(folder: Path, **tables: Iterable[Row]) -> str:
    """Write every input table to ``folder`` as Parquet. Tables not given in ``tables`` are written empty."""
    for name in schemas.INPUTS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for name in schemas.INPUTS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def collect_rows(df: DataFrame) -> list[dict[str, Any]]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted by those columns."""
    return [
        tuple(row.values())
        for row in collect_rows(
            df.select(*columns).coalesce(1).sortWithinPartitions(*columns)
        )
    ]


def values(df: DataFrame, column: str, by: str | None = None) -> list[Any]:
    return [row[-1] for row in collect_sorted_tuples(df, *filter(None, (by, column)))]


def _sort_key(row: Row) -> tuple:
    row_values = [
        row[name].timestamp() if isinstance(row[name], datetime) else row[name]
        for name in sorted(row)
    ]
    non_float_key = [
        "" if isinstance(value, float) else repr(value) for value in row_values
    ]
    return non_float_key, [value for value in row_values if isinstance(value, float)]


def _values_match(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | Iterable[Row], expected: DataFrame | Iterable[Row]
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert row.keys() == expected_row.keys()
        diffs = {
            name: (row[name], expected_row[name])
            for name in row
            if not _values_match(row[name], expected_row[name])
        }
        assert (
            not diffs
        ), f"(got, expected) = {diffs} in {row}; {len(actual)}/{len(expected)} rows"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_index_is_current(lake: Lake) -> None:
    documents_df = build_documents(lake.bronze.read())
    assert_same_rows(lake.index.documents.read(), documents_df)
    assert_same_rows(lake.index.postings.read(), build_postings(documents_df))


def assert_gold_is_current(lake: Lake) -> None:
    assert_same_rows(
        gold.stack_tables(lake.read_gold()),
        gold.stack_tables(
            gold.gold_tables(gold.compute_bronze_totals(lake.bronze.read()))
        ),
    )


def assert_silver_is_current(lake: Lake) -> None:
    builder = star.StarBuilder(lake.bronze.read())
    tables = builder.dimensions(*star.DIMENSIONS) | {
        "dim_role": star.dim_role(lake.spark)
    }
    tables |= {name: build(builder, tables) for name, build in star.FILM_TABLES.items()}
    for name, actual_df in lake.read_silver().items():
        assert_same_rows(actual_df, tables[name])


def assert_layers_are_current(lake: Lake) -> None:
    """Assert that every derived table matches a full rebuild from bronze."""
    assert_index_is_current(lake)
    assert_gold_is_current(lake)
    assert_silver_is_current(lake)
