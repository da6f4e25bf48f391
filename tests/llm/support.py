"""Edge-case texts, helpers and pure-Python reference implementations shared by the operator tests."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two  Words ",
    "It's İstanbul, ΟΔΟΣ and Straße. Cafe\u0301 \u0301x no\u00a0break\x1cfile\u2028line",
    "日本語のテキスト 😀😀 \ufeff ▁mark\x00nul <|endoftext|> <s>",
    "a" * 5000,
    " ".join(f"Word{number % 997}." for number in range(40_000)),
]


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal or output columns."""
    return df.withColumns(
        {name: lit("clash") for name in ("id", "row", "root", "first", "_salt", *names)}
    )


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))
