"""Helpers for array column expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, lit, split, transform


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, making Spark evaluate ``value`` once instead of once per array element."""
    return transform(array(value), func)[0]


def literal_string_array(values: Iterable[str]) -> Column:
    """Build a constant array from one or more comma-free strings, using a single literal in the query plan."""
    return split(lit(",".join(values)), ",")


def number_array(numbers: Sequence[int] | Sequence[float]) -> Column:
    """Build a constant array of bigints or doubles using `literal_string_array`."""
    return literal_string_array(map(repr, numbers)).cast(
        "array<double>" if isinstance(numbers[0], float) else "array<bigint>"
    )
