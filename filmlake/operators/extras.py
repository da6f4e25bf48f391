"""Handle source columns that are not part of the film schema.

Bronze stores them in a single string map, ``extras``, so an upload cannot widen the table, however many keys it has.
Readers can expand selected keys into columns and access the rest through the map.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnotnull, lit, map_from_arrays


def _quote_identifier(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def as_extras(columns: Sequence[str]) -> Column:
    """Pack the given columns into a map from column name to string value."""
    values = array(*(col(_quote_identifier(name)).cast("string") for name in columns))
    return map_from_arrays(array(*map(lit, columns)), values).cast(
        "map<string, string>"
    )


def extra_cells(bronze: DataFrame) -> DataFrame:
    """Explode ``extras`` into (seq, uuid, column_name, cell) rows, dropping null values."""
    extras = (
        col("extras")
        if "extras" in bronze.columns
        else lit(None).cast("map<string, string>")
    )
    return bronze.select(
        "seq", "uuid", explode(extras).alias("column_name", "cell")
    ).filter(isnotnull("cell"))


def extra_keys(bronze: DataFrame) -> DataFrame:
    """Count the ``rows`` with a non-null value for each extra ``column_name``, omitting all-null keys."""
    return extra_cells(bronze).groupBy("column_name").agg(F.count("*").alias("rows"))


def expand_extras(bronze: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Add a string column for each of the given ``extras`` keys, null where a row lacks the key."""
    columns = column_names(keys, bronze.columns)
    extras = (
        "extras" if "extras" in bronze.columns else "CAST(NULL AS map<string, string>)"
    )
    # Hex encoding makes any key a safe SQL literal, so all columns can be selected in one JVM call.
    value_exprs = (f"{extras}[string(X'{key.encode().hex()}')]" for key in columns)
    return bronze.selectExpr("*", *value_exprs).toDF(*bronze.columns, *columns.values())


def column_names(
    keys: Iterable[str], existing_columns: Iterable[str]
) -> dict[str, str]:
    """Map each key to a unique column name, preserving the source name where possible.

    Spark column names are case-insensitive, so a colliding key gets a suffix: ``Score`` becomes ``Score#2``.
    """
    columns = {}
    used_names = {"", *(column.casefold() for column in existing_columns)}
    for key in keys:
        candidates = chain([key], (f"{key}#{suffix}" for suffix in count(2)))
        columns[key] = next(
            name for name in candidates if name.casefold() not in used_names
        )
        used_names.add(columns[key].casefold())
    return columns
