"""Fixed-point integer vectors. Their sums and distances are exact, so results are deterministic on any cluster."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    col,
    create_map,
    floor,
    lit,
    posexplode,
    size,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    when,
    zip_with,
)

from filmlake.functions.arrays import number_array


def to_fixed_point(vector: Column, scale: int, zero_point: int) -> Column:
    """Quantize each element to ``floor(element * scale) + zero_point``, or null if that does not fit in a long."""

    def quantize(element: Column) -> Column:
        scaled = element.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, try_add(floor(scaled), lit(zero_point)))

    return transform(vector, quantize)


def lookup_by_length(
    vector: Column, values: Mapping[int, Column], data_type: str
) -> Column:
    """Look up a constant of type ``data_type`` by vector length. Return null for lengths not in ``values``."""
    entries = (
        part for length, value in values.items() for part in (lit(length), value)
    )
    return create_map(*entries).cast(f"map<int, {data_type}>")[size(vector)]


def count_and_deviation(df: DataFrame, vector: Column) -> tuple[Column, Column]:
    """Return the count n of vectors with the same length, and the sum of (n * element - S)^2 over the vector.

    Vectors must not contain nulls. S is the total of the element's dimension, so the second column is the squared
    distance from the mean, scaled by n^2. It is null if it overflows a long.
    """
    elements_df = df.select(
        size(vector).alias("length"), posexplode(vector).alias("place", "entry")
    )
    totals_df = elements_df.groupBy("length", "place").agg(
        F.count("*"), F.sum(col("entry").cast("decimal(38, 0)"))
    )
    counts, mean_parts = {}, defaultdict(list)
    for length, _, count, total in sorted(totals_df.collect()):
        counts[length] = lit(count)
        mean_parts[length].append(divmod(int(total), count))

    # Decompose S as n * quotient + remainder, so neither S nor n * element has to fit in a long.
    n = lookup_by_length(vector, counts, "bigint")
    means = {
        length: arrays_zip(*map(number_array, zip(*pairs)))
        for length, pairs in mean_parts.items()
    }

    def squared_deviation(element: Column, mean: Column) -> Column:
        difference = try_subtract(
            try_multiply(n, try_subtract(element, mean["quotient"])), mean["remainder"]
        )
        return try_multiply(difference, difference)

    squares = zip_with(
        vector,
        lookup_by_length(
            vector, means, "array<struct<quotient: long, remainder: long>>"
        ),
        squared_deviation,
    )
    return n, aggregate(
        squares, lit(0).cast("bigint"), lambda acc, square: try_add(acc, square)
    )
