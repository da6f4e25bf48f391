"""Ranking, running aggregates and pagination over groups that are too large for one task.

A plain window sorts each group in a single task. Here the sort order is split into consecutive ranges. Windows run
within each range, and a second, small window over one summary row per range carries the result across ranges.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    try_element_at,
    when,
)

from filmlake.functions.arrays import bind, number_array, literal_string_array
from filmlake.runtime import materialize, partition_count

# Ranges are hash-partitioned; several ranges per partition even out the collisions.
RANGES_PER_PARTITION = 4
# Each range adds a bound and a few sums to the query plan as literals, so the number of ranges is capped.
MAX_RANGES = 2**16
# Above this many ranges, merging an accurate quantile sketch from every task is slow, so bounds come from a sample.
_SKETCHED_RANGES = 1_024
_SAMPLES_PER_RANGE = 50
# monotonically_increasing_id() stores the position within a partition in its lower 33 bits.
_POSITION_BITS = 33
# Maximum number of terms in a range filter. Beyond this, ranges are merged across the narrowest gaps.
_FILTER_TERMS = 32
# Maximum number of 64-bit words in a rank bitmap. Their bit counts are summed in blocks of 2**10 words.
_MOST_BITMAP_WORDS, _BITMAP_PART_BITS = 2**20, 10


def range_count(spark: SparkSession) -> int:
    """Return the number of ranges to split a sort order into. It scales with cluster size, not data size."""
    return min(RANGES_PER_PARTITION * partition_count(spark), MAX_RANGES)


def quantile_bounds(
    rows: DataFrame, column: Column | str, num_ranges: int | None = None
) -> list[int | float]:
    """Compute sorted bounds that split a numeric column into ranges of roughly equal size.

    The bounds affect only load balancing, never the results.
    """
    num_ranges = num_ranges or range_count(rows.sparkSession)
    values = rows.select(column).toDF("value")
    if num_ranges > _SKETCHED_RANGES:
        sample_size = _SAMPLES_PER_RANGE * num_ranges
        values = values.sample(
            sample_size / max(values.count(), sample_size), seed=0
        ).repartition(1)
    probabilities = number_array([index / num_ranges for index in range(1, num_ranges)])
    bounds = values.agg(
        percentile_approx("value", probabilities, max(4 * num_ranges, 100))
    ).first()[0]
    return sorted(set(bounds or []))


def range_of(value: Column, bounds: Sequence[int | float] | Sequence[str]) -> Column:
    """Find the range index by binary search: the number of sorted ``bounds`` below ``value``, or 0 for null."""
    if not bounds:
        return lit(0)
    if isinstance(bounds[0], str):
        # Hex-encoded strings keep their sort order and contain no commas.
        bounds_array = literal_string_array(
            bound.encode().hex().upper() for bound in bounds
        )
        return bind(
            F.hex(value),
            lambda hex_value: _search(hex_value, bounds_array, len(bounds)),
        )
    return _search(value, number_array(bounds), len(bounds))


def _search(value: Column, bounds_array: Column, size: int) -> Column:
    def advance(index: Column, stride: Column) -> Column:
        next_index = index + stride
        return when(
            try_element_at(bounds_array, next_index) < value, next_index
        ).otherwise(index)

    strides = number_array([1 << power for power in reversed(range(size.bit_length()))])
    return aggregate(strides.cast("array<int>"), lit(0), advance)


def covering_range_filter(
    column: str, bounds: Sequence[int], ranges: Iterable[int]
) -> Column:
    """Build a Parquet pushdown filter that fully covers the given `range_of` ranges and may include others."""
    if not (ranges := sorted(ranges)):
        return lit(False)
    gaps = sorted(
        (gap for gap in pairwise(ranges) if gap[1] > gap[0] + 1),
        key=lambda gap: gap[0] - gap[1],
    )
    endpoints = sorted(
        [
            ranges[0],
            *(end for gap in gaps[: _FILTER_TERMS - 1] for end in gap),
            ranges[-1],
        ]
    )

    def interval_predicate(first: int, last: int) -> str:
        lower_sql = f"{column} > {bounds[first - 1]}" if first else "true"
        return (
            f"{lower_sql} AND {column} <= {bounds[last]}"
            if last < len(bounds)
            else lower_sql
        )

    return expr(" OR ".join(map(interval_predicate, endpoints[::2], endpoints[1::2])))


def balanced_ranges(rows: DataFrame, column: str) -> Column:
    """Return a range index that increases with a numeric ``column`` and splits ``rows`` roughly evenly."""
    return range_of(col(column), quantile_bounds(rows, column))


def prefix_sums_by_part(
    rows: DataFrame, part: Column, /, **weights: Column
) -> dict[str, list[int]]:
    """Return each weight's exclusive prefix sums over the zero-based ``part`` index, followed by its total.

    One row per part is collected to the driver, so the parts must be ranges or partitions.
    """
    sums = rows.groupBy(part).agg(
        *(F.sum(weight).alias(name) for name, weight in weights.items())
    )
    sums_by_part = {row[0]: row.asDict() for row in sums.collect()}
    ordered_sums = [
        sums_by_part.get(index, {})
        for index in range(max(sums_by_part, default=-1) + 1)
    ]
    return {
        name: [0, *accumulate(part_sums.get(name, 0) for part_sums in ordered_sums)]
        for name in weights
    }


class ArrivalOrder:
    """Consecutive row numbers across a whole table, ordered by its unique ``seq``.

    Select `range` along with the required columns, then add `position` or `sum_before`. The
    ``weights`` are non-null numbers per row, such as the length of an array.
    """

    def __init__(self, rows: DataFrame, **weights: Column):
        self._rows = rows
        self._weights = {"rows": lit(1), **weights}
        self._before: dict[str, list[int]] = {}
        self._bounds = quantile_bounds(rows, "seq")
        self.range = range_of(col("seq"), self._bounds).alias("range")

    def in_ranges(self, ranges: Iterable[int]) -> Column:
        return covering_range_filter("seq", self._bounds, ranges)

    def measure(self, *weights: str) -> dict[str, list[int]]:
        """Compute and cache `prefix_sums_by_part` over the ranges, for ``rows`` and the named weights."""
        missing = {
            name: self._weights[name]
            for name in ("rows", *weights)
            if name not in self._before
        }
        if missing:
            self._before |= prefix_sums_by_part(self._rows, self.range, **missing)
        return self._before

    def position(self) -> Column:
        """Return the one-based row number. It remains correct if entire ranges are filtered out first."""
        local_rank = row_number().over(Window.partitionBy("range").orderBy("seq"))
        return get(number_array(self.measure()["rows"]), "range") + local_rank

    def sum_before(self, weight: str) -> Column:
        """Return the sum of the named weight over all preceding rows."""
        local_sum = F.sum(self._weights[weight]).over(
            _preceding_window(["range"], ["seq"], asc)
        )
        return get(number_array(self.measure(weight)[weight]), "range") + coalesce(
            local_sum, lit(0)
        )


def bitmap_rank(rows: DataFrame, column: str) -> Column | None:
    """Build an expression for each row's one-based rank by an integer ``column``, without shuffling the rows.

    A bitmap has one bit set per value, and a rank is the number of set bits up to and including the row's own. Returns
    None if the values are too sparse for a bounded bitmap, or include duplicates or nulls; such rows must be sorted.
    """
    count, non_nulls, min_val, max_val = rows.agg(
        F.count("*"), F.count(column), F.min(column), F.max(column)
    ).first()
    if non_nulls < count or not isinstance(min_val, int):
        return None
    if (num_words := (max_val - min_val) // 64 + 1) > min(count, _MOST_BITMAP_WORDS):
        return None
    offset = col(column).cast("bigint") - min_val
    word_index = shiftright(offset, 6).cast("int")
    bit_index = offset.bitwiseAND(63).cast("int")

    zero_words = rows.sparkSession.range(num_words, numPartitions=1).select(
        col("id").cast("int"), lit(0)
    )
    masks = rows.select(
        word_index, call_function("shiftleft", lit(1).cast("bigint"), bit_index)
    ).union(zero_words)
    words = materialize(
        masks.toDF("word", "bits").groupBy("word").agg(bit_or("bits").alias("bits"))
    )
    block = shiftright("word", _BITMAP_PART_BITS)
    popcount = bit_count("bits")
    prefix_sums = prefix_sums_by_part(words, block, marks=popcount)["marks"]
    if prefix_sums[-1] != count:
        return None

    cumsum = get(number_array(prefix_sums), block) + F.sum(popcount).over(
        Window.partitionBy(block).orderBy("word")
    )
    entries = words.select(
        struct("word", "bits", (cumsum - popcount).cast("int").alias("before")).alias(
            "entry"
        )
    )
    sorted_entries = sort_array(collect_list("entry"))
    bitmap = materialize(
        entries.agg(
            sorted_entries["bits"].alias("bits"),
            sorted_entries["before"].alias("before"),
        )
    )
    word_bits, rank_offset = (
        get(bitmap.select(name).scalar(), word_index) for name in bitmap.columns
    )
    return (
        rank_offset + bit_count(call_function("shiftleft", word_bits, 63 - bit_index))
    ).cast("bigint")


def number_rows(
    rows: DataFrame, order_by: Sequence[str], name: str, after: int = 0
) -> tuple[DataFrame, int]:
    """Number rows from ``after + 1`` by ``order_by`` columns of any type, and return them with their count.

    Rows are deduplicated on ``order_by``. The sorted rows are materialized before
    they are counted, so the numbers cannot change on a retry.
    """
    ordered = (
        rows.repartitionByRange(*order_by)
        .dropDuplicates(list(order_by))
        .sortWithinPartitions(*order_by)
    )
    with_ids = materialize(ordered.withColumn(name, monotonically_increasing_id()))
    partition_id = shiftright(name, _POSITION_BITS).cast("int")
    offsets = prefix_sums_by_part(with_ids, partition_id, rows=lit(1))["rows"]
    position = col(name).bitwiseAND((1 << _POSITION_BITS) - 1)
    return (
        with_ids.withColumn(
            name, get(number_array(offsets), partition_id) + position + (after + 1)
        ),
        offsets[-1],
    )


@dataclass(frozen=True)
class Ordering:
    """A sort order within each ``group``: by the ``ranges`` columns, then by the ``by`` columns.

    Group and range columns must not be null. Every method reads its input twice, so materialize inputs
    that are expensive to compute.
    """

    group: Sequence[str]
    ranges: Sequence[str]
    by: Sequence[str]

    def rank(self, rows: DataFrame, name: str) -> DataFrame:
        """Add each row's one-based position within its group."""
        return self.sum_before(rows, **{name: lit(1)}).withColumn(name, col(name) + 1)

    def sum_before(self, rows: DataFrame, **values: Column) -> DataFrame:
        """Add a column per named value with its sum over the group's preceding rows, or 0 if there are none."""
        zero = lit(0)
        return self._running(
            rows, values, F.sum, lambda a, b: coalesce(a, zero) + coalesce(b, zero), asc
        )

    def max_before(self, rows: DataFrame, **values: Column) -> DataFrame:
        """Add the maximum over preceding rows. Equivalent to ``lag`` for a struct that starts with the sort key."""
        return self._running(rows, values, F.max, greatest, asc)

    def min_after(self, rows: DataFrame, **values: Column) -> DataFrame:
        """Add the minimum over following rows. Equivalent to ``lead`` for a struct that starts with the sort key."""
        return self._running(rows, values, F.min, least, desc)

    def spans(self, rows: DataFrame) -> DataFrame:
        """Return each range's row count (``span_rows``), offset (``rows_before``) and group size (``group_rows``)."""
        sizes = rows.groupBy(*self.group, *self.ranges).agg(
            F.count("*").alias("span_rows")
        )
        offset = F.sum("span_rows").over(
            _preceding_window(self.group, self.ranges, asc)
        )
        return sizes.withColumns(
            {
                "rows_before": coalesce(offset, lit(0)),
                "group_rows": F.sum("span_rows").over(Window.partitionBy(*self.group)),
            }
        )

    def pages(self, rows: DataFrame, requests: DataFrame, name: str) -> DataFrame:
        """Return each request's page of its group, with ``group_rows`` and the row's position in column ``name``.

        ``requests`` has request_id, the group columns, ``skip`` and ``take``. Rows are counted per range first, and
        only ranges that overlap a page are shuffled and sorted, so a deep page costs no more than the first.
        """
        skip, offset = col("skip"), col("rows_before")
        page_end = skip + col("take")
        page_keys = [*self.group, "skip", "take"]
        spans = self.spans(rows).join(
            requests.select(*page_keys).distinct(), list(self.group)
        )
        overlapping = materialize(
            spans.filter((offset < page_end) & (offset + col("span_rows") > skip))
        )
        local_rank = row_number().over(
            Window.partitionBy(*page_keys, *self.ranges).orderBy(*self.by)
        )
        ranked = rows.join(overlapping, [*self.group, *self.ranges]).withColumn(
            name, offset + local_rank
        )
        page_rows = ranked.filter(col(name).between(skip + 1, page_end))
        return requests.join(page_rows, page_keys).drop(
            "skip", "take", "span_rows", "rows_before"
        )

    def _running(
        self,
        rows: DataFrame,
        values: dict[str, Column],
        agg_func: Callable[..., Column],
        combine: Callable[..., Column],
        direction: Callable[..., Column],
    ) -> DataFrame:
        keys = [*self.group, *self.ranges]
        carry_cols = {name: f"_carried_{name}" for name in values}
        local_window = _preceding_window(keys, self.by, direction)
        carry_window = _preceding_window(self.group, self.ranges, direction)

        summaries = rows.groupBy(*keys).agg(
            *(agg_func(value).alias(name) for name, value in values.items())
        )
        carries = summaries.select(
            *keys,
            *(agg_func(n).over(carry_window).alias(carry_cols[n]) for n in values),
        )
        local_aggs = rows.withColumns(
            {name: agg_func(value).over(local_window) for name, value in values.items()}
        )
        combined = local_aggs.join(carries, keys).withColumns(
            {n: combine(n, carry_cols[n]) for n in values}
        )
        return combined.drop(*carry_cols.values())


def _preceding_window(
    keys: Sequence[str], order_by: Sequence[str], direction: Callable[..., Column]
) -> WindowSpec:
    window = Window.partitionBy(*keys).orderBy(*map(direction, order_by))
    return window.rowsBetween(Window.unboundedPreceding, -1)


def join_intervals(
    points: DataFrame, intervals: DataFrame, key: str, step_col: str, max_step: int
) -> DataFrame:
    """Range-join each point to the intervals with the same ``key`` and ``first_step <= step_col <= last_step``.

    Steps lie between 0 and ``max_step``. Each interval is bucketed by the common hex prefix of its endpoints,
    and each point probes one bucket per prefix of its own step. At most 16 disjoint intervals share a bucket,
    so a point is never paired with the whole of a key's long history.
    """
    suffix_length = length(F.hex(col("first_step").bitwiseXOR(col("last_step"))))
    bucketed = intervals.withColumn("_digits", suffix_length)
    probes = points.withColumn(
        "_digits", explode(sequence(lit(1), lit(len(f"{max_step:x}"))))
    )
    pairs = probes.withColumn(
        "_lead", expr(f"shiftright({step_col}, 4 * _digits)")
    ).join(
        bucketed.withColumn("_lead", expr("shiftright(first_step, 4 * _digits)")),
        [key, "_digits", "_lead"],
    )
    return pairs.filter(
        col(step_col).between(col("first_step"), col("last_step"))
    ).drop("_digits", "_lead")
