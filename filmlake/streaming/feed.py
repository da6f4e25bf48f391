"""Streaming jobs over the raw record feed. Rows may arrive arbitrarily late and may be redelivered."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

from filmlake import schemas
from filmlake.functions.dates import release_date
from filmlake.functions.numbers import total
from filmlake.jobs.load import append_new_records
from filmlake.jobs.refresh import LAYERS, incremental_refresh
from filmlake.operators.cleaning import clean_records
from filmlake.operators.keyed import (
    first_per_key,
    flag_existing_keys,
    shared_keys,
    union_all,
    semi_join,
)
from filmlake.runtime import materialize
from filmlake.sources.lake import Lake
from filmlake.streaming.journal import Journal, Step

_NEW_FILM_COLUMNS = ("uuid", "row_id", "batch_id", *schemas.FILM_FIELDS)
_HOURLY_COUNTS = ("row_count", "known_rows", "undated_rows", "unscored_rows")
_MICROS_PER_HOUR = 3_600_000_000


class BatchStream:
    """Ingests complete batches into bronze as they arrive, in ``batch_id`` order, and refreshes the given layers.

    Records are deduplicated against the lake, and gold is updated incrementally from the totals of the new rows only.
    """

    def __init__(
        self, lake: Lake, refresh: Sequence[str] = LAYERS, name: str = "batches"
    ):
        self._lake = lake
        self._refresh = refresh
        self._journal = Journal(lake, name)

    def run(self, feed: DataFrame, every_seconds: int | None = None) -> None:
        self._journal.run(clean_records(feed), self._admit, every_seconds)

    def _admit(self, step: Step) -> None:
        append_new_records(self._lake, step.rows, ["batch_id"], "row_id")
        incremental_refresh(self._lake, self._refresh)


class NewFilmStream:
    """Maintains ``films``: the cleaned row with the lowest ``row_id`` for each ``uuid`` not in ``bronze``."""

    def __init__(self, lake: Lake, bronze: DataFrame, name: str = "new_films"):
        self._bronze = bronze
        self._journal = Journal(lake, name)
        schema = f"uuid string, row_id bigint, batch_id bigint, {schemas.FILM}"
        self.films = self._journal.table("films", schema, key="uuid")

    def run(self, feed: DataFrame, every_seconds: int | None = None) -> None:
        self._journal.run(
            clean_records(feed).select(*_NEW_FILM_COLUMNS),
            self._keep_first,
            every_seconds,
        )

    def _keep_first(self, step: Step) -> None:
        candidates = step.rows.unionByName(
            semi_join(self.films.read(), step.rows, "uuid")
        )
        existing_keys = shared_keys(self._bronze, step.rows, "uuid")
        self.films.upsert(
            materialize(
                first_per_key(candidates, "uuid", "row_id").join(
                    existing_keys, "uuid", "left_anti"
                )
            )
        )


class FeedMonitor:
    """Maintains ``hours``: the feed's volume and data quality metrics for each UTC hour of ``sent_at``.

    There is no watermark: a late row is counted in its event-time hour however late it is, so every ``row_id``
    stays in the state store.
    """

    def __init__(self, lake: Lake, bronze: DataFrame, name: str = "feed_monitor"):
        self._bronze = bronze
        self._journal = Journal(lake, name)
        counts_schema = ", ".join(f"{column} bigint" for column in _HOURLY_COUNTS)
        self.hours = self._journal.table(
            "hours", f"hour_start timestamp, {counts_schema}, total_revenue double"
        )

    def run(self, feed: DataFrame, every_seconds: int | None = None) -> None:
        sent_micros = unix_micros("sent_at")
        row_metrics = clean_records(feed.filter(isnotnull("sent_at"))).select(
            "row_id",
            "uuid",
            timestamp_micros(sent_micros - pmod(sent_micros, _MICROS_PER_HOUR)).alias(
                "hour_start"
            ),
            lit(1).alias("row_count"),
            release_date().isNull().cast("int").alias("undated_rows"),
            isnull("score").cast("int").alias("unscored_rows"),
            col("revenue").alias("total_revenue"),
        )
        self._journal.run(
            row_metrics.dropDuplicates(["row_id"]), self._add_up, every_seconds
        )

    def _add_up(self, step: Step) -> None:
        version = self.hours.version()
        if step.at_first_attempt(version) != version:
            return
        row_metrics = flag_existing_keys(step.rows, self._bronze, "uuid", "known")
        row_metrics = row_metrics.withColumn("known_rows", col("known").cast("int"))
        aggregations = [F.sum(column).alias(column) for column in _HOURLY_COUNTS]
        aggregations.append(total("total_revenue").alias("total_revenue"))
        self.hours.replace(
            union_all([self.hours.read(), row_metrics])
            .groupBy("hour_start")
            .agg(*aggregations)
        )
