"""Background ingestion of uploads from a landing folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, count, lit, when

from filmlake.jobs.load import FILE_ORDER, append_new_records
from filmlake.jobs.refresh import LAYERS, incremental_refresh
from filmlake.operators import records
from filmlake.operators.admission import unseen_records
from filmlake.operators.cleaning import clean_records
from filmlake.operators.keyed import shared_keys
from filmlake.runtime import (
    run_in_parallel,
    materialize,
    partition_count,
    session_settings,
)
from filmlake.sources.lake import Lake
from filmlake.sources.uploads import empty_uploads, read_arrivals, stream_arrivals
from filmlake.streaming.journal import Journal, Step

_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LOAD_LOG_SCHEMA = "upload string, file_id bigint, file_name string, status string, records bigint, new_records bigint"


class LandingStream:
    """Keeps bronze and the layers in ``refresh`` up to date with a landing folder. No file is loaded twice."""

    def __init__(
        self,
        lake: Lake,
        folder: str,
        refresh: Sequence[str] = LAYERS,
        name: str = "landing",
    ):
        self._lake = lake
        self._folder = folder
        self._refresh = refresh
        self._journal = Journal(lake, name)
        self._log = self._journal.table("load_log", _LOAD_LOG_SCHEMA, key="upload")

    def run(self, every_seconds: int | None = None) -> None:
        spark = self._lake.spark
        # Spark re-lists each new file, by default with one task per file, which costs more than parsing it.
        with session_settings(
            spark, {_LISTING_PARALLELISM_CONF: str(partition_count(spark))}
        ):
            self._journal.run(
                stream_arrivals(spark, self._folder), self._load, every_seconds
            )

    def load_log(self) -> DataFrame:
        """Return each file's status (loaded, nothing_new or the rejection reason), records and new_records.

        Zero-byte files never reach the stream, so they are added from the folder listing.
        """
        rejection_columns = {
            "verdict": records.refusal(lit(False)),
            "records": lit(None),
            "new_records": lit(0),
        }
        empty_files = empty_uploads(self._lake.spark, self._folder).withColumns(
            rejection_columns
        )
        return (
            self._log.read()
            .unionByName(_build_load_log_rows(empty_files))
            .drop("upload")
        )

    def _load(self, step: Step) -> None:
        lake = self._lake
        files, raw_records = read_arrivals(step.rows, self._folder)
        cleaned = materialize(clean_records(raw_records))
        last_seq = lake.bronze.snapshot().last_seq
        last_seq_before_step = step.at_first_attempt(last_seq)
        load_result = append_new_records(lake, cleaned, FILE_ORDER, "record_no")
        new_records = load_result.added
        if last_seq != last_seq_before_step:
            # A previous attempt already appended the records, but the log must still count them as new.
            previous_bronze = lake.bronze.read().filter(
                col("seq") <= last_seq_before_step
            )
            new_records = unseen_records(
                cleaned, shared_keys(previous_bronze, cleaned, "uuid"), FILE_ORDER
            )
        counts = new_records.groupBy(*FILE_ORDER).agg(count("*").alias("new_records"))
        log_rows = _build_load_log_rows(files.join(counts, list(FILE_ORDER), "left"))
        run_in_parallel(
            lake.spark,
            lambda: self._log.upsert(log_rows),
            lambda: incremental_refresh(lake, self._refresh),
        )


def _build_load_log_rows(files: DataFrame) -> DataFrame:
    new_record_count = coalesce("new_records", lit(0))
    status = when(col("verdict") != records.OK, col("verdict")).when(
        new_record_count > 0, "loaded"
    )
    return files.select(
        concat_ws("/", *FILE_ORDER).alias("upload"),
        *FILE_ORDER,
        status.otherwise("nothing_new").alias("status"),
        col("records").cast("bigint"),
        new_record_count.alias("new_records"),
    )
