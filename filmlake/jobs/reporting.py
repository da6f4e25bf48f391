"""Run timestamp and report helpers shared by all jobs."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from filmlake.runtime import repartition_for_write
from filmlake.sources.lake import Lake


def run_timestamp(now: datetime | None = None) -> Column:
    """Return a timestamp literal that, unlike ``current_timestamp()``, is constant across a run's rows and tables."""
    return lit(now or datetime.now(timezone.utc))


def build_report(df: DataFrame) -> DataFrame:
    return repartition_for_write(df).withColumn("reported_at", run_timestamp())


def report(lake: Lake, name: str, df: DataFrame) -> None:
    """Append ``df`` to the named report table."""
    lake.report(name).append(build_report(df))
