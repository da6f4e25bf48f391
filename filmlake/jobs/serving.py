"""Serve batches of requests from a lake. These jobs are read-only, so any number can run alongside the writer."""

from __future__ import annotations

from pyspark.sql import DataFrame

from filmlake.operators.serving import requested_keys, find_records
from filmlake.operators.warehouse import filter_star
from filmlake.sources.lake import Lake


def look_up(lake: Lake, requests: DataFrame) -> DataFrame:
    """Run `find_records` with the key tables as an index, so a small batch of lookups reads only a few bronze files."""
    return find_records(lake.keys.rows_for(requested_keys(requests), "key"), requests)


def query_warehouse(lake: Lake, requests: DataFrame) -> DataFrame:
    """Run `filter_star` on the latest fully published star schema. Bronze is not read and may have newer data."""
    return filter_star(lake.read_silver(), requests)
