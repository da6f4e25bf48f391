"""Context managers that capture Spark's executed plans and their scan and shuffle metrics."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Scan:
    description: str
    files: int
    rows: int


@contextmanager
def _capture_executions(
    spark: SparkSession, describe: Callable[..., list]
) -> Iterator[list]:
    store = spark._jsparkSession.sharedState().statusStore()

    def list_executions():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return store.executionsList()

    spark.range(1).collect()
    captured = []
    baseline_id = list_executions().last().executionId()
    yield captured
    newest_first = list_executions().reverseIterator()
    while (execution := newest_first.next()).executionId() > baseline_id:
        captured += describe(store, execution)


def capture_plans(spark: SparkSession) -> AbstractContextManager[list[str]]:
    """Capture the final physical plan of every query in the block, including materialized intermediate results."""
    return _capture_executions(
        spark, lambda _, execution: [execution.physicalPlanDescription()]
    )


def capture_shuffle_row_counts(
    spark: SparkSession,
) -> AbstractContextManager[list[int]]:
    """Capture the number of rows written by each shuffle in the block."""

    def get_shuffle_row_counts(store, execution) -> list[int]:
        metric_values = (
            store.executionMetrics(execution.executionId()).mkString("\0").split("\0")
        )
        metric_values = dict(entry.split(" -> ", 1) for entry in metric_values if entry)
        metric_ids = set(
            re.findall(
                r"shuffle records written,(\d+)", execution.metrics().mkString("\0")
            )
        )
        return [
            int(metric_values.get(metric_id, "0").replace(",", ""))
            for metric_id in metric_ids
        ]

    return _capture_executions(spark, get_shuffle_row_counts)


def capture_scans(spark: SparkSession) -> AbstractContextManager[list[Scan]]:
    def get_scans(store, execution) -> list[Scan]:
        metric_values = (
            store.executionMetrics(execution.executionId()).mkString("\0").split("\0")
        )
        metric_values = dict(entry.split(" -> ", 1) for entry in metric_values if entry)

        def get_metric(node, name: str) -> int:
            metric_ids = [
                str(metric.accumulatorId())
                for metric in _scala_seq_to_list(node.metrics())
                if metric.name() == name
            ]
            return int(metric_values.get(metric_ids[0], "0").replace(",", ""))

        nodes = _scala_seq_to_list(store.planGraph(execution.executionId()).allNodes())
        return [
            Scan(
                node.desc(),
                get_metric(node, "number of files read"),
                get_metric(node, "number of output rows"),
            )
            for node in nodes
            if node.name().startswith(("Scan parquet", "Scan text", "Scan csv"))
        ]

    return _capture_executions(spark, get_scans)


def _scala_seq_to_list(sequence) -> list:
    return [sequence.apply(index) for index in range(sequence.size())]


def capture_shuffle_columns(
    spark: SparkSession,
) -> AbstractContextManager[list[set[str]]]:
    """Capture the input column names of each shuffle planned in the block."""

    def get_shuffle_columns(_, execution) -> list[set[str]]:
        inputs = re.findall(
            r"\) Exchange\nInput \[\d+\]: (.*)", execution.physicalPlanDescription()
        )
        return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]

    return _capture_executions(spark, get_shuffle_columns)
