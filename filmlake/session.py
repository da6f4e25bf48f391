"""The Spark settings that the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Joins too large to broadcast rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a low factor: skew is measured in bytes, and rows sharing a hot key compress far better than others.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # The feed monitor keeps every row id in streaming state, which outgrows the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # A single refresh generates more classes than the default cache size of 100, forcing recompilation on every run.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With per-session class loaders, compiling generated code sends the application a request for every class lookup.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, extended or overridden by ``settings``.

    Omit ``master`` when using ``spark-submit``. The library also works with any other session.
    """
    builder = SparkSession.builder.appName("filmlake")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
