"""Read and write bucketed Parquet folders.

Spark tracks bucketing only in its catalog, so the folders are registered as an external table for the duration of a
read or write. Dropping an external table does not delete its files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from filmlake.runtime import repartition_for_write


def write_bucketed(df: DataFrame, folder: str, key: str, buckets: int) -> None:
    """Write ``df`` to a new folder with about one file per non-empty bucket."""
    repartitioned = repartition_for_write(
        df.withColumn("_bucket", pmod(F.hash(key), buckets)), "_bucket"
    ).drop("_bucket")
    with _temporary_catalog_table(df.sparkSession) as table_name:
        repartitioned.write.bucketBy(buckets, key).sortBy(key).saveAsTable(
            table_name, "parquet", path=folder
        )


@contextmanager
def read_bucketed(
    spark: SparkSession, folders: Sequence[str], columns: str, key: str, buckets: int
) -> Iterator[DataFrame]:
    """Yield folders written by `write_bucketed` as one DataFrame, valid only inside the ``with`` block.

    Filters on the key use bucket pruning, and joins or aggregations on the key do not shuffle these rows.
    """
    with _temporary_catalog_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({columns}, folder int) USING parquet PARTITIONED BY (folder) "
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION {_sql_literal(folders[0])}"
        )
        partitions = (
            f"PARTITION (folder = {index}) LOCATION {_sql_literal(path)}"
            for index, path in enumerate(folders)
        )
        spark.sql(f"ALTER TABLE {table_name} ADD {' '.join(partitions)}")
        yield spark.table(table_name).drop("folder")


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"filmlake_buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
