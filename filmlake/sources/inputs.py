"""Readers for input tables, stored in a directory with one ``<name>.parquet`` per schema in `schemas.INPUTS`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from filmlake import schemas
from filmlake.functions.numbers import finite_or_null


def input_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(schemas.INPUTS[name]).parquet(input_path(data_dir, name))


def read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze movies input, replacing NaN and infinity with null."""
    bronze_df = read_input(spark, data_dir, "bronze_movies")
    return bronze_df.withColumns(
        {field: finite_or_null(col(field)) for field in schemas.NUMBER_FIELDS}
    )


def stream_files(
    spark: SparkSession, source_dir: str, file_format: str, schema: str
) -> DataFrame:
    """Stream the files that arrive in ``source_dir``.

    Overrides ``maxFileAge`` because by default Spark skips files more than a week older than the newest one.
    """
    return spark.readStream.load(source_dir, file_format, schema, maxFileAge="36500d")


def stream_input(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Stream the Parquet files that arrive in ``source_dir`` using the schema of input table ``name``."""
    return stream_files(spark, source_dir, "parquet", schemas.INPUTS[name])
