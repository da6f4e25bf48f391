"""File system utilities that work on any storage Spark can read."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable
from contextlib import closing
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with the scheme and authority Spark would use."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to the form ``pyarrow.fs.FileSystem.from_uri`` accepts, for tasks that do their own file I/O."""
    scheme, _, location = qualify_path(spark, path).partition(":")
    return {"file": location, "s3a": f"s3:{location}"}.get(
        scheme, f"{scheme}:{location}"
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(
        path.rpartition("/")[2]
        for path in _statuses_to_paths(spark, fs.listStatus(hadoop_path))
    )


def _statuses_to_paths(spark: SparkSession, statuses: JavaObject) -> list[str]:
    return _java_array_to_strings(
        spark, getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    )


def _java_array_to_strings(spark: SparkSession, array: JavaObject) -> list[str]:
    """Convert a Java array to strings in bulk, avoiding one JVM call per element."""
    joined = getattr(spark._jvm, "scala.Predef").genericWrapArray(array).mkString("\n")
    return joined.split("\n") if joined else []


def from_uri(uri: str) -> str:
    """Normalize a file URI from a Spark scan to the format returned by `qualify_path`."""
    return re.sub(r"\A(\w+):///", r"\1:/", unquote(uri))


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def input_files(df: DataFrame) -> list[str]:
    """Return the paths of the files a DataFrame reads."""
    return list(
        map(from_uri, _java_array_to_strings(df.sparkSession, df._jdf.inputFiles()))
    )


def total_bytes(spark: SparkSession, paths: Iterable[str]) -> int:
    """Return the total size of all files at or under ``paths``, which may be glob patterns."""
    total = 0
    for path in paths:
        fs, hadoop_path = resolve_hadoop_path(spark, path)
        matches = (
            [hadoop_path]
            if fs.exists(hadoop_path)
            else [status.getPath() for status in fs.globStatus(hadoop_path) or ()]
        )
        total += sum(fs.getContentSummary(match).getLength() for match in matches)
    return total


def remove(spark: SparkSession, owned_path: str) -> None:
    """Recursively delete a file or directory. Use only for paths the library created in this run."""
    fs, hadoop_path = resolve_hadoop_path(spark, owned_path)
    fs.delete(hadoop_path, True)


def input_files_df(df: DataFrame) -> DataFrame:
    """Return ``df.inputFiles()`` as a DataFrame with a ``uri`` column.

    The file list stays in the JVM, which already holds it for the scan.
    """
    spark = df.sparkSession
    uris = (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(df._jdf.inputFiles())
        .toList()
    )
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    ).toDF("uri")


def make_folder(spark: SparkSession, directory: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"Cannot create {directory}")


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"Cannot create {path}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


class HighWaterMark:
    """A persistent, monotonically increasing number, such as the number of steps a stream has applied.

    Each value is stored as the name of an empty directory, which makes updates atomic.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path

    def get(self) -> int | None:
        return max(map(int, list_names(self._spark, self.path)), default=None)

    def advance(self, value: int) -> None:
        make_folder(self._spark, f"{self.path}/{value}")

    def pin(self, value: int) -> int:
        """Store ``value`` if none is set and return the stored value, so retries reuse the first attempt's value."""
        pinned = self.get()
        if pinned is not None:
            return pinned
        self.advance(value)
        return value
