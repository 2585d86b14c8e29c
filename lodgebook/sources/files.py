"""File utilities built on the Hadoop FileSystem API, so they work on any file system Spark supports."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyarrow import fs
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from lodgebook.session import default_settings

# SQL expression for a row's source file name, decoded because Spark reports it percent-encoded.
FILE_NAME_EXPR = "url_decode(replace(_metadata.file_name, '+', '%2B'))"
# Writer options that stop Hadoop from creating a checksum file for each of many small files on a mounted disk.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as Spark would resolve it, including the file system scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def resolve_arrow_path(folder: str) -> tuple[fs.FileSystem, str]:
    """Convert a ``qualify_path`` result to an Arrow file system and path, so Python tasks can write files directly."""
    scheme, _, path = folder.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{path}")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


class SessionFolder:
    """A randomly named temporary directory under ``parent``. It is deleted on application exit; ``parent`` is kept."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent}/lodgebook-{uuid.uuid4().hex}"
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def release(self) -> None:
        """Delete the directory now instead of on exit."""
        self._file_system.delete(self._location, True)


def load_partitioned(
    spark: SparkSession, reader: DataFrameReader, paths: Sequence[str]
) -> DataFrame:
    """Load ``paths`` without glob expansion, using one partition discovery task per slot instead of per directory."""
    parallelism = spark.sparkContext.defaultParallelism
    with default_settings(
        spark,
        {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(parallelism)},
    ):
        return reader.load(
            [re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path) for path in paths]
        )
