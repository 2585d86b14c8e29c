"""Versioned Parquet tables that support overwrite and upsert without modifying existing files."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lodgebook.functions.text import quoted
from lodgebook.sources import files

_VERSION_PATTERN = re.compile(r"([0-9]{8})-(full|changes)")
_MAX_CHANGE_SETS = 16
_KEY_METADATA_FIELD = "lodgebook.key"


class VersionedTable:
    """A directory of numbered versions, each either a full snapshot or a change set.

    A version is committed once Spark writes its ``_SUCCESS`` marker, so an interrupted write leaves the table
    unchanged, even on object stores. Versions before the latest full snapshot are no longer read and can be archived.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ) -> None:
        """If ``schema`` is given, reading a table that has not been written yet returns an empty DataFrame."""
        self.spark = spark
        self.path = path
        self._schema = schema
        self._written: dict[str, StructType] = {}

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._live_versions())

    def publish(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Replace the table's contents with ``df``, partitioned by the ``partition_by`` columns."""
        self._write(df, "full", partition_by)

    def upsert(self, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Idempotently insert or replace rows by key. ``df`` must contain at most one row per key.

        Only the given rows are written, with the key columns tagged in the schema metadata for readers. Change sets
        are periodically compacted into a new full snapshot to keep reads cheap.
        """
        cleared_tags = {
            field.name: False
            for field in df.schema
            if _KEY_METADATA_FIELD in field.metadata
        }
        for name, is_key in {**cleared_tags, **dict.fromkeys(key_cols, True)}.items():
            df = df.withMetadata(name, {_KEY_METADATA_FIELD: is_key})
        n_versions = len(self._live_versions())
        self._write(df, "changes" if n_versions else "full")
        if n_versions >= _MAX_CHANGE_SETS:
            self.publish(self.read())

    def read(self) -> DataFrame:
        """Read the current state of the table. Later writes do not affect the returned DataFrame."""
        versions = self._live_versions()
        if not versions:
            if self._schema is None:
                raise FileNotFoundError(f"No finished version in {self.path}")
            return self.spark.createDataFrame([], self._schema)
        # Schema inference triggers a Spark job, so reuse the cached schema if this instance wrote the latest version.
        schema = (
            self._written.get(versions[-1])
            or self.spark.read.parquet(versions[-1]).schema
        )
        base_df = self.spark.read.schema(schema).parquet(versions[0])
        if len(versions) == 1:
            return base_df
        key_cols = [
            field.name for field in schema if field.metadata.get(_KEY_METADATA_FIELD)
        ]
        changes_df = self.spark.read.schema(schema).parquet(*versions[1:])
        # Version numbers are zero-padded, so the greatest file path belongs to the latest version.
        latest = F.expr(
            f"max_by(struct({', '.join(map(quoted, schema.names))}), _metadata.file_path) AS newest"
        )
        return (
            changes_df.groupBy(*key_cols)
            .agg(latest)
            .select("newest.*")
            .unionByName(base_df.join(changes_df, key_cols, "left_anti"))
        )

    def _version_names(self) -> list[str]:
        return [
            name
            for name in files.list_names(self.spark, self.path)
            if _VERSION_PATTERN.fullmatch(name)
        ]

    def _live_versions(self) -> list[str]:
        """Return the paths of the latest committed full snapshot and the committed change sets after it."""
        live_paths: list[str] = []
        for name in reversed(self._version_names()):
            if files.exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                live_paths.insert(0, f"{self.path}/{name}")
                if name.endswith("full"):
                    break
        return live_paths

    def _write(
        self, df: DataFrame, version_type: str, partition_by: Sequence[str] = ()
    ) -> None:
        next_version = 1 + max(
            (
                int(_VERSION_PATTERN.fullmatch(name)[1])
                for name in self._version_names()
            ),
            default=0,
        )
        version_path = f"{self.path}/{next_version:08d}-{version_type}"
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(version_path, partitionBy=list(partition_by) or None)
        self._written = {version_path: df.schema}
