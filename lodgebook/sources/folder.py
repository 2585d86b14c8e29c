"""Directory layout for job output."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from lodgebook.config import STANDARD_FACILITIES, Facility
from lodgebook.sources.csv_snapshots import CsvSnapshots
from lodgebook.sources.datasets import PlaceDatasets
from lodgebook.sources.scratch import create_scratch_folder
from lodgebook.sources.tables import Tables, collect_settings
from lodgebook.sources.versioned import VersionedTable

log = logging.getLogger(__name__)
_MAX_LOGGED_ROWS = 10


class DataFolder:
    """Root directory for all job output and state. Defaults to a scratch directory deleted on application exit.

    ::

        listings/                 listing datasets, partitioned by place
        tables/{name}/            tables that are overwritten or upserted
        reports/{name}/           skipped rows, quarantined rows and metrics; one version per run
        snapshots/                daily CSV snapshots
        sightings/                one row per listing, place and day
        streams/{name}/           checkpoint and state of each stream
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/") if path else create_scratch_folder(spark)

    def datasets(self, vocabulary: Sequence[Facility] | None = None) -> PlaceDatasets:
        """Return the listing datasets, with flag columns from ``vocabulary`` (by default, this directory's own)."""
        return PlaceDatasets(
            self.spark, f"{self.path}/listings", vocabulary or self.vocabulary()
        )

    def table(self, name: str, schema: StructType | None = None) -> VersionedTable:
        """Return the table with the given name."""
        return VersionedTable(self.spark, f"{self.path}/tables/{name}", schema)

    def report(self, name: str) -> VersionedTable:
        """Return the report with the given name."""
        return VersionedTable(self.spark, f"{self.path}/reports/{name}")

    def write_report(self, name: str, df: DataFrame) -> VersionedTable:
        """Publish this run's version of a report, and log its first rows."""
        report = self.report(name)
        report.publish(df)
        if log.isEnabledFor(logging.INFO):
            preview = "".join(
                f"\n  {row.asDict()}" for row in report.read().take(_MAX_LOGGED_ROWS)
            )
            log.info("Report %s%s", report.path, preview or " is empty")
        return report

    def snapshots(self) -> CsvSnapshots:
        """Return the daily CSV snapshots."""
        return CsvSnapshots(self.spark, f"{self.path}/snapshots")

    def sightings_path(self) -> str:
        """Return the path of the plain Parquet sink for the daily sightings stream."""
        return f"{self.path}/sightings"

    def stream_checkpoint(self, name: str) -> str:
        """Return the checkpoint location of the named stream."""
        return f"{self.path}/streams/{name}"

    def added_facilities(self) -> list[Row]:
        """Return the ``vocabulary`` table rows added by operator answers, ordered by flag position."""
        table = self.table("vocabulary")
        added = (
            collect_settings(table.read().filter("answer_id IS NOT NULL"), "facilities")
            if table.exists()
            else []
        )
        return sorted(added, key=lambda row: row.flag_pos)

    def vocabulary(self, tables: Tables | None = None) -> list[Facility]:
        """Return the facilities from ``tables`` (or the standard set), followed by those added in this directory."""
        base_facilities = tables.vocabulary() if tables else STANDARD_FACILITIES
        return [
            *base_facilities,
            *(
                Facility(row.facility, row.stored_name)
                for row in self.added_facilities()
            ),
        ]
