"""Ingestion of input tables into the datasets, shared by the jobs that populate and maintain a data folder."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lodgebook.config import SITE, STANDARD_FACILITIES, Facility, Site
from lodgebook.operators import provenance, records, snapshots, vocabulary
from lodgebook.plans.recorder import Recorder
from lodgebook.schemas import TABLE_SCHEMAS
from lodgebook.session import limit_codegen_method_size, run_concurrently
from lodgebook.sources.folder import DataFolder
from lodgebook.sources.scratch import checkpoint
from lodgebook.sources.tables import Tables, collect_settings


def read_history(
    spark: SparkSession, tables_dir: str, data_dir: str | None
) -> DataFrame:
    """Read history for analysis from the datasets in ``data_dir`` if given, otherwise from ``listing_history``."""
    if data_dir is None:
        return Tables(spark, tables_dir).read("listing_history")
    return provenance.to_history(DataFolder(spark, data_dir).datasets().read())


class DatasetIngestor:
    """Ingests the input tables into a data folder's datasets. Every method is safe to rerun after an interruption."""

    def __init__(
        self,
        spark: SparkSession,
        tables_dir: str,
        data_dir: str | None,
        site: Site = SITE,
    ) -> None:
        self.tables = Tables(spark, tables_dir)
        self.folder = DataFolder(spark, data_dir)
        self.site = site
        self.datasets = self.folder.datasets(self.folder.vocabulary(self.tables))

    def fill(self) -> None:
        """Ingest the history, captured cards, crawled pages and legacy snapshots."""
        # Exported history can contain records of any origin, so load it before the other steps check for duplicates.
        self.import_history()
        with limit_codegen_method_size(self.folder.spark):
            run_concurrently(
                self.folder.spark, self.append_cards, self.record_visits, self.backfill
            )

    def import_history(self) -> None:
        """Import the ``listing_history`` rows unchanged. The table is reread only if its files have changed."""
        standard_datasets = self.folder.datasets(STANDARD_FACILITIES)
        standard_datasets.append_once(
            self.tables.history_records(), self.tables.version("listing_history")
        )

    def append_cards(self) -> None:
        """Append one record for each row of ``card_texts``."""
        self.datasets.append(self._card_records(self.datasets.vocabulary))

    def record_visits(self) -> DataFrame:
        """Ingest the first visit per place and day from ``search_pages``, and return the records."""
        recorder = Recorder(
            self.tables.crawl(self.site), self.folder, self.datasets.vocabulary
        )
        return recorder.record_visits(
            self.tables.fetch_log(), self.tables.read("listing_history")
        )

    def backfill(self) -> DataFrame:
        """Backfill and return the dated rows of ``letter_rows``. Report undated rows in ``undated_snapshot_rows``."""
        labels = [search_filter.label for search_filter in self.tables.search_filters()]
        legacy_df = snapshots.build_legacy_records(
            self.tables.read_spread("letter_rows"), labels, self.datasets.vocabulary
        )
        undated_df = snapshots.filter_undated_rows(self.tables.read("letter_rows"))
        captures, _ = run_concurrently(
            self.folder.spark,
            lambda: self.datasets.append(legacy_df),
            lambda: self.folder.write_report("undated_snapshot_rows", undated_df),
        )
        return self.datasets.scan(captures).filter("origin = 'legacy'")

    def extend_vocabulary(
        self,
        with_tables: bool = False,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Rewrite the datasets to conform to a schema with a flag per accepted facility, and return the vocabulary.

        ``with_tables`` ingests the history and captured cards in the same write. ``transform`` is applied to the
        conformed records. The vocabulary is published last so that the data folder remains usable after a failure.
        """
        known_facilities = self.tables.vocabulary()
        table = self.folder.table("vocabulary")
        prior_additions = self.folder.added_facilities()
        answers_df = self.tables.read("facility_answers")
        if prior_additions:
            answers_df = answers_df.union(
                vocabulary.accepted_before(table.read())
            ).distinct()
        validated_df = checkpoint(
            vocabulary.screen_answers(
                answers_df, known_facilities, TABLE_SCHEMAS["listing_history"]
            )
        )
        self.folder.write_report(
            "refused_answers", validated_df.filter("refusal IS NOT NULL")
        )

        accepted_df = validated_df.filter("refusal IS NULL").filter(
            ~validated_df.facility.isin([row.facility for row in prior_additions])
        )
        additions = vocabulary.additions(
            known_facilities,
            prior_additions,
            collect_settings(accepted_df, "added facilities", len(prior_additions)),
        )
        all_facilities = [
            *known_facilities,
            *(Facility(row.facility, row.stored_name) for row in additions),
        ]
        extended_datasets = self.folder.datasets(all_facilities)
        incoming_dfs = []
        if with_tables:
            incoming_dfs = [
                records.add_missing_flags(
                    self.tables.history_records(), all_facilities
                ),
                self._card_records(all_facilities),
            ]
        extended_datasets.rewrite(
            lambda df: transform(
                records.conform_to_schema(df, extended_datasets.flags)
            ),
            *incoming_dfs,
        )

        table.publish(vocabulary.extended(self.tables.read("facilities"), additions))
        self.datasets = extended_datasets
        return table.read()

    def _card_records(self, facilities: Sequence[Facility]) -> DataFrame:
        provenance_exprs = ["'new' AS origin", "card_id AS source_id"]
        return records.build_storage_records(
            self.tables.read_spread("card_texts"),
            facilities,
            provenance_exprs,
            self.site,
        )
