"""Jobs that build facility flags and maintain the facility vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgebook.config import SITE, Site
from lodgebook.operators import records, vocabulary
from lodgebook.plans.keeper import DatasetIngestor
from lodgebook.sources.tables import Tables


def facility_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse each card's facility text into an item list, one flag per known facility, and a list of unknown items."""
    tables = Tables(spark, tables_dir)
    return records.build_facility_flags(
        tables.read("card_texts"), tables.vocabulary(), ["card_id"]
    )


def unknown_facilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the facilities that appear on cards but not in the vocabulary, for operator review."""
    tables = Tables(spark, tables_dir)
    return vocabulary.unknown_facility_summary(
        tables.read("card_texts"), tables.vocabulary()
    )


def discover_facilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extend the vocabulary from all saved snapshots, numbering new facilities in order of first occurrence."""
    tables = Tables(spark, tables_dir)
    return vocabulary.discover(tables.read("list_rows"), tables.read("facilities"))


def facility_column_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derive the default column name for every known or proposed facility and flag name collisions."""
    tables = Tables(spark, tables_dir)
    return vocabulary.column_names(
        tables.read("facilities"), tables.read("facility_answers")
    )


def extend_facility_schema(
    spark: SparkSession,
    tables_dir: str,
    data_dir: str | None = None,
    *,
    site: Site = SITE,
) -> DataFrame:
    """Add operator-accepted facilities to the vocabulary and rewrite the datasets with the new flag columns.

    Also ingests the history and the captured cards. New flags are set for every card that lists the facility,
    including previously stored cards, and are false for history rows. The extended vocabulary is published as the
    data folder's ``vocabulary`` table, which all later jobs on that folder use. Rejected answers are written to the
    ``refused_answers`` report.

    Returns the vocabulary with the number of captured cards in the datasets that have each flag set.
    """
    ingestor = DatasetIngestor(spark, tables_dir, data_dir, site)
    vocabulary_df = ingestor.extend_vocabulary(with_tables=True).drop("stored_name")
    cards_df = ingestor.datasets.scan(
        columns=["origin", *ingestor.datasets.flags]
    ).filter("origin = 'new'")
    return vocabulary.with_flag_counts(
        vocabulary_df, cards_df, ingestor.datasets.vocabulary
    )
