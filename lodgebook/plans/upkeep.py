"""Jobs that build and maintain the stored datasets and the tables derived from them.

No job modifies its input. Each is idempotent and can be rerun on the same ``data_dir`` after an interruption.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lodgebook.config import SITE, Site
from lodgebook.functions.text import literal, quoted
from lodgebook.operators import history, provenance, records
from lodgebook.plans.keeper import DatasetIngestor
from lodgebook.schemas import TABLE_SCHEMAS
from lodgebook.session import run_concurrently, scale_shuffle_partitions
from lodgebook.sources.folder import DataFolder
from lodgebook.sources.tables import Tables


def conform_datasets(
    spark: SparkSession, tables_dir: str, data_dir: str | None = None
) -> DataFrame:
    """Rewrite the history and all stored records as new datasets, filling nulls that represent false or ``''``.

    Returns the history rows, read back from the new datasets.
    """
    tables = Tables(spark, tables_dir)
    datasets = DataFolder(spark, data_dir).datasets()
    tables.check("listing_history")
    history_df = records.add_missing_flags(
        tables.history_records(), datasets.vocabulary
    )
    datasets.rewrite(
        lambda df: records.conform_to_schema(df, datasets.flags),
        history_df,
        prepare=lambda stored_df: provenance.with_row_ids(stored_df, history_df),
    )
    return datasets.scan(columns=list(TABLE_SCHEMAS["listing_history"])).filter(
        "row_id IS NOT NULL"
    )


def compact_datasets(
    spark: SparkSession, tables_dir: str, data_dir: str | None = None
) -> DataFrame:
    """Compact the datasets into fewer files and deduplicate history rows that were appended more than once.

    Reads back the remaining history rows. All other records are kept; ``maintain_datasets`` deduplicates those too.
    """
    datasets = DataFolder(spark, data_dir).datasets()
    history_df = records.add_missing_flags(
        Tables(spark, tables_dir).history_records(), datasets.vocabulary
    )

    def deduplicate_history(df: DataFrame) -> DataFrame:
        deduped_df = provenance.deduplicate_records(
            df.filter("row_id IS NOT NULL"), ["row_id"]
        )
        return deduped_df.unionByName(df.filter("row_id IS NULL"))

    datasets.rewrite(
        deduplicate_history,
        history_df,
        prepare=lambda df: provenance.with_row_ids(df, history_df),
    )
    compacted_df = datasets.scan(
        columns=[
            "row_id",
            "place_alias",
            "ds",
            "search_filter",
            "url",
            "price",
            "n_copies",
        ]
    )
    return compacted_df.filter("row_id IS NOT NULL")


def append_to_datasets(
    spark: SparkSession,
    tables_dir: str,
    data_dir: str | None = None,
    *,
    site: Site = SITE,
) -> DataFrame:
    """Append a record for each captured card to its place's dataset, and return the stored and new rows.

    The datasets are seeded with the unmodified history, which is reimported only if its files change.
    """
    ingestor = DatasetIngestor(spark, tables_dir, data_dir, site)
    ingestor.import_history()
    ingestor.append_cards()
    stored_df = ingestor.datasets.scan(
        columns=["origin", "source_id", *ingestor.datasets.record]
    )
    return stored_df.filter("origin IN ('stored', 'new')")


def legacy_backfill(
    spark: SparkSession, tables_dir: str, data_dir: str | None = None
) -> DataFrame:
    """Backfill each place's dataset with listing records parsed from the eight-column snapshots.

    Rows whose file name has no parseable search and day go to the ``undated_snapshot_rows`` report.
    """
    ingestor = DatasetIngestor(spark, tables_dir, data_dir)
    exprs = [
        "CAST(ds AS DATE) AS scrape_day" if name == "ds" else quoted(name)
        for name in ingestor.datasets.record
    ]
    return ingestor.backfill().selectExpr(
        "file_name", "INT(source_id) AS row_no", *exprs
    )


def current_listings_upsert(
    spark: SparkSession,
    tables_dir: str,
    data_dir: str | None = None,
    *,
    site: Site = SITE,
) -> DataFrame:
    """Upsert captured cards into the ``current_listings`` table. Late-arriving cards never overwrite newer data.

    The table is seeded with the latest history row of each listing. It is returned with this run's ``outcome`` for
    each row. Cards without a link go to the ``cards_without_link`` report.
    """
    tables = Tables(spark, tables_dir)
    folder = DataFolder(spark, data_dir)
    cards_df = tables.read("card_texts")
    table = folder.table("current_listings")
    merge_id = literal(uuid.uuid4().hex)

    def upsert() -> None:
        if not table.exists():
            initial_df = history.get_current_listings(tables.read("listing_history"))
            table.publish(
                initial_df.selectExpr("*", "'kept' AS outcome", "'' AS merge_id")
            )
        changes_df = history.get_listing_upserts(table.read(), cards_df, site)
        table.upsert(changes_df.selectExpr("*", f"{merge_id} AS merge_id"), ["url"])

    run_concurrently(
        spark,
        upsert,
        lambda: folder.write_report(
            "cards_without_link", cards_df.filter("href IS NULL")
        ),
    )
    outcome_expr = f"IF(merge_id = {merge_id}, outcome, 'kept') AS outcome"
    return table.read().selectExpr("url", *history.CURRENT_COLUMNS, outcome_expr)


def listing_versions(
    spark: SparkSession, tables_dir: str, data_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 table ``listing_versions``, tracking changes to title, type, location and price."""
    table = DataFolder(spark, data_dir).table("listing_versions")
    history_df = Tables(spark, tables_dir).read("listing_history")
    with scale_shuffle_partitions(history_df):
        table.publish(history.build_scd2_versions(history_df))
    return table.read()
