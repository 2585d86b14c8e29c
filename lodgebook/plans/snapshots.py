"""Jobs that save, load, clean and compare raw snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lodgebook.config import SITE, Site
from lodgebook.operators import comparison, frontier, pages, snapshots
from lodgebook.operators.fetches import StagedFetches
from lodgebook.schemas import LIST_COLUMNS
from lodgebook.sources.csv_snapshots import SNAPSHOT_KEY, read_csv_files, snapshot_rows
from lodgebook.sources.folder import DataFolder
from lodgebook.sources.scratch import stage
from lodgebook.sources.tables import Tables

SCANNED_LABELS = (
    "",
    "super_hosts",
    "private_room_super_hosts",
    "hotel_room_super_hosts",
    "shared_room_super_hosts",
)


def _read_letter_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).read("letter_rows")


def _load_csv_files(
    tables: Tables, csv_dir: str | None, day: date | None = None
) -> DataFrame:
    return (
        read_csv_files(tables.spark, csv_dir, day)
        if csv_dir
        else tables.read("csv_files")
    )


def _load(folder: DataFolder, table_name: str, records_df: DataFrame) -> DataFrame:
    """Write parsed CSV records in one pass, with invalid ones in a quarantine partition, and return the valid ones."""
    table = folder.table(table_name)
    table.publish(
        records_df.selectExpr(
            "*", "IF(fault IS NULL, 'sound', 'quarantined') AS status"
        ),
        ["status"],
    )
    return table.read().filter("status = 'sound'").drop("status", "fault", "record")


def raw_snapshot_create(
    spark: SparkSession,
    tables_dir: str,
    data_dir: str | None = None,
    *,
    site: Site = SITE,
) -> DataFrame:
    """Save the raw strings of every card in columns ``a`` to ``h``, as a new version of the ``raw_snapshot`` table."""
    fetch_log_df = Tables(spark, tables_dir).fetch_log()
    cards_df = pages.extract_card_rows(
        fetch_log_df.select("page_id", "html"), site, snapshots.LETTER_FIELDS
    )
    table = DataFolder(spark, data_dir).table("raw_snapshot")
    table.publish(snapshots.to_letter_layout(cards_df, ["page_id", "card_pos"], site))
    return table.read()


def _save_snapshots(tables: Tables, folder: DataFolder, site: Site) -> DataFrame:
    fetches = StagedFetches(
        frontier.read_fetches(
            tables.fetch_log(), tables.crawl(site), snapshots.LETTER_FIELDS
        )
    )
    daily_pages_df = stage(
        snapshots.select_daily_pages(
            frontier.select_search_pages(fetches.outline, site)
        )
    )
    key_exprs = [*SNAPSHOT_KEY, "CAST(first_row_no + card_pos AS INT) AS row_no"]
    rows_df = snapshots.to_letter_layout(
        fetches.cards(daily_pages_df), key_exprs, site, query_strings=False
    )
    return folder.snapshots().save(daily_pages_df.filter("page_no = 1"), rows_df)


def daily_csv_snapshots(
    spark: SparkSession,
    tables_dir: str,
    data_dir: str | None = None,
    *,
    site: Site = SITE,
) -> DataFrame:
    """Save the raw cards of each search, in result order, as one CSV file per search and day, and read them back.

    A rerun replaces only the snapshots it writes. The snapshot index records the row count of each.
    """
    return snapshot_rows(
        _save_snapshots(Tables(spark, tables_dir), DataFolder(spark, data_dir), site)
    )


def snapshot_round_trip(
    spark: SparkSession,
    tables_dir: str,
    data_dir: str | None = None,
    *,
    site: Site = SITE,
) -> DataFrame:
    """Save the daily CSV snapshots, reload them with the standard loader, and compare each with the previous day's.

    Returns one row per file, with its row count and the number of unchanged cells in each column.
    """
    folder = DataFolder(spark, data_dir)
    files_df = _save_snapshots(Tables(spark, tables_dir), folder, site)
    loaded_df = _load(
        folder,
        "loaded_snapshots",
        snapshots.parse_csv_files(files_df, [*SNAPSHOT_KEY, "file_name"]),
    )
    return comparison.count_matching_cells_by_file(files_df, loaded_df)


def csv_snapshot_load(
    spark: SparkSession,
    tables_dir: str,
    data_dir: str | None = None,
    *,
    csv_dir: str | None = None,
    layouts: Sequence[str] = ("letter", "list"),
) -> DataFrame:
    """Load CSV snapshots of both layouts as strings into the ``loaded_snapshots`` table, matching columns by name.

    The source is the ``csv_files`` table or ``csv_dir``: a directory of files, or a data folder's ``snapshots``.
    Invalid files and records are stored under ``status=quarantined`` with their file name and error. Returns the valid
    rows of the given ``layouts``; the rows of a single layout can be used as ``letter_rows`` or ``list_rows``.
    """
    records_df = snapshots.parse_csv_files(
        _load_csv_files(Tables(spark, tables_dir), csv_dir), ["file_name"]
    )
    loaded_df = _load(DataFolder(spark, data_dir), "loaded_snapshots", records_df)
    return loaded_df.filter(loaded_df.layout.isin(list(layouts))).drop("layout")


def multi_snapshot_scan(
    spark: SparkSession,
    tables_dir: str,
    data_dir: str | None = None,
    *,
    day: date = date(2024, 1, 12),
    labels: Sequence[str] = SCANNED_LABELS,
    place_aliases: Sequence[str] | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Load one day's snapshots into the ``scanned_snapshots`` table, filtered by search label and optionally by place.

    Requested files that are missing or invalid are recorded under ``status=quarantined``.
    """
    tables = Tables(spark, tables_dir)
    places_df = tables.read("places")
    if place_aliases is not None:
        places_df = places_df.filter(places_df.place_alias.isin(list(place_aliases)))
    files_df = snapshots.select_snapshot_files(
        _load_csv_files(tables, csv_dir, day), places_df, labels, day
    )
    records_df = snapshots.parse_csv_files(
        files_df, ["place_alias", "search_filter", "file_name"]
    )
    loaded_df = _load(DataFolder(spark, data_dir), "scanned_snapshots", records_df)
    return loaded_df.select("place_alias", "search_filter", "row_no", *LIST_COLUMNS)


def stack_snapshot_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Union both snapshot layouts under a common schema, parsing place, search and day from the file names."""
    tables = Tables(spark, tables_dir)
    labels = [search_filter.label for search_filter in tables.search_filters()]
    return snapshots.union_layouts(
        tables.read("letter_rows"), tables.read("list_rows"), labels
    )


def clean_price_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the price and rating strings of eight-column snapshots into numbers."""
    return snapshots.parse_prices_and_reviews(_read_letter_rows(spark, tables_dir))


def clean_room_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse snapshot room lists into guest, bedroom, bed and bath counts, flagging unparseable rows."""
    return snapshots.extract_room_counts(Tables(spark, tables_dir).read("list_rows"))


def clean_facilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse snapshot facility lists into one flag per known facility, and list the unknown ones."""
    tables = Tables(spark, tables_dir)
    return snapshots.extract_facility_flags(
        tables.read("list_rows"), tables.vocabulary()
    )


def sample_snapshot_rows(
    spark: SparkSession, tables_dir: str, *, n: int = 10, seed: int = 1
) -> DataFrame:
    """Sample ``n`` random rows from every snapshot, for testing the parsers manually."""
    return comparison.sample_rows(Tables(spark, tables_dir).read("list_rows"), n, seed)


def snapshot_head_tail(
    spark: SparkSession, tables_dir: str, *, n: int = 5
) -> DataFrame:
    """Return the first and last ``n`` rows of every snapshot."""
    return comparison.select_head_and_tail(_read_letter_rows(spark, tables_dir), n)


def snapshot_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each snapshot's row count with the previous day's count for the same search."""
    return comparison.compare_row_counts(_read_letter_rows(spark, tables_dir))


def snapshot_cell_equality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each snapshot cell by cell with the previous day's snapshot of the same search."""
    return comparison.compare_cells(_read_letter_rows(spark, tables_dir))


def snapshot_match_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the cells in each column that match the previous day's, to measure how stable each search is."""
    return comparison.count_matching_cells(_read_letter_rows(spark, tables_dir))


def snapshot_listing_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Diff each snapshot against the previous day's to find added, removed, moved and repriced listings."""
    return comparison.diff_listings(_read_letter_rows(spark, tables_dir))
