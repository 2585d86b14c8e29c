"""Compare HTML and CSV parsing jobs with row-by-row reference implementations built on standard library parsers."""

import csv
import io

import pytest

from lodgebook.plans import extraction, planning, recording, snapshots
from lodgebook.schemas import LETTER_COLUMNS, LIST_COLUMNS
from lodgebook.streaming import pages
from tests.support.compare import assert_same_rows, read_table_rows
from tests.support.plain_crawl import ReferenceCrawl, pick
from tests.support.tables import BOM

PAGE_JOBS = [
    extraction.extract_cards,
    extraction.listings_from_pages,
    extraction.select_page_elements,
    extraction.selector_health,
    extraction.markup_class_census,
    planning.result_counts,
    planning.page_counts,
    planning.next_page_urls,
    planning.resume_frontier,
    planning.search_completeness,
    recording.crawl_all_places,
    recording.record_searches,
    recording.record_searches_fixed_pages,
    snapshots.raw_snapshot_create,
    snapshots.daily_csv_snapshots,
    snapshots.snapshot_round_trip,
    pages.stream_listing_ingest,
    pages.stream_crawl_health,
    pages.stream_search_completion,
]


@pytest.fixture(scope="module")
def plain_crawl(tables_dir):
    return ReferenceCrawl(tables_dir)


@pytest.mark.parametrize("job", PAGE_JOBS)
def test_page_job_matches_reference(results, plain_crawl, job):
    assert_same_rows(results[job].result(), getattr(plain_crawl, job.__name__)())


def parse_csv_rows(body: str) -> list[dict]:
    records = []
    try:
        records.extend(
            filter(
                None,
                csv.reader(
                    io.StringIO(body.removeprefix(BOM), newline=""), strict=True
                ),
            )
        )
    except csv.Error as error:
        assert "unexpected end" in str(error)
    header, *records = records or [[]]
    if sorted(header) not in (sorted(LETTER_COLUMNS), sorted(LIST_COLUMNS)):
        return []
    null_row = dict.fromkeys(LETTER_COLUMNS + LIST_COLUMNS)
    return [
        {
            "row_no": row_no,
            **null_row,
            **{name: value for name, value in zip(header, record) if value},
        }
        for row_no, record in enumerate(records)
        if len(record) == len(header)
    ]


def test_csv_snapshot_load_matches_reference(spark, tables_dir):
    files = read_table_rows(tables_dir, "csv_files")
    expected = [
        {"file_name": file["file_name"], **row}
        for file in files
        for row in parse_csv_rows(file["body"])
    ]
    assert_same_rows(snapshots.csv_snapshot_load(spark, tables_dir), expected)


def test_multi_snapshot_scan_matches_reference(spark, tables_dir):
    bodies = {
        file["file_name"]: file["body"]
        for file in read_table_rows(tables_dir, "csv_files")
    }
    expected = [
        {
            "place_alias": place["place_alias"],
            "search_filter": label,
            **pick(row, "row_no", *LIST_COLUMNS),
        }
        for place in read_table_rows(tables_dir, "places")
        for label in snapshots.SCANNED_LABELS
        for row in parse_csv_rows(
            bodies.get(
                f"{place['place_alias']}{label and '_'}{label}_2024-01-12.csv", ""
            )
        )
    ]
    assert_same_rows(snapshots.multi_snapshot_scan(spark, tables_dir), expected)
