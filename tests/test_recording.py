"""Tests for search recording jobs: writes, skipped visits, reports and rerun behavior."""

from datetime import timedelta
from pathlib import Path

import pytest

from lodgebook.config import SITE, Selector, Site
from lodgebook.plans import extraction, planning, recording
from tests.support.compare import assert_same_rows, collect_rows, values
from tests.support.tables import START, card, fetch, page_html, stored, write_tables

HOUR, DAY = timedelta(hours=1), timedelta(days=1)
PLACES = [
    {"place_alias": "velmar", "slug": "Velmar"},
    {"place_alias": "a/b%", "slug": "Other"},
]
TWO_PAGE_COUNT_TEXT = "1 – 20 of 21 stays"


def write_log_tables(path: Path, *pages: dict, history: tuple[dict, ...] = ()) -> str:
    return write_tables(
        path, places=PLACES, search_pages=list(pages), listing_history=list(history)
    )


def test_daily_job_reports_skipped_visits_and_invalid_cards(spark, tmp_path, folder):
    tables = write_log_tables(
        tmp_path,
        fetch(
            1,
            "",
            page_html(
                [card(1), card(2, price_text="€85", facility_text="Wifi · Moat")]
            ),
        ),
        fetch(2, "", page_html([card(3)]), START + HOUR, run_id=2),
        fetch(3, "", page_html([card(4)]), slug="Other"),
        history=(stored(1, day=START.day, place_alias="a/b%"),),
    )
    appended_df = recording.crawl_all_places(spark, tables, folder.path)

    assert values(appended_df, "page_id", "card_pos", "price", "wifi_bool") == [
        (1, 0, 85.0, True),
        (1, 1, None, True),
    ]
    assert folder.datasets().read().count() == 2
    assert values(folder.table("visits").read(), "place_alias", "run_id", "status") == [
        ("a/b%", 1, "already_recorded"),
        ("velmar", 1, "recorded"),
        ("velmar", 2, "later_visit"),
    ]
    invalid_df = folder.report("unreadable_cards").read()
    assert values(invalid_df, "card_pos", "reasons", "price_text") == [
        (1, ["bad_price", "unknown_facility"], "€85")
    ]
    assert values(
        folder.report("unknown_facilities").read(), "facility", "n_cards"
    ) == [("Moat", 1)]


def test_daily_job_skips_days_recorded_by_previous_runs(spark, tmp_path, folder):
    page = page_html([card()])
    recording.crawl_all_places(
        spark,
        write_log_tables(tmp_path / "first", fetch(1, "", page, START + HOUR)),
        folder.path,
    )
    same_day = fetch(2, "", page, START, run_id=2)
    next_day = fetch(3, "", page, START + DAY, run_id=3)
    rerun_tables = write_log_tables(tmp_path / "second", same_day, next_day)

    assert values(
        recording.crawl_all_places(spark, rerun_tables, folder.path), "page_id"
    ) == [3]
    assert values(folder.datasets().read(), "source_id") == [1, 3]


@pytest.mark.parametrize("job", [recording.crawl_all_places, recording.record_searches])
def test_rerun_recovers_from_partial_write(spark, awkward_dir, folder, job):
    expected_result = collect_rows(job(spark, awkward_dir, folder.path))
    expected_dataset = collect_rows(folder.datasets().read())
    # Simulate a job killed while committing its output files.
    missing_file, *committed_files = sorted(
        Path(folder.datasets().path).rglob("*.parquet")
    )
    missing_file.unlink()
    original_contents = [file.read_bytes() for file in committed_files]

    assert_same_rows(job(spark, awkward_dir, folder.path), expected_result)
    assert_same_rows(folder.datasets().read(), expected_dataset)
    assert [file.read_bytes() for file in committed_files] == original_contents


@pytest.mark.parametrize("job", [recording.crawl_all_places, recording.record_searches])
def test_refetch_does_not_overwrite_stored_page(spark, tmp_path, folder, job):
    page1 = fetch(1, "", page_html([card(1)], TWO_PAGE_COUNT_TEXT))
    job(spark, write_log_tables(tmp_path / "short", page1), folder.path)
    refetch = fetch(2, "", page_html([card(1)]), START + HOUR)
    page2 = fetch(3, "?items_offset=20", page_html([card(2)]))

    assert values(
        job(
            spark,
            write_log_tables(tmp_path / "long", page1, refetch, page2),
            folder.path,
        ),
        "page_id",
    ) == [1, 3]
    assert values(folder.datasets().read(), "source_id") == [1, 3]


def test_first_run_option_skips_earlier_runs(spark, tmp_path):
    page = page_html([card()])
    tables = write_log_tables(
        tmp_path, fetch(1, "", page), fetch(2, "", page, START + DAY, run_id=2)
    )
    assert values(
        recording.crawl_all_places(spark, tables, first_run=2), "page_id"
    ) == [2]


def test_label_pages_breaks_url_ties_by_smallest_alias_and_filter(spark, tmp_path):
    places = [{"place_alias": alias, "slug": "Velmar"} for alias in "ba"]
    filters = [{"search_filter": label, "superhost": False} for label in "yx"]
    tables = write_tables(
        tmp_path, places=places, search_filters=filters, search_pages=[fetch(1, "", "")]
    )
    assert values(
        planning.label_pages(spark, tables), "place_alias", "search_filter"
    ) == [("a", "x")]


def test_records_only_requested_place_and_filter(spark, tmp_path, folder):
    tables = write_log_tables(
        tmp_path,
        fetch(
            1,
            "?superhost=true",
            page_html([card(1)], TWO_PAGE_COUNT_TEXT),
            slug="Other",
        ),
        fetch(
            2,
            "?superhost=true&items_offset=20",
            page_html([card(2), card(3)]),
            slug="Other",
        ),
        fetch(3, "", page_html([card(4)], TWO_PAGE_COUNT_TEXT), slug="Other"),
        fetch(4, "?items_offset=20", page_html([card(5)]), slug="Other"),
        fetch(5, "?superhost=true", page_html([card(6)])),
    )
    pages_df = recording.record_searches(
        spark, tables, folder.path, place_alias="a/b%", search_filter="super_hosts"
    )

    assert values(pages_df, "page_id", "page_no", "n_records") == [(1, 1, 1), (2, 2, 2)]
    [path] = values(folder.report("dataset_locations").read(), "path")
    assert values(spark.read.parquet(path), "search_filter") == ["super_hosts"] * 3
    for invalid_options in ({"place_alias": "nowhere"}, {"search_filter": "castles"}):
        with pytest.raises(ValueError):
            recording.record_searches(spark, tables, **invalid_options)


def test_strict_page_counts_fail_instead_of_falling_back(spark, tmp_path):
    valid_page = fetch(1, "", page_html([], TWO_PAGE_COUNT_TEXT))
    assert values(
        planning.page_counts(
            spark, write_log_tables(tmp_path / "good", valid_page), strict=True
        ),
        "n_pages",
    ) == [2]
    tables = write_log_tables(
        tmp_path / "bad",
        valid_page,
        fetch(2, "", page_html([], "1 – 20 of 400+ stays")),
    )
    assert values(planning.page_counts(spark, tables), "n_pages", "fallback") == [
        (1, True),
        (2, False),
    ]
    with pytest.raises(Exception, match="Unreadable result count on page 2"):
        planning.page_counts(spark, tables, strict=True).collect()


def test_large_result_count_generates_each_page_once(spark, tmp_path):
    tables = write_log_tables(
        tmp_path, fetch(1, "", page_html([], "1 – 20 of 40,021 stays"))
    )
    site = Site(commas_in_counts=True)
    assert planning.next_page_urls(spark, tables).isEmpty()
    assert values(planning.next_page_urls(spark, tables, site=site), "page_no") == list(
        range(2, 2003)
    )
    assert (
        len(
            set(
                values(
                    planning.next_page_urls(spark, tables, site=site),
                    "spark_partition_id()",
                )
            )
        )
        == 3
    )
    pending_df = planning.resume_frontier(spark, tables, site=site).filter(
        "search_filter = ''"
    )
    assert values(pending_df, "page_no") == list(range(2, 2003))


def test_selectors_are_configurable(spark, tmp_path):
    tables = write_log_tables(
        tmp_path, fetch(1, "", '<li class="tile"><b class="cost">$70 a night</b></li>')
    )
    site = SITE.with_selectors(
        {"card": Selector("LI", "tile"), "price_text": Selector("b", ("fee", "cost"))}
    )
    assert extraction.extract_cards(spark, tables).isEmpty()
    assert values(
        extraction.listings_from_pages(spark, tables, site=site), "price"
    ) == [70.0]
