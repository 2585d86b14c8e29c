"""End-to-end tests from a place list to listing records, using a fake site with no network access."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lodgebook.plans import fetching, planning, recording
from lodgebook.sources.web import http_get
from tests.support.compare import values
from tests.support.tables import card, page_html, stored, write_table

SEARCH_URL = "http://www.stays.example/s/Velmar/homes"


@pytest.fixture
def tables(spark, tmp_path):
    (tmp_path / "places.csv").write_text(
        "place_alias,slug\nvelmar,Velmar\nother,Other\n"
    )
    fetching.create_tables(
        spark, str(tmp_path / "tables"), places_csv=str(tmp_path / "places.csv")
    )
    return tmp_path / "tables"


def make_fake_site(down=()):
    """Stub HTTP GET: Velmar's unfiltered search returns three one-card pages; all other searches are empty."""
    results_html = page_html([card()], "1 – 20 of 41 stays")
    empty_html = page_html([], "Nothing matches")
    pages = {
        f"{SEARCH_URL}{offset}": results_html
        for offset in ("", "?items_offset=20", "?items_offset=40")
    }
    return lambda url: None if url in down else pages.get(url, empty_html)


def test_crawl_paginates_retries_and_resumes(spark, tables):
    bad_url = f"{SEARCH_URL}?items_offset=20"
    log_df = fetching.fetch_live_pages(
        spark,
        tables,
        run_id=1,
        max_tries=2,
        pause=0,
        get=make_fake_site(down=[bad_url]),
    )
    assert values(log_df, "page_id") == list(range(1, 24))
    assert values(planning.resume_frontier(spark, tables), "page_url", "n_failed") == [
        (bad_url, 2)
    ]

    log_df = fetching.fetch_live_pages(
        spark, tables, run_id=1, pause=0, get=make_fake_site()
    )
    assert values(log_df.filter("page_id > 23"), "url") == [bad_url]
    assert values(log_df, "every(fetched_at <= stored_at)") == [True]
    assert (
        values(recording.crawl_all_places(spark, tables), "place_alias", "price")
        == [("velmar", 85.0)] * 3
    )


def test_places_recorded_today_are_not_fetched(spark, tables):
    write_table(
        tables / "listing_history.parquet" / "more.parquet",
        "listing_history",
        [stored(1, day=5)],
    )
    today = date(2024, 3, 5)
    log_df = fetching.fetch_live_pages(
        spark, tables, run_id=1, skip_recorded_on=today, pause=0, get=make_fake_site()
    )
    assert values(log_df, "contains(url, '/Other/')") == [True] * 10


def test_imports_single_file_datasets_as_listing_history(spark, tmp_path):
    (tmp_path / "old").mkdir()
    out_of_order_table = pa.table(
        {"ds": ["2024-03-05", "2024-03-04"], "url": ["a", "b"]}
    )
    pq.write_table(out_of_order_table, tmp_path / "old/new velmar.parquet")
    pq.write_table(
        pa.table({"url": ["c"], "gym_bool": [True]}), tmp_path / "old/other.parquet"
    )
    (tmp_path / "places.csv").write_text(
        "place_alias,slug\nnew velmar,Velmar\nother,Other\n"
    )
    tables = str(tmp_path / "tables")
    fetching.create_tables(
        spark,
        tables,
        places_csv=str(tmp_path / "places.csv"),
        history_dir=str(tmp_path / "old"),
    )

    status_df = planning.freshness_guard(spark, tables, today=date(2024, 3, 4))
    assert values(status_df, "place_alias", "last_row_id", "is_fresh") == [
        ("new velmar", 2, True),
        ("other", 3, False),
    ]


def test_existing_tables_are_not_overwritten(spark, tables):
    with pytest.raises(Exception, match="already exists"):
        fetching.create_tables(
            spark, tables, places_csv=str(tables.parent / "places.csv")
        )


def test_http_get_encodes_url_and_returns_none_on_failure(tmp_path):
    (tmp_path / "Entire høme.html").write_text("<p>é", encoding="utf-8")
    assert http_get(f"file://{tmp_path}/Entire høme.html") == "<p>é"
    assert http_get(f"file://{tmp_path}/missing.html") is None
