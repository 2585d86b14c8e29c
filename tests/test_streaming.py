"""Tests that streaming results are independent of arrival order, micro-batch boundaries and crashes."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from operator import itemgetter
from pathlib import Path

import pytest

from lodgebook.streaming import cards, pages
from tests.support import plain_crawl
from tests.support.compare import (
    assert_same_rows,
    collect_rows,
    read_table_rows,
    values,
)
from tests.support.tables import (
    captured,
    card,
    fetch,
    page_html,
    write_table,
    write_tables,
)

STREAMS = {
    pages.stream_listing_ingest: "search_pages",
    pages.stream_crawl_health: "search_pages",
    pages.stream_search_completion: "search_pages",
    cards.stream_current_prices: "card_texts",
    cards.stream_unknown_facilities: "card_texts",
}


def run_stream_with_disruptions(spark, job, table, source_dir, landing_dir, folder):
    """Stream a table's rows in random order as three files, with a crash after the second and the third a year late."""
    rows = read_table_rows(source_dir, table)
    random.Random(1).shuffle(rows)
    tables = write_tables(landing_dir, places=read_table_rows(source_dir, "places"))
    files = [
        landing_dir / f"{table}.parquet" / f"{number}.parquet" for number in range(3)
    ]
    write_table(files[0], table, rows[0::3])
    write_table(files[1], table, rows[1::3])
    job(spark, tables, folder.path, files_per_batch=1)

    # Simulate a crash after the second micro-batch is written but before it is recorded in the commit log.
    [commits_dir] = Path(folder.path).glob("streams/*/commits")
    (commits_dir / "1").unlink()
    (commits_dir / ".1.crc").unlink(missing_ok=True)

    write_table(files[2], table, rows[2::3])
    one_year_ago = files[0].stat().st_mtime - 365 * 86_400
    os.utime(files[2], (one_year_ago, one_year_ago))
    job(spark, tables, folder.path, files_per_batch=1)
    return job(spark, tables, folder.path)


@pytest.mark.parametrize("job", STREAMS)
def test_stream_handles_out_of_order_data_and_restarts(
    spark, awkward_dir, tmp_path, folder, job
):
    assert_same_rows(
        run_stream_with_disruptions(
            spark, job, STREAMS[job], awkward_dir, tmp_path, folder
        ),
        job(spark, awkward_dir),
    )


def assert_one_card_per_observation(observations_df, tables_dir):
    candidates = {
        row["card_id"]: {
            "place_alias": row["place_alias"],
            "url": f"http://stays.example{row['href']}".split("?")[0],
            "scrape_day": row["fetched_at"].date(),
            "card_id": row["card_id"],
            "search_filter": row["search_filter"],
            "price": plain_crawl.parse_price(row["price_text"]),
        }
        for row in read_table_rows(tables_dir, "card_texts")
        if row["href"] is not None
    }
    dedup_key = itemgetter("place_alias", "url", "scrape_day")
    actual_rows = collect_rows(observations_df)
    assert all(row == candidates[row["card_id"]] for row in actual_rows)
    assert sorted(map(dedup_key, actual_rows)) == sorted(
        set(map(dedup_key, candidates.values()))
    )


def test_daily_observations_are_deduplicated(spark, tables_dir):
    assert_one_card_per_observation(
        cards.stream_daily_sightings(spark, tables_dir), tables_dir
    )


def test_daily_observations_handle_out_of_order_data_and_restarts(
    spark, awkward_dir, tmp_path, folder
):
    observations_df = run_stream_with_disruptions(
        spark, cards.stream_daily_sightings, "card_texts", awkward_dir, tmp_path, folder
    )
    assert_one_card_per_observation(observations_df, awkward_dir)


def test_polling_stream_processes_files_on_arrival(spark, tmp_path, folder):
    landing_dir = tmp_path / "card_texts.parquet"
    table = folder.table("current_prices")
    landing_dir.mkdir()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            cards.stream_current_prices,
            spark,
            str(tmp_path),
            folder.path,
            poll_seconds=1,
        )
        try:
            for n_cards in (1, 2):
                write_table(
                    tmp_path / "upload",
                    "card_texts",
                    [captured(n_cards, price_text=f"${n_cards}")],
                )
                (tmp_path / "upload").rename(landing_dir / f"{n_cards}.parquet")
                deadline = time.monotonic() + 120
                while not (
                    table.exists() and values(table.read(), "n_cards") == [n_cards]
                ):
                    assert time.monotonic() < deadline and not future.done()
                    time.sleep(0.2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert values(future.result(), "price", "min_price") == [(2.0, 1.0)]


def test_pages_without_matching_search_are_quarantined(spark, tmp_path, folder):
    unmatched_page = fetch(2, "?adults=2", page_html([card()]))
    fetch_log = [fetch(1, "", page_html([card()])), unmatched_page, unmatched_page]
    tables = write_tables(
        tmp_path,
        places=[{"place_alias": "velmar", "slug": "Velmar"}],
        search_pages=fetch_log,
    )
    assert values(
        pages.stream_listing_ingest(spark, tables, folder.path), "page_id"
    ) == [1]
    assert values(folder.table("unplanned_pages").read(), "page_url") == [
        unmatched_page["url"]
    ]
