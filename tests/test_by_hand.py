"""Tests for analysis jobs on listing histories small enough to verify by hand."""

import random
from dataclasses import astuple

import pytest

from lodgebook.config import STANDARD_FILTERS
from lodgebook.operators import comparables, misfiling
from lodgebook.plans import analysis
from lodgebook.schemas import TABLE_SCHEMAS
from tests.support.compare import values
from tests.support.tables import stored, write_tables

# Maps day -> listing number -> price.
PRICES = {
    1: {1: 100.0, 2: 50.0},
    2: {1: 200.0, 2: 400.0, 3: 10.0},
    4: {1: 100.0, 4: None},
    5: {2: 30.0, 4: 60.0},
}
MARKET = [
    {"number": number, "day": day, "price": price}
    for day, prices in PRICES.items()
    for number, price in prices.items()
]


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, rows, **options):
        history = [stored(row_id, **row) for row_id, row in enumerate(rows)]
        filters = [
            dict(zip(TABLE_SCHEMAS["search_filters"], astuple(item)))
            for item in STANDARD_FILTERS
        ]
        return job(
            spark,
            write_tables(tmp_path, listing_history=history, search_filters=filters),
            **options
        )

    return run_job


def test_price_index_chains_geometric_mean_of_matched_listings(run):
    actual = values(
        run(analysis.price_index, MARKET),
        "day(scrape_day)",
        "n_matched",
        "round(price_level, 6)",
    )
    assert actual == [(1, 0, 100), (2, 2, 400), (4, 1, 200), (5, 0, 200)]


def test_listing_churn_counts(run):
    actual = values(
        run(analysis.listing_churn, MARKET),
        "day(scrape_day)",
        "n_new",
        "n_stayed",
        "n_returned",
        "n_gone",
    )
    assert actual == [
        (1, 2, 0, 0, 0),
        (2, 1, 2, 0, 0),
        (4, 1, 1, 0, 2),
        (5, 0, 1, 1, 1),
    ]


def test_daily_summary_deduplicates_listings_keeping_latest_price(run):
    repriced_row = {
        "number": 1,
        "day": 1,
        "price": 70.0,
        "search_filter": "super_hosts",
    }
    summary_df = run(analysis.daily_market_summary, [*MARKET, repriced_row])
    actual = values(
        summary_df,
        "day(scrape_day)",
        "n_listings",
        "n_superhost",
        "n_priced",
        "median_price",
    )
    assert actual == [
        (1, 2, 1, 2, 60),
        (2, 3, 0, 3, 200),
        (4, 2, 0, 1, 100),
        (5, 2, 0, 2, 45),
    ]


def test_detects_crawl_gaps_and_price_outliers(run):
    assert values(run(analysis.crawl_gaps, MARKET), "day(gap_start)", "n_days") == [
        (3, 1)
    ]
    assert values(
        run(analysis.price_outliers, MARKET), "price", "median_price", "direction"
    ) == [(400, 50, "high")]


def test_corrected_labels_preserve_superhost_flag(run):
    rows = [
        {"search_filter": "entire_homes", "type": "Entire cabin"},
        {"search_filter": "entire_homes", "type": "Hotel room"},
        {"search_filter": "hotel_room_super_hosts", "type": "Tent"},
        {"search_filter": "hotel_room_super_hosts", "type": "Entire loft"},
    ]
    actual = values(
        run(analysis.corrected_search_labels, rows), "row_id", "corrected_filter"
    )
    assert actual == [(1, "hotel_rooms"), (3, "entire_home_super_hosts")]


def test_detects_misfiled_pages_across_blocks(run, monkeypatch):
    monkeypatch.setattr(misfiling, "_PAGES_PER_BLOCK", 2)
    labels = [
        "",
        "",
        "",
        "super_hosts",
        "",
        "",
        "super_hosts",
        "super_hosts",
        "super_hosts",
        "cabins",
        "cabins",
    ]
    listings_by_page = {
        2: [7],
        5: [1, 2, 3, 4, 5],
        7: [1, 2, 3, 4, 4],
        8: [7],
        10: [1, 2, 3, 9],
    }
    rows = [
        {"number": number, "day": page + 1, "search_filter": label}
        for page, label in enumerate(labels)
        for number in listings_by_page.get(page, [0])
    ]
    actual = values(
        run(analysis.misfiled_pages, rows),
        "day(ds)",
        "page_no",
        "day(twin_ds)",
        "n_shared",
        "is_misfiled",
    )
    assert actual == [(8, 2, 6, 4, True), (9, 3, None, 0, False), (11, 2, 6, 3, False)]


def test_comparables_rank_by_room_distance_then_facility_distance_then_url(
    run, monkeypatch
):
    monkeypatch.setattr(comparables, "_TILE_SIZE", 1)
    listings = [
        {},
        {"beds": 2.0},
        {"beds": 1.0, "gym_bool": True, "pool_bool": True},
        {"gym_bool": True},
        {"pool_bool": True},
        {"beds": 9.0},
        {"price": 0.0},
        {"type": "Tent"},
    ]
    rows = [
        {"number": number, "type": "Hut", **listing}
        for number, listing in enumerate(listings)
    ]
    comparables_df = run(analysis.comparable_listings, rows, k=4)
    actual = values(
        comparables_df.filter("endswith(url, '/0')"),
        "comp_rank",
        "right(comp_url, 1)",
        "flag_distance",
    )
    assert actual == [(1, "3", 1), (2, "4", 1), (3, "2", 2), (4, "1", 0)]
    assert comparables_df.count() == 6 * 4


def test_comparables_match_brute_force_with_mostly_unique_room_layouts(
    run, monkeypatch
):
    monkeypatch.setattr(comparables, "_TILE_SIZE", 16)
    rng = random.Random(1)
    rooms = {
        number: (rng.randrange(20) / 2, rng.randrange(20) / 2)
        for number in range(100, 300)
    }
    rows = [
        {"number": n, "type": "Hut", "beds": beds, "baths": baths}
        for n, (beds, baths) in rooms.items()
    ]

    def find_nearest(target: int) -> list[int]:
        others = (other for other in rooms if other != target)
        return sorted(
            others,
            key=lambda other: sum(
                abs(x - y) for x, y in zip(rooms[target], rooms[other])
            ),
        )[:5]

    comparables_df = run(analysis.comparable_listings, rows)
    actual = values(
        comparables_df, "int(right(url, 3))", "comp_rank", "int(right(comp_url, 3))"
    )
    assert actual == [
        (target, rank, other)
        for target in rooms
        for rank, other in enumerate(find_nearest(target), 1)
    ]
