"""Detect pages of filtered searches that were fetched without their filter, using only the stored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lodgebook.operators.grouping import aggregate, join_groups, with_global_row_number
from lodgebook.sources.scratch import stage

_PAGE_KEY = ["place_alias", "ds", "search_filter"]
_PAGES_PER_BLOCK = 10_000


def _with_search_boundaries(pages: DataFrame) -> DataFrame:
    """Add each page's row number (``turn``) and the starting row numbers of its search and the last unfiltered one.

    Windows are partitioned by block, so no window partition holds all pages of a heavily crawled place.
    """
    numbered = with_global_row_number(pages, _PAGE_KEY, "turn")
    continuations = numbered.selectExpr(
        "place_alias", "search_filter", "turn + 1 AS turn", "true AS goes_on"
    )
    with_starts = numbered.join(
        continuations, ["turn", "place_alias", "search_filter"], "left"
    ).selectExpr(
        *numbered.columns,
        f"turn DIV {_PAGES_PER_BLOCK} AS block",
        "IF(goes_on, NULL, turn) AS opens",
        "IF(goes_on OR search_filter != '', NULL, turn) AS opens_unfiltered",
    )
    prior_window = "OVER (PARTITION BY place_alias ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    blocks = aggregate(
        with_starts,
        ["place_alias", "block"],
        own="max(opens)",
        unfiltered="max(opens_unfiltered)",
    )
    prior_starts = blocks.selectExpr(
        "place_alias",
        "block",
        f"max(own) {prior_window} AS own",
        f"max(unfiltered) {prior_window} AS unfiltered",
    )
    running_window = "OVER (PARTITION BY place_alias, block ORDER BY turn)"
    return with_starts.join(prior_starts, ["place_alias", "block"]).selectExpr(
        *numbered.columns,
        f"coalesce(max(opens) {running_window}, own) AS search_start",
        f"coalesce(max(opens_unfiltered) {running_window}, unfiltered) AS unfiltered_start",
    )


def detect_misfiled_pages(history: DataFrame) -> DataFrame:
    """Compare each filtered search page after the first with the same page of the preceding unfiltered search.

    ``is_misfiled`` is true if the two pages share at least 80% of the listings on the larger one.
    """
    timestamped = history.filter("ds IS NOT NULL").fillna({"search_filter": ""})
    listings = stage(timestamped.select(*_PAGE_KEY, "url").distinct())
    listing_counts = aggregate(listings, _PAGE_KEY, n_listings="count(*)")
    pages = _with_search_boundaries(listing_counts).selectExpr(
        "*", "INT(turn - search_start + 1) AS page_no"
    )
    unfiltered_pages = pages.filter("search_filter = ''").selectExpr(
        "place_alias",
        "unfiltered_start",
        "page_no",
        "ds AS twin_ds",
        "n_listings AS n_on_twin",
    )
    candidate_pages = pages.filter("search_filter != '' AND page_no > 1")
    page_pairs = stage(
        join_groups(
            candidate_pages,
            unfiltered_pages,
            ["place_alias", "unfiltered_start", "page_no"],
            "left",
        )
    )

    unfiltered_listings = listings.filter("search_filter = ''").selectExpr(
        "place_alias", "ds AS twin_ds", "url"
    )
    shared_listings = listings.join(page_pairs, _PAGE_KEY).join(
        unfiltered_listings, unfiltered_listings.columns, "left_semi"
    )
    return page_pairs.join(
        aggregate(shared_listings, _PAGE_KEY, n="count(*)"), _PAGE_KEY, "left"
    ).selectExpr(
        "place_alias",
        "search_filter",
        "ds",
        "page_no",
        "twin_ds",
        "n_listings",
        "coalesce(n, 0) AS n_shared",
        "coalesce(5 * n >= 4 * greatest(n_listings, n_on_twin), false) AS is_misfiled",
    )
