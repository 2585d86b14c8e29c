"""Plan the searches and pages to crawl, and match fetched pages to that plan."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from lodgebook.config import SITE, Crawl, Site
from lodgebook.functions import paging
from lodgebook.functions.names import search_alias
from lodgebook.functions.text import first_part, literal, literal_array
from lodgebook.operators.grouping import aggregate, last_by, alias_expressions
from lodgebook.operators.pages import (
    extract_count_texts,
    parse_search_results,
    with_result_count,
)
from lodgebook.schemas import CARD_TEXT_COLUMNS
from lodgebook.sources.scratch import checkpoint

SEARCH_RUN_KEY = ["run_id", "place_alias", "search_filter"]
PAGE_KEY = [*SEARCH_RUN_KEY, "page_no"]
FETCH_ORDER = ["fetched_at", "page_id"]

_PAGES_PER_BLOCK = 1000
_LIST_ERROR_SQL = """CASE WHEN slugs IS NULL OR aliases IS NULL THEN 'missing_list'
                      WHEN size(slugs) != size(aliases) THEN 'unequal_lengths'
                      WHEN exists(concat(slugs, aliases), entry -> entry IS NULL) THEN 'null_entry' END"""


def invalid_place_lists(place_lists: DataFrame) -> DataFrame:
    """Return the place lists whose ``slugs`` and ``aliases`` fail validation, with the ``reason``."""
    return place_lists.selectExpr(
        "list_id",
        f"{_LIST_ERROR_SQL} AS reason",
        "array_size(slugs) AS n_slugs",
        "array_size(aliases) AS n_aliases",
    ).filter("reason IS NOT NULL")


def explode_place_lists(place_lists: DataFrame, places: DataFrame) -> DataFrame:
    """Explode each valid list into one row per entry; ``is_listed`` flags aliases that are already in ``places``."""
    entries = (
        place_lists.filter(f"{_LIST_ERROR_SQL} IS NULL")
        .selectExpr("list_id", "posexplode(arrays_zip(slugs, aliases)) AS (pos, pair)")
        .selectExpr(
            "list_id", "pos", "pair.slugs AS slug", "pair.aliases AS place_alias"
        )
    )
    return entries.join(
        places.selectExpr("place_alias", "true AS listed"), "place_alias", "left"
    ).selectExpr(
        "list_id",
        "pos",
        "slug",
        "place_alias",
        f"{paging.parse_city('slug')} AS city",
        "listed IS NOT NULL AS is_listed",
    )


def plan_searches(crawl: Crawl) -> DataFrame:
    """Return one row per place and filter, with the search alias and URL. All columns except ``slug`` are kept.

    The filters are exploded from a literal array, which avoids a join.
    """
    labels = literal_array(search_filter.label for search_filter in crawl.filters)
    query_strings = literal_array(
        search_filter.query_string for search_filter in crawl.filters
    )
    filters_expr = f"inline(arrays_zip({labels}, {query_strings})) AS (search_filter, query_string)"
    return crawl.places.selectExpr("*", filters_expr).selectExpr(
        "* EXCEPT (slug, query_string)",
        f"{paging.parse_city('slug')} AS city",
        f"{search_alias('place_alias', 'search_filter')} AS search_alias",
        f"{paging.build_search_url('slug', 'query_string', crawl.site)} AS search_url",
    )


def label(pages: DataFrame, crawl: Crawl) -> DataFrame:
    """Replace ``url`` with ``place_alias``, ``search_filter`` and ``page_no``, which are null for unplanned pages.

    Pages are joined on their first-page URL, so the plan needs no rows for later pages. An offset is accepted only
    if rebuilding the URL from its parsed parts reproduces it exactly. If several searches share a URL, the page is
    assigned to the one with the lowest alias, then the lowest filter label.
    """
    searches_by_url = aggregate(
        plan_searches(crawl),
        ["search_url"],
        owner="min(struct(place_alias, search_filter))",
    )
    plan = searches_by_url.select("search_url", "owner.*").hint("rebalance")
    passthrough_cols = [name for name in pages.columns if name != "url"]
    url_parts = {
        "first_url": paging.get_first_page_url("url"),
        "page_no": paging.parse_page_number("url", crawl.site),
    }
    rebuilt_url = paging.page_url("first_url", "page_no", crawl.site)
    return (
        pages.selectExpr("*", *alias_expressions(url_parts))
        .selectExpr(
            *passthrough_cols,
            "page_no",
            f"IF({rebuilt_url} = url, first_url, url) AS search_url",
        )
        .join(plan, "search_url", "left")
        .selectExpr(
            *passthrough_cols,
            "place_alias",
            "search_filter",
            "IF(place_alias IS NULL, NULL, page_no) AS page_no",
        )
    )


def read_fetches(
    fetch_log: DataFrame, crawl: Crawl, card_fields: Sequence[str] = CARD_TEXT_COLUMNS
) -> DataFrame:
    """Label successful fetches of planned searches and parse ``count_text`` and ``cards``. Duplicates are kept."""
    fetches = fetch_log.filter(
        f"html IS NOT NULL AND startswith(url, {literal(crawl.site.search_prefix)})"
    )
    results = parse_search_results(
        fetches.select("run_id", *FETCH_ORDER, "url", "html"),
        crawl.site,
        card_fields,
        count=True,
    )
    return label(results, crawl).filter("place_alias IS NOT NULL")


def _explode_page_numbers(
    searches: DataFrame, first_page: int, last_page_expr: str
) -> DataFrame:
    """Return one row per search and ``page_no``, repartitioning blocks of pages so that huge counts cause no skew."""
    block_starts = f"IF({last_page_expr} < {first_page}, array(), sequence({first_page}, {last_page_expr}, {_PAGES_PER_BLOCK}))"
    # Set the partition count explicitly: block rows are small, so AQE would coalesce them into a single partition.
    n_partitions = searches.sparkSession.sparkContext.defaultParallelism
    return (
        searches.selectExpr("*", f"explode({block_starts}) AS block")
        .repartition(n_partitions)
        .selectExpr(
            "* EXCEPT (block)",
            f"explode(sequence(block, least(block + {_PAGES_PER_BLOCK - 1}, {last_page_expr}))) AS page_no",
        )
    )


def plan_next_pages(first_pages: DataFrame, site: Site = SITE) -> DataFrame:
    """Expand each first page into one row per ``page_no`` from 2 to ``n_pages``, with its ``page_url``."""
    page_url = paging.page_url("url", "page_no", site)
    return _explode_page_numbers(first_pages, 2, "n_pages").selectExpr(
        "*", f"{page_url} AS page_url"
    )


def select_search_pages(
    fetches: DataFrame,
    site: Site = SITE,
    n_pages: int | None = None,
    priority_conditions: Sequence[str] = (),
) -> DataFrame:
    """Select one fetch for each page of each search and run, and add the search's ``n_pages``.

    ``fetches`` comes from ``read_fetches``. The latest fetch of a page is kept, but fetches that meet the SQL
    ``priority_conditions`` take precedence. Searches without a first page are dropped. The page count is parsed
    from the first page's ``count_text`` unless ``n_pages`` is given.

    Fetches are deduplicated first, so each window partition holds only the few page numbers of one search.
    """
    value_cols = [name for name in fetches.columns if name not in PAGE_KEY]
    deduplicated = last_by(
        fetches, PAGE_KEY, [*priority_conditions, *FETCH_ORDER], value_cols
    )
    page_count = (
        paging.get_page_count_or_default("count_text", site)
        if n_pages is None
        else str(int(n_pages))
    )
    search_page_count = f"max(IF(page_no = 1, {page_count}, NULL)) OVER (PARTITION BY {', '.join(SEARCH_RUN_KEY)})"
    return deduplicated.selectExpr("*", f"{search_page_count} AS n_pages").filter(
        "page_no = 1 OR page_no <= n_pages"
    )


def keep_first_page_html(fetch_log: DataFrame, site: Site = SITE) -> DataFrame:
    """Return requests with a ``succeeded`` flag. Only first pages keep ``html``, as they determine the page count."""
    first_page_html = (
        f"IF({paging.parse_page_number('url', site)} = 1, html, NULL) AS html"
    )
    return fetch_log.selectExpr(
        "run_id", *FETCH_ORDER, "url", "html IS NOT NULL AS succeeded", first_page_html
    )


def find_pending_pages(fetch_log: DataFrame, crawl: Crawl) -> DataFrame:
    """Return the pages each run is missing for the places it has started, with the number of failed attempts."""
    site = crawl.site
    attempts = label(
        extract_count_texts(keep_first_page_html(fetch_log, site), site), crawl
    ).filter("place_alias IS NOT NULL")
    status_exprs = [
        "succeeded",
        f"{paging.get_page_count_or_default('count_text', site)} AS n_pages",
    ]
    page_status = checkpoint(
        last_by(
            attempts,
            PAGE_KEY,
            ["succeeded", *FETCH_ORDER],
            status_exprs,
            n_tries="count(*)",
        )
    )

    started_places = (
        page_status.select("run_id", "place_alias")
        .distinct()
        .join(crawl.places, "place_alias")
    )
    page_counts = page_status.filter("page_no = 1").select(*SEARCH_RUN_KEY, "n_pages")
    searches = plan_searches(replace(crawl, places=started_places)).join(
        page_counts, SEARCH_RUN_KEY, "left"
    )
    expected_pages = _explode_page_numbers(searches, 1, "greatest(n_pages, 1)")
    pending_pages = expected_pages.join(page_status, PAGE_KEY, "left").filter(
        "succeeded IS NOT TRUE"
    )
    page_url = paging.page_url("search_url", "page_no", site)
    return pending_pages.selectExpr(
        *PAGE_KEY, f"{page_url} AS page_url", "coalesce(n_tries, 0) AS n_failed"
    )


def compute_completeness(search_pages: DataFrame, site: Site = SITE) -> DataFrame:
    """Compare the number of listings on the selected pages with the first page's total, per search and run."""
    cards = with_result_count(search_pages).selectExpr(
        *PAGE_KEY, "total", "capped", "posexplode_outer(cards.href) AS (card_pos, href)"
    )
    search_stats = aggregate(
        cards,
        SEARCH_RUN_KEY,
        total="max(IF(page_no = 1, total, NULL))",
        capped="max(IF(page_no = 1, capped, NULL))",
        n_pages_used="count_if(coalesce(card_pos, 0) = 0)",
        n_cards="count(card_pos)",
        n_listings=f"count(DISTINCT {first_part('href', '?')})",
    )
    shortfall = f"IF(total IS NULL, NULL, greatest(least(total, {site.max_results}) - n_listings, 0))"
    return search_stats.selectExpr("*", f"{shortfall} AS shortfall")
