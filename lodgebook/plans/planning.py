"""Jobs that plan a crawl and reconcile its fetch log with the plan."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lodgebook.config import SITE, Site
from lodgebook.functions import paging
from lodgebook.functions.text import literal
from lodgebook.functions.times import format_capture_timestamp
from lodgebook.operators import frontier, pages, visits
from lodgebook.sources.folder import DataFolder
from lodgebook.sources.tables import Tables


def pair_place_lists(
    spark: SparkSession, tables_dir: str, data_dir: str | None = None
) -> DataFrame:
    """Pair proposed slugs and aliases by position. Write invalid lists to the ``invalid_place_lists`` report."""
    tables = Tables(spark, tables_dir)
    place_lists_df = tables.read("place_lists")
    DataFolder(spark, data_dir).write_report(
        "invalid_place_lists", frontier.invalid_place_lists(place_lists_df)
    )
    return frontier.explode_place_lists(place_lists_df, tables.read("places"))


def search_plan(
    spark: SparkSession, tables_dir: str, *, site: Site = SITE
) -> DataFrame:
    """List every search for each place, with the URL of its first page."""
    tables = Tables(spark, tables_dir)
    return frontier.plan_searches(tables.crawl(site))


def freshness_guard(
    spark: SparkSession,
    tables_dir: str,
    *,
    data_dir: str | None = None,
    today: date = date(2024, 2, 4),
) -> DataFrame:
    """Flag places that were already recorded on ``today`` and can be skipped. Never reads the system clock.

    Uses the datasets in ``data_dir`` if given, otherwise the ``listing_history`` table.
    """
    tables = Tables(spark, tables_dir)
    if data_dir is None:
        return visits.freshness(
            tables.read("places"), tables.read("listing_history"), today
        )
    stored_df = (
        DataFolder(spark, data_dir).datasets().scan(columns=visits.FRESHNESS_COLUMNS)
    )
    freshness_df = visits.stored_freshness(tables.read("places"), stored_df, today)
    return freshness_df.select("place_alias", "last_row_id", "last_day", "is_fresh")


def label_pages(
    spark: SparkSession, tables_dir: str, *, site: Site = SITE
) -> DataFrame:
    """Label each logged page with its place, search, page number, capture timestamp and size."""
    tables = Tables(spark, tables_dir)
    log_df = tables.read("search_pages").selectExpr(
        "page_id", "run_id", "url", "fetched_at", "length(html) AS html_chars"
    )
    return frontier.label(log_df.distinct(), tables.crawl(site)).selectExpr(
        "page_id",
        *frontier.PAGE_KEY,
        f"{format_capture_timestamp('fetched_at')} AS ds",
        "html_chars",
    )


def result_counts(
    spark: SparkSession, tables_dir: str, *, site: Site = SITE
) -> DataFrame:
    """Parse the search's total result count and the displayed result range from each page."""
    log_df = Tables(spark, tables_dir).fetch_log().select("page_id", "html")
    return pages.with_result_count(pages.extract_count_texts(log_df, site))


def page_counts(
    spark: SparkSession, tables_dir: str, *, strict: bool = False, site: Site = SITE
) -> DataFrame:
    """Compute the search's page count from each fetched page. With ``strict``, an unparseable count fails the job."""
    fetched_df = (
        Tables(spark, tables_dir)
        .fetch_log()
        .filter("html IS NOT NULL")
        .select("page_id", "html")
    )
    return pages.with_page_count(
        pages.extract_count_texts(fetched_df, site), site, strict
    ).drop("count_text")


def next_page_urls(
    spark: SparkSession, tables_dir: str, *, site: Site = SITE
) -> DataFrame:
    """Generate the remaining pagination URLs for each fetched first page, including those of unplanned searches."""
    log_df = (
        Tables(spark, tables_dir).fetch_log().select("page_id", "run_id", "url", "html")
    )
    first_pages_df = log_df.filter(
        f"html IS NOT NULL AND NOT contains(url, {literal(paging.OFFSET_PARAMETER)})"
    )
    page_counts_df = pages.with_page_count(
        pages.extract_count_texts(first_pages_df, site), site
    )
    return frontier.plan_next_pages(page_counts_df, site=site).select(
        "page_id", "page_no", "run_id", "page_url"
    )


def resume_frontier(
    spark: SparkSession, tables_dir: str, *, site: Site = SITE
) -> DataFrame:
    """List each run's pending pages for the places it has started crawling."""
    tables = Tables(spark, tables_dir)
    return frontier.find_pending_pages(tables.fetch_log(), tables.crawl(site))


def search_completeness(
    spark: SparkSession, tables_dir: str, *, site: Site = SITE
) -> DataFrame:
    """Compare each search's fetched listing count with its reported total to detect incomplete or capped searches."""
    tables = Tables(spark, tables_dir)
    fetched_df = frontier.read_fetches(tables.fetch_log(), tables.crawl(site), ["href"])
    return frontier.compute_completeness(
        frontier.select_search_pages(fetched_df, site), site
    )
