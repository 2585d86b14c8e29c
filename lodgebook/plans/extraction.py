"""Jobs that extract listing cards and records from HTML pages and monitor selector health."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from lodgebook.config import SITE, Selector, Site
from lodgebook.operators import frontier, pages, records, redesign
from lodgebook.sources.folder import DataFolder
from lodgebook.sources.tables import Tables, collect_settings

OUTLINE_COUNTS = {"n_links": Selector("a")}
OUTLINE_FIELDS = {
    "first_href": Selector("a", attribute="href"),
    "meta_content": Selector("meta", attribute="content"),
    "heading": Selector("h1"),
    "ad_text": Selector("div", ("ad",)),
    "article_text": Selector("article"),
    "second_item": Selector("li", nth=1),
}


def listings_from_pages(
    spark: SparkSession, tables_dir: str, *, site: Site = SITE
) -> DataFrame:
    """Parse the cards on all fetched pages into typed listing records. Malformed cards or pages never fail the job."""
    tables = Tables(spark, tables_dir)
    fetched_df = (
        tables.fetch_log()
        .filter("html IS NOT NULL")
        .select("page_id", "url", "fetched_at", "html")
    )
    results_df = pages.deduplicate_pages(pages.parse_search_results(fetched_df, site))
    cards_df = pages.explode_cards(frontier.label(results_df, tables.crawl(site)))
    return records.build_listing_records(
        cards_df, tables.vocabulary(), ["page_id", "card_pos", "place_alias"], site
    )


def extract_cards(
    spark: SparkSession, tables_dir: str, *, site: Site = SITE
) -> DataFrame:
    """Split each fetched page into listing cards and extract the raw strings matched by the site's selectors."""
    return pages.extract_card_rows(
        Tables(spark, tables_dir).fetch_log().select("page_id", "html"), site
    )


def select_page_elements(
    spark: SparkSession,
    tables_dir: str,
    *,
    fields: Mapping[str, Selector] = OUTLINE_FIELDS,
    counts: Mapping[str, Selector] = OUTLINE_COUNTS,
) -> DataFrame:
    """Extract text, attributes and element counts from arbitrary web pages. The defaults produce a page outline."""
    return pages.extract_elements(
        Tables(spark, tables_dir).read_spread("pages").select("page_id", "html"),
        fields,
        counts,
    )


def selector_health(
    spark: SparkSession, tables_dir: str, *, site: Site = SITE
) -> DataFrame:
    """Report how often each card field is missing per day. A spike indicates that the site changed its markup."""
    return redesign.count_missing_fields(Tables(spark, tables_dir).fetch_log(), site)


def markup_class_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List every HTML tag and CSS class in the fetched pages with the days on which it was seen."""
    return redesign.compute_class_stats(Tables(spark, tables_dir).fetch_log())


def repair_selectors(
    spark: SparkSession,
    tables_dir: str,
    data_dir: str | None = None,
    *,
    site: Site = SITE,
) -> DataFrame:
    """Find replacement CSS classes for selectors broken by a site redesign, and reparse the pages that use them.

    The classes are written to the ``selector_replacements`` report, to be reviewed and added to the site config
    manually.
    """
    log_df = Tables(spark, tables_dir).fetch_log()
    report = DataFolder(spark, data_dir).write_report(
        "selector_replacements", redesign.find_replacements(log_df, site)
    )
    replacements = dict(
        collect_settings(report.read().select("field", "class_name"), "selectors")
    )
    return redesign.reparse_cards(log_df, replacements, site)
