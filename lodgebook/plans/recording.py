"""Jobs that ingest search results from the fetch log into each place's dataset.

Within a run, a search is included if its first page was fetched. That page determines the page count. Repeated fetches
of a page are deduplicated to the latest, and missing pages are skipped. See ``Recorder`` for the jobs' other outputs.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from lodgebook.config import SITE, Crawl, Site
from lodgebook.plans.recorder import Recorder
from lodgebook.sources.folder import DataFolder
from lodgebook.sources.tables import Tables


def _read_crawl_log(tables: Tables, first_run: int | None) -> DataFrame:
    log_df = tables.fetch_log()
    return log_df if first_run is None else log_df.filter(log_df.run_id >= first_run)


def crawl_all_places(
    spark: SparkSession,
    tables_dir: str,
    data_dir: str | None = None,
    *,
    first_run: int | None = None,
    site: Site = SITE,
) -> DataFrame:
    """Run the daily ingestion of all searches for every configured place, at most once per place and day.

    Returns the appended records as read back from the datasets, and reports skipped places, unparseable cards and
    unknown facilities. Rerunning after an interruption completes the work without creating duplicates. With
    ``first_run``, pages from earlier runs are not read.
    """
    tables = Tables(spark, tables_dir)
    folder = DataFolder(spark, data_dir)
    recorder = Recorder(tables.crawl(site), folder, folder.vocabulary(tables))
    return recorder.record_visits(
        _read_crawl_log(tables, first_run), tables.read("listing_history")
    )


def record_searches(
    spark: SparkSession,
    tables_dir: str,
    data_dir: str | None = None,
    *,
    place_alias: str | None = None,
    search_filter: str | None = None,
    n_pages: int | None = None,
    first_run: int | None = None,
    site: Site = SITE,
) -> DataFrame:
    """Ingest all pages of each search in each run, optionally restricted to one place or search filter.

    The page count comes from the first page unless ``n_pages`` overrides it. Returns one row per page used, with its
    record count in the datasets, and reports each dataset's location. With ``first_run``, pages from earlier runs are
    not read.
    """
    tables = Tables(spark, tables_dir)
    folder = DataFolder(spark, data_dir)
    log_df, crawl = _filter_log_and_crawl(
        _read_crawl_log(tables, first_run),
        tables.crawl(site),
        place_alias,
        search_filter,
    )
    return Recorder(crawl, folder, folder.vocabulary(tables)).record_searches(
        log_df, n_pages
    )


def _filter_log_and_crawl(
    log_df: DataFrame, crawl: Crawl, place_alias: str | None, label: str | None
) -> tuple[DataFrame, Crawl]:
    """Restrict the log and crawl to one place, one search filter or both. Pages for other places are not read."""
    if label is not None:
        crawl = replace(
            crawl,
            filters=[
                search_filter
                for search_filter in crawl.filters
                if search_filter.label == label
            ],
        )
        if not crawl.filters:
            raise ValueError(f"No search has the label {label!r}")
    if place_alias is not None:
        crawl = replace(
            crawl, places=crawl.places.filter(crawl.places.place_alias == place_alias)
        )
        if (place := crawl.places.first()) is None:
            raise ValueError(f"No place has the alias {place_alias!r}")
        log_df = log_df.filter(
            log_df.url.startswith(
                crawl.site.search_prefix + place.slug + crawl.site.search_suffix
            )
        )
    return log_df, crawl


def record_searches_fixed_pages(
    spark: SparkSession,
    tables_dir: str,
    data_dir: str | None = None,
    *,
    n_pages: int = 3,
    site: Site = SITE,
) -> DataFrame:
    """Ingest the first ``n_pages`` pages of each search, regardless of the count reported on its first page."""
    return record_searches(
        spark, tables_dir, data_dir, n_pages=n_pages, site=site
    ).drop("n_pages")
