"""Streaming jobs that read the fetch log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgebook.config import SITE, Site
from lodgebook.functions import paging
from lodgebook.functions.text import quoted
from lodgebook.functions.times import hour_start
from lodgebook.operators import frontier, pages
from lodgebook.operators.grouping import aggregate
from lodgebook.plans.recorder import Recorder
from lodgebook.sources.folder import DataFolder
from lodgebook.sources.tables import Tables
from lodgebook.streaming.dedup import deduplicate_by_key
from lodgebook.streaming.runner import upsert_stream_to_table, run_stream


def stream_listing_ingest(
    spark: SparkSession,
    tables_dir: str,
    data_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    site: Site = SITE,
) -> DataFrame:
    """Ingest listings from incoming pages into the datasets. Pages matching no known search go to ``unplanned_pages``.

    The stream is stateless. The datasets track which cards they already contain, so writes are idempotent for both
    redelivered pages and batches replayed after a crash.
    """
    tables = Tables(spark, tables_dir)
    folder = DataFolder(spark, data_dir)
    recorder = Recorder(tables.crawl(site), folder, folder.vocabulary(tables))
    fetch_log_df = tables.stream_spread("search_pages", files_per_batch)
    writer = fetch_log_df.writeStream.foreachBatch(
        lambda batch_df, _: recorder.record_pages(batch_df)
    )
    run_stream(writer, folder, "listing_ingest", poll_seconds)
    place_alias, *record_cols = map(quoted, recorder.datasets.record)
    return recorder.recorded().selectExpr(
        "page_id",
        "card_pos",
        place_alias,
        "CAST(ds AS DATE) AS scrape_day",
        *record_cols,
    )


def stream_crawl_health(
    spark: SparkSession,
    tables_dir: str,
    data_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    site: Site = SITE,
) -> DataFrame:
    """Maintain the ``crawl_health`` table: hourly counts of fetched, failed, cardless and late-arriving pages."""
    fetch_log_df = Tables(spark, tables_dir).stream_spread(
        "search_pages", files_per_batch
    )
    requests_df = fetch_log_df.selectExpr(
        "page_id",
        f"{hour_start('fetched_at')} AS hour_start",
        "html IS NULL AS failed",
        "stored_at > fetched_at + INTERVAL 1 HOUR AS late",
        "html",
    )
    hourly_metrics_df = aggregate(
        deduplicate_by_key(
            pages.extract_elements(
                requests_df, counts={"n_cards": site.selectors["card"]}
            ),
            ["page_id"],
        ),
        ["hour_start"],
        n_pages="count(*)",
        n_failed="count_if(failed)",
        n_cardless="count_if(NOT failed AND n_cards = 0)",
        n_cards="sum(n_cards)",
        n_late="count_if(late)",
    )
    return upsert_stream_to_table(
        hourly_metrics_df,
        DataFolder(spark, data_dir),
        "crawl_health",
        ["hour_start"],
        poll_seconds,
    )


def stream_search_completion(
    spark: SparkSession,
    tables_dir: str,
    data_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    site: Site = SITE,
) -> DataFrame:
    """Maintain the ``search_progress`` table, which tracks whether each search in a run has all its expected pages.

    The state per search is its set of distinct page numbers, which stays small however often pages are refetched.
    """
    tables = Tables(spark, tables_dir)
    fetched_df = tables.stream_spread("search_pages", files_per_batch).filter(
        "html IS NOT NULL"
    )
    parsed_df = pages.parse_search_results(
        frontier.keep_first_page_html(fetched_df, site),
        site,
        card_fields=(),
        count=True,
    )
    labelled_df = frontier.label(parsed_df, tables.crawl(site))
    page_count_expr = f"struct(fetched_at, page_id, greatest({paging.get_page_count_or_default('count_text', site)}, 1) AS n_pages)"
    progress_df = aggregate(
        labelled_df.filter("place_alias IS NOT NULL"),
        frontier.SEARCH_RUN_KEY,
        n_expected=f"max(IF(page_no = 1, {page_count_expr}, NULL)).n_pages",
        arrived="collect_set(page_no)",
        last_fetched_at="max(fetched_at)",
    ).selectExpr(
        *frontier.SEARCH_RUN_KEY,
        "n_expected",
        "CAST(size(arrived) AS BIGINT) AS n_arrived",
        "size(filter(arrived, page_no -> page_no <= n_expected)) <=> n_expected AS is_complete",
        "last_fetched_at",
    )
    return upsert_stream_to_table(
        progress_df,
        DataFolder(spark, data_dir),
        "search_progress",
        frontier.SEARCH_RUN_KEY,
        poll_seconds,
    )
