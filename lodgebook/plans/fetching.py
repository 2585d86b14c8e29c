"""Jobs that create and populate the input tables. No other jobs write to ``tables_dir``."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import astuple, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lodgebook.config import SITE, STANDARD_FACILITIES, STANDARD_FILTERS, Site
from lodgebook.operators import frontier
from lodgebook.operators.grouping import with_global_row_number
from lodgebook.plans.planning import freshness_guard
from lodgebook.schemas import TABLE_SCHEMAS, build_schema
from lodgebook.sources import web
from lodgebook.sources.datasets import read_place_files
from lodgebook.sources.scratch import checkpoint
from lodgebook.sources.tables import Tables


def create_tables(
    spark: SparkSession,
    tables_dir: str,
    *,
    places_csv: str,
    history_dir: str | None = None,
) -> DataFrame:
    """Initialize the input tables from a CSV file with the header ``place_alias,slug``, and return the places.

    Seeds the standard search filters and facilities. History is loaded from the ``{alias}.parquet`` files in
    ``history_dir``, such as those written by a single-machine crawler. All other tables start empty. Fails if a table
    already exists.
    """
    seed_rows = {
        "search_filters": list(map(astuple, STANDARD_FILTERS)),
        "facilities": [
            (facility.name, pos)
            for pos, facility in enumerate(STANDARD_FACILITIES, start=1)
        ],
    }
    table_dfs = {
        name: spark.createDataFrame(
            seed_rows.get(name, []), build_schema(TABLE_SCHEMAS[name])
        ).coalesce(1)
        for name in TABLE_SCHEMAS
    }
    reader = spark.read.options(header=True, enforceSchema=False, mode="FAILFAST")
    table_dfs["places"] = reader.csv(places_csv, build_schema(TABLE_SCHEMAS["places"]))
    if history_dir:
        history_df = with_global_row_number(
            read_place_files(spark, history_dir), ["place_alias", "row_no"], "row_id"
        )
        table_dfs["listing_history"] = history_df.select(
            *TABLE_SCHEMAS["listing_history"]
        )
    tables = Tables(spark, tables_dir)
    for name, df in table_dfs.items():
        df.write.parquet(tables.path(name))
    return tables.read("places")


def fetch_live_pages(
    spark: SparkSession,
    tables_dir: str,
    *,
    run_id: int,
    skip_recorded_on: date | None = None,
    data_dir: str | None = None,
    max_tries: int = 3,
    connections: int = 4,
    pause: float = 1.0,
    site: Site = SITE,
    get: Callable[[str], str | None] = web.http_get,
) -> DataFrame:
    """Fetch all pages of every planned search into ``search_pages``, and return the run's fetch log.

    The crawl runs in batches: first pages, then the pages still pending according to the log, until each has been
    fetched or attempted ``max_tries`` times. The log is the only state, so rerunning with the same ``run_id`` resumes
    the crawl. Places whose history, or dataset in ``data_dir``, ends on ``skip_recorded_on`` are skipped.
    """
    tables = Tables(spark, tables_dir)
    crawl = tables.crawl(site)
    if skip_recorded_on is not None:
        fresh_df = freshness_guard(
            spark, tables_dir, data_dir=data_dir, today=skip_recorded_on
        ).filter("is_fresh")
        crawl = replace(
            crawl, places=crawl.places.join(fresh_df, "place_alias", "left_anti")
        )
    first_pages_df = checkpoint(
        frontier.plan_searches(crawl).selectExpr("search_url AS url")
    )

    while True:
        log_df = tables.read("search_pages")
        run_log_df = log_df.filter(log_df.run_id == run_id)
        pending_df = frontier.find_pending_pages(run_log_df, tables.crawl(site)).filter(
            f"n_failed < {int(max_tries)}"
        )
        urls_df = (
            first_pages_df.join(run_log_df, "url", "left_anti")
            .union(pending_df.select("page_url"))
            .distinct()
        )
        requests_df = with_global_row_number(urls_df, ["url"], "request_no")
        if requests_df.isEmpty():
            return run_log_df
        max_page_id = log_df.selectExpr("coalesce(max(page_id), 0)").first()[0]
        requests_df = requests_df.selectExpr(
            f"{max_page_id}L + request_no AS page_id",
            f"{int(run_id)}L AS run_id",
            "url",
        )
        web.fetch(requests_df, connections, pause, get).write.mode("append").parquet(
            tables.path("search_pages")
        )
