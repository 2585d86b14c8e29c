"""Streaming jobs over captured listing cards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgebook.config import SITE, Site
from lodgebook.functions.cards import build_listing_url, parse_nightly_price
from lodgebook.operators.grouping import aggregate
from lodgebook.operators.vocabulary import unknown_sightings
from lodgebook.sources.folder import DataFolder
from lodgebook.sources.tables import Tables
from lodgebook.streaming.dedup import deduplicate_by_key
from lodgebook.streaming.runner import upsert_stream_to_table, run_stream

_SCRAPE_DAY_EXPR = "CAST(fetched_at AS DATE) AS scrape_day"


def _read_cards_with_url(
    tables: Tables, files_per_batch: int | None, site: Site
) -> DataFrame:
    cards_df = tables.stream("card_texts", files_per_batch).filter("href IS NOT NULL")
    return cards_df.selectExpr(
        "*",
        f"{build_listing_url('href', site.host)} AS url",
        f"{parse_nightly_price('price_text')} AS price",
    )


def stream_current_prices(
    spark: SparkSession,
    tables_dir: str,
    data_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    site: Site = SITE,
) -> DataFrame:
    """Upsert each listing's latest price and price range into ``current_prices``, including late-arriving cards."""
    prices_df = aggregate(
        _read_cards_with_url(Tables(spark, tables_dir), files_per_batch, site).filter(
            "price IS NOT NULL"
        ),
        ["url"],
        newest="max(struct(fetched_at, card_id, price))",
        min_price="min(price)",
        max_price="max(price)",
        n_cards="count(*)",
    ).selectExpr(
        "url",
        "newest.card_id",
        "newest.fetched_at",
        "newest.price",
        "min_price",
        "max_price",
        "n_cards",
    )
    return upsert_stream_to_table(
        prices_df, DataFolder(spark, data_dir), "current_prices", ["url"], poll_seconds
    )


def stream_daily_sightings(
    spark: SparkSession,
    tables_dir: str,
    data_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    site: Site = SITE,
) -> DataFrame:
    """Deduplicate cards by place, listing and day, appending the first to arrive to the ``sightings`` directory.

    Spark's file sink logs the files of each committed batch, which guarantees exactly-once output.
    """
    folder = DataFolder(spark, data_dir)
    cards_df = _read_cards_with_url(Tables(spark, tables_dir), files_per_batch, site)
    sightings_df = deduplicate_by_key(
        cards_df.selectExpr(
            "place_alias", "url", _SCRAPE_DAY_EXPR, "card_id", "search_filter", "price"
        ),
        ["place_alias", "url", "scrape_day"],
    )
    path = folder.sightings_path()
    run_stream(
        sightings_df.writeStream.format("parquet").option("path", path),
        folder,
        "daily_sightings",
        poll_seconds,
    )
    return spark.read.schema(sightings_df.schema).parquet(path)


def stream_unknown_facilities(
    spark: SparkSession,
    tables_dir: str,
    data_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert daily counts of unrecognized names into ``unknown_facilities`` for operator review during the crawl."""
    tables = Tables(spark, tables_dir)
    cards_df = tables.stream("card_texts", files_per_batch).selectExpr(
        "fetched_at", _SCRAPE_DAY_EXPR, "facility_text"
    )
    sightings_df = unknown_sightings(cards_df, tables.vocabulary())
    key_cols = ["facility", "scrape_day"]
    counts_df = aggregate(
        sightings_df, key_cols, n_cards="count(*)", first_seen="min(fetched_at)"
    )
    return upsert_stream_to_table(
        counts_df,
        DataFolder(spark, data_dir),
        "unknown_facilities",
        key_cols,
        poll_seconds,
    )
