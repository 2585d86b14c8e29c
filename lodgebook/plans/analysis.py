"""Listing audit and analysis jobs. They read the ``listing_history`` table, or the datasets in ``data_dir`` if given."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgebook.operators import audits, comparables, history, linkage, market, misfiling
from lodgebook.plans.keeper import read_history
from lodgebook.sources.folder import DataFolder
from lodgebook.sources.tables import Tables


def dataset_profile(
    spark: SparkSession, tables_dir: str, *, data_dir: str | None = None
) -> DataFrame:
    """Profile the numeric columns of each place's dataset: nulls, distinct values, range and mean."""
    return audits.profile_columns(read_history(spark, tables_dir, data_dir))


def crawl_gaps(
    spark: SparkSession, tables_dir: str, *, data_dir: str | None = None
) -> DataFrame:
    """Find the date ranges with no recorded data for each place."""
    return audits.find_recording_gaps(read_history(spark, tables_dir, data_dir))


def filter_label_audit(
    spark: SparkSession, tables_dir: str, *, data_dir: str | None = None
) -> DataFrame:
    """Count the stored rows whose home type conflicts with their search filter label."""
    return audits.audit_labels(
        read_history(spark, tables_dir, data_dir),
        Tables(spark, tables_dir).search_filters(),
    )


def corrected_search_labels(
    spark: SparkSession, tables_dir: str, *, data_dir: str | None = None
) -> DataFrame:
    """List mislabelled rows, each with the search filter label that matches its home type."""
    filters = Tables(spark, tables_dir).search_filters()
    return audits.find_label_corrections(
        read_history(spark, tables_dir, data_dir), filters
    )


def misfiled_pages(
    spark: SparkSession, tables_dir: str, *, data_dir: str | None = None
) -> DataFrame:
    """Detect filtered search pages (page 2 onwards) that were fetched without their filter and are mislabelled."""
    return misfiling.detect_misfiled_pages(read_history(spark, tables_dir, data_dir))


def room_spot_check(
    spark: SparkSession, tables_dir: str, *, data_dir: str | None = None
) -> DataFrame:
    """Select stored studios and homes with shared or half baths to spot-check room parsing."""
    return audits.find_special_rooms(read_history(spark, tables_dir, data_dir))


def daily_listings(
    spark: SparkSession, tables_dir: str, *, data_dir: str | None = None
) -> DataFrame:
    """Deduplicate overlapping search results to one row per place, listing and day, with a superhost flag."""
    return history.aggregate_daily_listings(read_history(spark, tables_dir, data_dir))


def price_changes(
    spark: SparkSession, tables_dir: str, *, data_dir: str | None = None
) -> DataFrame:
    """List every change in a listing's nightly price from one observed day to the next."""
    return history.find_price_changes(read_history(spark, tables_dir, data_dir))


def price_outliers(
    spark: SparkSession,
    tables_dir: str,
    *,
    data_dir: str | None = None,
    factor: float = 5.0,
) -> DataFrame:
    """Find daily prices far from a listing's median, which can indicate blocked dates or parsing errors."""
    return history.find_price_outliers(
        read_history(spark, tables_dir, data_dir), factor
    )


def review_growth(
    spark: SparkSession, tables_dir: str, *, data_dir: str | None = None
) -> DataFrame:
    """Compute each listing's review growth rate as a proxy for booking frequency."""
    return history.compute_review_growth(read_history(spark, tables_dir, data_dir))


def daily_market_summary(
    spark: SparkSession, tables_dir: str, *, data_dir: str | None = None
) -> DataFrame:
    """Summarise supply, prices and ratings per place and day, counting every listing once."""
    return market.daily_summary(read_history(spark, tables_dir, data_dir))


def price_index(
    spark: SparkSession, tables_dir: str, *, data_dir: str | None = None
) -> DataFrame:
    """Compute a price index per place from matched listings, so that changes in supply do not distort it."""
    return market.price_index(read_history(spark, tables_dir, data_dir))


def listing_churn(
    spark: SparkSession, tables_dir: str, *, data_dir: str | None = None
) -> DataFrame:
    """Count new, retained, returning and churned listings per place between consecutive recorded days."""
    return market.churn(read_history(spark, tables_dir, data_dir))


def superhost_premium(
    spark: SparkSession, tables_dir: str, *, data_dir: str | None = None
) -> DataFrame:
    """Compare the median prices of superhosts and other hosts, by place and home type."""
    return market.superhost_premium(read_history(spark, tables_dir, data_dir))


def top_rated_listings(
    spark: SparkSession, tables_dir: str, *, data_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Rank the ``k`` best-rated listings of each place."""
    return market.top_rated(read_history(spark, tables_dir, data_dir), k)


def comparable_listings(
    spark: SparkSession, tables_dir: str, *, data_dir: str | None = None, k: int = 5
) -> DataFrame:
    """Find each listing's competitors: the ``k`` most similar listings with the same place and home type."""
    return comparables.find_comparable_listings(
        read_history(spark, tables_dir, data_dir), k
    )


def facility_prevalence(
    spark: SparkSession, tables_dir: str, *, data_dir: str | None = None
) -> DataFrame:
    """Compute each facility's prevalence per place, and the mean price of listings with and without it."""
    return market.facility_prevalence(read_history(spark, tables_dir, data_dir))


def facility_bundles(
    spark: SparkSession,
    tables_dir: str,
    *,
    data_dir: str | None = None,
    min_percent: float = 2.0,
) -> DataFrame:
    """Find frequent itemsets of facilities, offered together by at least ``min_percent`` percent of all listings."""
    return market.facility_bundles(
        read_history(spark, tables_dir, data_dir), min_percent
    )


def approx_price_quantiles(
    spark: SparkSession, tables_dir: str, *, data_dir: str | None = None
) -> DataFrame:
    """Compute approximate nightly price quantiles over the full history, by place and home type."""
    return market.price_quantiles(read_history(spark, tables_dir, data_dir))


def approx_distinct_listings(
    spark: SparkSession,
    tables_dir: str,
    data_dir: str | None = None,
    *,
    from_datasets: bool = False,
) -> DataFrame:
    """Estimate distinct listing counts by place, by day and overall, from the ``listing_sketches`` table.

    The job upserts one sketch per place and day, so an incremental run on only the latest days still covers all days
    previously processed in ``data_dir``. Set ``from_datasets`` to read its datasets instead of the history table.
    """
    sketch_table = DataFolder(spark, data_dir).table("listing_sketches")
    history_df = read_history(spark, tables_dir, data_dir if from_datasets else None)
    sketch_table.upsert(market.listing_sketches(history_df), market.PLACE_DAY)
    return market.distinct_listings(sketch_table.read())


def place_overlap(
    spark: SparkSession, tables_dir: str, *, data_dir: str | None = None
) -> DataFrame:
    """Measure listing overlap between places to detect double counting across towns, neighbours and regions."""
    return linkage.compute_place_overlaps(read_history(spark, tables_dir, data_dir))


def market_clusters(
    spark: SparkSession, tables_dir: str, *, data_dir: str | None = None
) -> DataFrame:
    """Cluster places into markets, defined as connected components of places linked by shared listings."""
    return linkage.cluster_markets(read_history(spark, tables_dir, data_dir))


def relisting_groups(
    spark: SparkSession, tables_dir: str, *, data_dir: str | None = None
) -> DataFrame:
    """Group homes that were relisted under new URLs, linking them across title changes."""
    return linkage.group_relistings(read_history(spark, tables_dir, data_dir))
