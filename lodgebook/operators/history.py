"""Track listings over time.

The history has one row per listing for every search, run and place that returned it. Each operator first deduplicates
by aggregation, so subsequent windows process one row per day, however often a listing was stored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lodgebook.config import SITE, Site
from lodgebook.functions.facilities import pack_flags
from lodgebook.functions.times import starts_with_iso_date, format_capture_timestamp
from lodgebook.operators.grouping import aggregate, last_by, alias_expressions
from lodgebook.operators.records import identity_fields, offer_fields

# Stored rows are ordered by capture time, with the row ID as a tiebreaker.
STORED_ORDER = ["ds", "row_id"]
# Cards do not show superhost status, so it is inferred from appearing in a superhost search.
ANY_SUPERHOST_SEARCH = "coalesce(max(endswith(search_filter, 'super_hosts')), false)"

VERSIONED_ATTRIBUTES = ["title", "type", "location", "price"]
LISTING_ATTRIBUTES = [*VERSIONED_ATTRIBUTES, "avg_rating", "n_reviews"]
CURRENT_COLUMNS = ["place_alias", "ds", *LISTING_ATTRIBUTES]


def get_flag_columns(history: DataFrame) -> list[str]:
    """Return the names of the facility flag columns."""
    return [name for name in history.columns if name.endswith("_bool")]


def filter_dated_rows(history: DataFrame) -> DataFrame:
    """Keep the rows whose ``ds`` parses as a date, and add that date as ``scrape_day``."""
    # A separate format filter evaluates the pattern once per row, rather than once each for the filter and the column.
    well_formed = history.filter(starts_with_iso_date("ds"))
    return well_formed.selectExpr("*", "try_cast(ds AS DATE) AS scrape_day").filter(
        "scrape_day IS NOT NULL"
    )


def get_latest_records(
    history: DataFrame, keys: Sequence[str], values: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return the ``values`` of each group's latest stored row, plus any named SQL aggregates over the whole group."""
    return last_by(history, keys, STORED_ORDER, values, **aggregates)


def get_latest_with_flags(
    history: DataFrame, keys: Sequence[str], values: Sequence[str], **aggregates: str
) -> DataFrame:
    """Like ``get_latest_records``, but also return the packed facility flags; decode them with ``unpack_flags``."""
    packed_flags = pack_flags(get_flag_columns(history))
    return get_latest_records(
        history.selectExpr("*", *alias_expressions(packed_flags)),
        keys,
        [*values, *packed_flags],
        **aggregates,
    )


def aggregate_daily_listings(history: DataFrame) -> DataFrame:
    """Return one row per place, listing and day, with its latest attributes and aggregates across searches."""
    return get_latest_records(
        filter_dated_rows(history),
        ["place_alias", "url", "scrape_day"],
        ["row_id", *LISTING_ATTRIBUTES],
        n_rows="count(*)",
        # Filters have low cardinality. A distinct count would shuffle the attributes again, per listing and filter.
        n_filters="BIGINT(size(collect_set(coalesce(search_filter, ''))))",
        is_superhost=ANY_SUPERHOST_SEARCH,
    )


def get_daily_prices(history: DataFrame, keys: Sequence[str] = ("url",)) -> DataFrame:
    """Return the latest positive price per listing and day, with the previous priced day and its price."""
    prices = get_latest_records(
        filter_dated_rows(history.filter("price > 0")), [*keys, "scrape_day"], ["price"]
    )
    window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY scrape_day)"
    return prices.selectExpr(
        *keys,
        "scrape_day",
        f"lag(scrape_day) {window} AS prev_day",
        "price",
        f"lag(price) {window} AS prev_price",
    )


def find_price_changes(history: DataFrame) -> DataFrame:
    """Return the days on which a listing's price differs from its previous price."""
    return (
        get_daily_prices(history)
        .filter("price != prev_price")
        .selectExpr("*", "price / prev_price AS price_ratio")
    )


def find_price_outliers(history: DataFrame, factor: float) -> DataFrame:
    """Return the days when a listing's price is more than ``factor`` times above or below its median daily price."""
    direction = f"""CASE WHEN price > {float(factor)}D * median_price THEN 'high'
                         WHEN {float(factor)}D * price < median_price THEN 'low' END"""
    return (
        get_daily_prices(history)
        .selectExpr(
            "url",
            "scrape_day",
            "price",
            "median(price) OVER (PARTITION BY url) AS median_price",
            "count(*) OVER (PARTITION BY url) AS n_days",
        )
        .selectExpr("*", f"{direction} AS direction")
        .filter("direction IS NOT NULL")
    )


def compute_review_growth(history: DataFrame) -> DataFrame:
    """Return each listing's first and last known review count, and the average daily growth between them."""
    first_record = f"min(struct({', '.join(STORED_ORDER)}, scrape_day, n_reviews))"
    first_and_last = get_latest_records(
        filter_dated_rows(history.filter("n_reviews IS NOT NULL")),
        ["url"],
        ["scrape_day", "n_reviews"],
        first=first_record,
    )
    return first_and_last.selectExpr(
        "url",
        "first.scrape_day AS first_day",
        "scrape_day AS last_day",
        "first.n_reviews AS first_reviews",
        "n_reviews AS last_reviews",
        "n_reviews - first.n_reviews AS reviews_gained",
    ).selectExpr(
        "*",
        "try_divide(reviews_gained, datediff(last_day, first_day)) AS reviews_per_day",
    )


def build_scd2_versions(history: DataFrame) -> DataFrame:
    """Build the SCD Type 2 versions of each listing. ``valid_from`` is inclusive and ``valid_to`` is exclusive."""
    attributes = f"struct({', '.join(VERSIONED_ATTRIBUTES)})"
    window = "OVER (PARTITION BY url ORDER BY scrape_day)"
    daily_snapshots = get_latest_records(
        filter_dated_rows(history), ["url", "scrape_day"], VERSIONED_ATTRIBUTES
    ).selectExpr(
        "*",
        f"{attributes} IS DISTINCT FROM lag({attributes}) {window} AS is_new",
        f"row_number() {window} AS day_no",
        "count(*) OVER (PARTITION BY url) AS n_observed",
    )
    return daily_snapshots.filter("is_new").selectExpr(
        "url",
        f"row_number() {window} AS version_no",
        "scrape_day AS valid_from",
        f"lead(scrape_day) {window} AS valid_to",
        *VERSIONED_ATTRIBUTES,
        f"coalesce(lead(day_no) {window}, n_observed + 1) - day_no AS n_days",
    )


def get_current_listings(history: DataFrame) -> DataFrame:
    """Return the latest stored row of each listing, as the initial load of the current listings table."""
    return get_latest_records(history, ["url"], CURRENT_COLUMNS).selectExpr(
        "*", "CAST(NULL AS BIGINT) AS card_id"
    )


def get_listing_upserts(
    current: DataFrame, cards: DataFrame, site: Site = SITE
) -> DataFrame:
    """Return the rows to upsert into the current listings, with ``outcome`` set to ``inserted`` or ``updated``.

    Only a listing's latest card is used, and only if it is newer than the current row. Rows keep their ``card_id``
    as a tiebreaker, so cards with the same timestamp resolve the same way however they are batched.
    """
    fields = {
        "ds": format_capture_timestamp("fetched_at"),
        **identity_fields(site),
        **offer_fields(),
    }
    parsed = cards.filter("href IS NOT NULL").selectExpr(
        "card_id", "place_alias", "fetched_at", *alias_expressions(fields)
    )
    changes = last_by(
        parsed, ["url"], ["fetched_at", "card_id"], [*CURRENT_COLUMNS, "card_id"]
    )
    return (
        changes.join(
            current.selectExpr("url", "struct(ds, card_id) AS held"), "url", "left"
        )
        .filter(
            "held.ds IS NULL OR ds > held.ds OR (ds = held.ds AND card_id > held.card_id)"
        )
        .selectExpr(
            *changes.columns, "IF(held IS NULL, 'inserted', 'updated') AS outcome"
        )
    )
