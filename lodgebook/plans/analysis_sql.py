"""DuckDB reference queries for the ``analysis`` jobs that produce exact results."""

from lodgebook.plans.planning_sql import DAY_FROM_DS
from lodgebook.schemas import FLAG_COLUMNS, NUMERIC_COLUMNS

DATED_ROWS = f"(SELECT *, {DAY_FROM_DS} AS scrape_day FROM listing_history WHERE scrape_day IS NOT NULL)"
_PRICED_ROWS = f"(FROM {DATED_ROWS} WHERE price > 0)"


def latest_rows_sql(relation: str, partition_keys: str) -> str:
    """Build a subquery for each group's latest row, with group-level ``n_rows``, ``n_filters`` and ``is_superhost``."""
    return f"""(
    SELECT *, count(*) OVER listing AS n_rows, count(DISTINCT coalesce(search_filter, '')) OVER listing AS n_filters,
           bool_or(ends_with(coalesce(search_filter, ''), 'super_hosts')) OVER listing AS is_superhost
    FROM {relation}
    WINDOW listing AS (PARTITION BY {partition_keys})
    QUALIFY row_number() OVER (PARTITION BY {partition_keys} ORDER BY ds DESC NULLS LAST, row_id DESC) = 1)"""


def _connected_components_sql(node_column: str, links_sql: str) -> str:
    """Build a subquery that maps each ``node_column`` value in the history to the minimum of its connected component.

    ``links_sql`` returns (member, link) rows; members that share a link are connected.
    """
    return f"""(
    WITH RECURSIVE links (member, link) AS ({links_sql}), reached (member, other) AS (
        SELECT {node_column}, {node_column} FROM listing_history
        UNION
        SELECT there.member, other FROM reached JOIN links here USING (member) JOIN links there USING (link)
    )
    SELECT member AS {node_column}, min(other) AS least FROM reached GROUP BY member)"""


NUMERIC_PROFILE = "\nUNION ALL\n".join(
    f"""SELECT place_alias, '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_null,
               count(DISTINCT {name}) AS n_distinct, min({name}) AS min_value, max({name}) AS max_value,
               avg({name}) AS mean_value
        FROM listing_history GROUP BY place_alias"""
    for name in NUMERIC_COLUMNS
)

RECORDING_GAPS = f"""
SELECT place_alias, scrape_day + 1 AS gap_start,
       lead(scrape_day) OVER (PARTITION BY place_alias ORDER BY scrape_day) - 1 AS gap_end,
       (gap_end - gap_start + 1)::INT AS n_days
FROM (SELECT DISTINCT place_alias, scrape_day FROM {DATED_ROWS}) QUALIFY n_days > 0"""

_TYPED_ROWS = """(
    SELECT *, CASE WHEN type LIKE 'Entire %' THEN 'Entire home'
                   WHEN type IN ('Hotel room', 'Private room', 'Shared room') THEN type END AS own
    FROM listing_history JOIN search_filters USING (search_filter) WHERE room_type IS NOT NULL)"""

WRONG_LABELS = f"""
SELECT place_alias, search_filter, count(*) AS n_rows, count(*) - count(own) AS n_unclear,
       count(*) FILTER (own != room_type) AS n_wrong, n_wrong / nullif(count(own), 0) AS wrong_share
FROM {_TYPED_ROWS} GROUP BY place_alias, search_filter"""

CORRECTED_LABELS = f"""
SELECT row_id, place_alias, url, type, saved.search_filter, fitting.search_filter AS corrected_filter
FROM {_TYPED_ROWS} saved
LEFT JOIN search_filters fitting ON fitting.room_type = own AND fitting.superhost = saved.superhost
WHERE own != saved.room_type"""

SPECIAL_ROOMS = """
SELECT row_id, place_alias, url, guests, bedrooms, beds, is_studio, baths, half_baths, shared_baths
FROM listing_history WHERE is_studio OR coalesce(shared_baths, half_baths) IS NOT NULL"""

DAILY_LISTINGS = f"""
SELECT place_alias, url, scrape_day, n_rows, n_filters, is_superhost, row_id, title, type, location, price,
       avg_rating, n_reviews
FROM {latest_rows_sql(DATED_ROWS, "place_alias, url, scrape_day")}"""

PRICE_CHANGES = f"""
SELECT url, scrape_day, lag(scrape_day) OVER by_day AS prev_day, price, lag(price) OVER by_day AS prev_price,
       price / prev_price AS price_ratio
FROM {latest_rows_sql(_PRICED_ROWS, "url, scrape_day")}
WINDOW by_day AS (PARTITION BY url ORDER BY scrape_day) QUALIFY price != prev_price"""

PRICE_OUTLIERS = f"""
WITH prices AS (SELECT url, scrape_day, price FROM {latest_rows_sql(_PRICED_ROWS, "url, scrape_day")})
SELECT *, CASE WHEN price > median_price THEN 'high' ELSE 'low' END AS direction
FROM prices JOIN (SELECT url, median(price) AS median_price, count(*) AS n_days FROM prices GROUP BY url) USING (url)
WHERE price > 5 * median_price OR 5 * price < median_price"""

REVIEW_GROWTH = f"""
SELECT url, first(scrape_day ORDER BY ds, row_id) AS first_day, last(scrape_day ORDER BY ds, row_id) AS last_day,
       first(n_reviews ORDER BY ds, row_id) AS first_reviews, last(n_reviews ORDER BY ds, row_id) AS last_reviews,
       last_reviews - first_reviews AS reviews_gained,
       reviews_gained / nullif(last_day - first_day, 0) AS reviews_per_day
FROM {DATED_ROWS} WHERE n_reviews IS NOT NULL GROUP BY url"""

DAILY_MARKET_SUMMARY = f"""
SELECT place_alias, scrape_day, count(*) AS n_listings, count(*) FILTER (is_superhost) AS n_superhost,
       count(paid) AS n_priced, min(paid) AS min_price, median(paid) AS median_price, avg(paid) AS mean_price,
       max(paid) AS max_price, sum(avg_rating * weight) / sum(weight) AS weighted_rating
FROM (SELECT *, CASE WHEN price > 0 THEN price END AS paid,
             CASE WHEN avg_rating IS NOT NULL AND n_reviews > 0 THEN n_reviews END AS weight
      FROM ({DAILY_LISTINGS}))
GROUP BY place_alias, scrape_day"""

PRICE_INDEX = f"""
WITH prices AS (
    SELECT place_alias, url, scrape_day, price,
           dense_rank() OVER (PARTITION BY place_alias ORDER BY scrape_day) AS day_no
    FROM {latest_rows_sql(_PRICED_ROWS, "place_alias, url, scrape_day")}
), days AS (
    SELECT new.place_alias, new.scrape_day, count(old.price) AS n_matched,
           coalesce(geomean(new.price / old.price), 1) AS day_ratio
    FROM prices new LEFT JOIN prices old
        ON old.place_alias = new.place_alias AND old.url = new.url AND old.day_no = new.day_no - 1
    GROUP BY ALL
)
SELECT *, 100 * product(day_ratio) OVER (PARTITION BY place_alias ORDER BY scrape_day) AS price_level FROM days"""

LISTING_CHURN = f"""
WITH days AS (
    SELECT *, lag(scrape_day) OVER by_day AS prev_day, coalesce(lag(urls) OVER by_day, []) AS before,
           coalesce(flatten(list(urls) OVER (by_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)), []) AS earlier
    FROM (SELECT place_alias, scrape_day, list(DISTINCT url) AS urls FROM {DATED_ROWS} GROUP BY ALL)
    WINDOW by_day AS (PARTITION BY place_alias ORDER BY scrape_day)
)
SELECT place_alias, scrape_day, prev_day, len(urls) AS n_listings,
       n_listings - len(list_intersect(urls, earlier)) AS n_new, len(list_intersect(urls, before)) AS n_stayed,
       n_listings - n_new - n_stayed AS n_returned, len(before) - n_stayed AS n_gone
FROM days"""

SUPERHOST_PREMIUM = f"""
SELECT place_alias, type, count(*) FILTER (is_superhost) AS n_superhost, count(*) FILTER (NOT is_superhost) AS n_other,
       median(price) FILTER (is_superhost) AS superhost_median, median(price) FILTER (NOT is_superhost) AS other_median,
       superhost_median / other_median AS price_ratio
FROM {latest_rows_sql("listing_history", "place_alias, url")} WHERE type IS NOT NULL AND price > 0 GROUP BY place_alias, type"""

TOP_RATED_LISTINGS = f"""
SELECT place_alias,
       row_number() OVER (PARTITION BY place_alias ORDER BY avg_rating DESC, n_reviews DESC NULLS LAST, url)::INT
           AS place_rank,
       url, title, price, avg_rating, n_reviews
FROM {latest_rows_sql("listing_history", "place_alias, url")} WHERE avg_rating IS NOT NULL QUALIFY place_rank <= 10"""

FACILITY_PREVALENCE = f"""
SELECT place_alias, flag_name, count(*) AS n_listings, count(*) FILTER (flag) AS n_with, n_with / n_listings AS share,
       avg(price) FILTER (price > 0 AND flag) AS mean_price_with,
       avg(price) FILTER (price > 0 AND flag IS NOT TRUE) AS mean_price_without
FROM {latest_rows_sql("listing_history", "place_alias, url")}
     UNPIVOT INCLUDE NULLS (flag FOR flag_name IN ({", ".join(FLAG_COLUMNS)}))
GROUP BY place_alias, flag_name"""

FACILITY_BUNDLES = f"""
WITH RECURSIVE listings AS {latest_rows_sql("listing_history", "url")}, offers AS (
    SELECT url, name FROM listings UNPIVOT (flag FOR name IN ({", ".join(FLAG_COLUMNS)})) WHERE flag
), holders (url, names) AS (
    SELECT url, []::VARCHAR[] FROM listings
    UNION ALL
    SELECT url, list_append(names, name) AS grown FROM holders JOIN offers USING (url)
    WHERE name > coalesce(names[-1], '')
    QUALIFY 50 * count(*) OVER (PARTITION BY grown) >= (SELECT count(*) FROM listings)
)
SELECT array_to_string(names, ',') AS bundle, len(names)::INT AS bundle_size, count(*) AS n_listings,
       count(*) / (SELECT count(*) FROM listings) AS support
FROM holders WHERE len(names) > 0 GROUP BY names"""

PLACE_OVERLAP = """
WITH placements AS (
    SELECT *, count(*) OVER (PARTITION BY place_alias) AS n FROM (SELECT DISTINCT place_alias, url FROM listing_history)
)
SELECT a.place_alias AS place_a, b.place_alias AS place_b, a.n AS n_a, b.n AS n_b, count(*) AS n_shared,
       count(*) / (a.n + b.n - count(*)) AS jaccard, count(*) / least(a.n, b.n) AS containment
FROM placements a JOIN placements b ON a.url = b.url AND a.place_alias < b.place_alias
GROUP BY a.place_alias, b.place_alias, a.n, b.n"""

MARKET_CLUSTERS = f"""
WITH members AS {_connected_components_sql("place_alias", "SELECT DISTINCT place_alias, url FROM listing_history")}
SELECT place_alias, least AS market, n_places, n_listings
FROM members JOIN (
    SELECT least, count(DISTINCT place_alias) AS n_places, count(DISTINCT url) AS n_listings
    FROM listing_history JOIN members USING (place_alias) GROUP BY least
) USING (least)"""

_DESCRIPTIONS = """
    SELECT DISTINCT url, [title, type, location] FROM listing_history
    WHERE title != '' AND type != '' AND location != ''"""

RELISTING_GROUPS = f"""
SELECT url, least AS group_url, count(*) OVER (PARTITION BY least) AS n_urls FROM {_connected_components_sql("url", _DESCRIPTIONS)}"""

MISFILED_PAGES = """
WITH stored_pages AS (
    SELECT place_alias, coalesce(search_filter, '') AS tag, ds, list(DISTINCT url) AS urls
    FROM listing_history WHERE ds IS NOT NULL GROUP BY ALL
), searches AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY place_alias ORDER BY ds, tag) AS search_no
    FROM (SELECT *, tag IS DISTINCT FROM lag(tag) OVER (PARTITION BY place_alias ORDER BY ds, tag) AS opens
          FROM stored_pages)
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY place_alias, search_no ORDER BY ds)::INT AS page_no,
           max(CASE WHEN tag = '' THEN search_no END) OVER (PARTITION BY place_alias ORDER BY ds, tag) AS unfiltered_no
    FROM searches
)
SELECT place_alias, own.tag AS search_filter, own.ds, page_no, twin.ds AS twin_ds, len(own.urls) AS n_listings,
       len(list_intersect(own.urls, coalesce(twin.urls, []))) AS n_shared,
       twin.ds IS NOT NULL AND 5 * n_shared >= 4 * greatest(n_listings, len(twin.urls)) AS is_misfiled
FROM numbered own LEFT JOIN (FROM numbered WHERE tag = '') twin USING (place_alias, unfiltered_no, page_no)
WHERE own.tag != '' AND page_no > 1"""

_ROOM_DISTANCES = (
    f"abs(coalesce(own.{name}, 1) - coalesce(other.{name}, 1))"
    for name in ("bedrooms", "beds", "baths")
)
_FLAG_DISTANCES = (
    f"((own.{name} IS TRUE) != (other.{name} IS TRUE))::INT" for name in FLAG_COLUMNS
)

COMPARABLE_LISTINGS = f"""
WITH listings AS (
    FROM {latest_rows_sql("listing_history", "place_alias, url")} WHERE price > 0
), pairs AS (
    SELECT place_alias, own.url, other.url AS comp_url, {" + ".join(_ROOM_DISTANCES)} AS room_distance,
           {" + ".join(_FLAG_DISTANCES)} AS flag_distance, own.price, other.price AS comp_price
    FROM listings own JOIN listings other USING (place_alias, type) WHERE own.url != other.url
)
SELECT place_alias, url,
       row_number() OVER (PARTITION BY place_alias, url ORDER BY room_distance, flag_distance, comp_url)::INT
           AS comp_rank,
       * EXCLUDE (place_alias, url)
FROM pairs QUALIFY comp_rank <= 5"""
