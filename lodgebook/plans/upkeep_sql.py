"""DuckDB SQL equivalents of the ``upkeep`` jobs."""

from lodgebook.plans import parsing_sql
from lodgebook.plans.analysis_sql import DATED_ROWS, latest_rows_sql
from lodgebook.plans.facilities_sql import CARD_FLAGS, flags
from lodgebook.plans.planning_sql import DS_FROM_FETCHED_AT
from lodgebook.plans.snapshots_sql import SNAPSHOT_PRICES_AND_REVIEWS, UNIONED_SNAPSHOTS
from lodgebook.schemas import FLAG_COLUMNS, ROOM_COLUMNS, record_types

_RECORD_COLUMNS = ", ".join(record_types())

_CARD_RECORDS = f"""(
    SELECT card_id, fetched_at, place_alias, {_RECORD_COLUMNS}
    FROM (SELECT *, {DS_FROM_FETCHED_AT} AS ds FROM card_texts)
    JOIN ({parsing_sql.CARD_IDENTITIES}) USING (card_id)
    JOIN ({parsing_sql.STORED_ROOM_COUNTS}) USING (card_id)
    JOIN ({parsing_sql.CARD_PRICES}) USING (card_id)
    JOIN ({parsing_sql.CARD_RATINGS}) USING (card_id)
    JOIN ({CARD_FLAGS}) USING (card_id))"""

CONFORMED_HISTORY = f"""
SELECT * REPLACE (coalesce(search_filter, '') AS search_filter,
                  {", ".join(f"{name} IS TRUE AS {name}" for name in ("is_studio", *FLAG_COLUMNS))})
FROM listing_history"""

COMPACTED_HISTORY = f"""
SELECT min(row_id) AS row_id, place_alias, ds, search_filter, url, price, count(*) AS n_copies
FROM listing_history GROUP BY place_alias, {_RECORD_COLUMNS}"""

HISTORY_WITH_NEW_CARDS = f"""
SELECT 'stored' AS origin, row_id AS source_id, place_alias, {_RECORD_COLUMNS} FROM listing_history
UNION ALL
SELECT 'new', card_id, place_alias, {_RECORD_COLUMNS} FROM {_CARD_RECORDS}"""

BACKFILLED_RECORDS = f"""
WITH cards AS (
    SELECT {{name: file_name, pos: row_no}} AS card_id, * EXCLUDE (url, title), url AS href, title AS title_text,
           room_info AS room_text, string_split(basic_facilities, '·') AS items,
           (SELECT list(replace(facility, ' ', '') ORDER BY flag_pos) FROM facilities) AS known
    FROM ({UNIONED_SNAPSHOTS}) WHERE layout = 'letter' AND scrape_day IS NOT NULL
)
SELECT file_name, row_no, place_alias, scrape_day, search_filter,
       regexp_replace(string_split(href, '?')[1], '^https://', 'http://') AS url, title, type, location,
       {", ".join(ROOM_COLUMNS)}, priced.price, score AS avg_rating, n_reviews::DOUBLE AS n_reviews,
       {flags("items", "known")}
FROM cards
JOIN ({parsing_sql.card_identities_sql("cards")}) USING (card_id)
JOIN ({parsing_sql.stored_room_counts_sql("cards")}) USING (card_id)
JOIN ({parsing_sql.card_prices_sql("cards")}) priced USING (card_id)
JOIN ({SNAPSHOT_PRICES_AND_REVIEWS}) USING (file_name, row_no)"""

_CURRENT_LISTING_COLUMNS = (
    "url, place_alias, ds, title, type, location, price, avg_rating, n_reviews"
)

CURRENT_LISTINGS = f"""
WITH candidates AS (
    SELECT {_CURRENT_LISTING_COLUMNS}, false AS is_change FROM {latest_rows_sql("listing_history", "url")}
    UNION ALL
    SELECT {_CURRENT_LISTING_COLUMNS}, true FROM {_CARD_RECORDS} WHERE url IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, card_id DESC) = 1
)
SELECT {_CURRENT_LISTING_COLUMNS},
       CASE WHEN NOT is_change THEN 'kept' WHEN count(*) OVER (PARTITION BY url) = 2 THEN 'updated' ELSE 'inserted' END
           AS outcome
FROM candidates QUALIFY row_number() OVER (PARTITION BY url ORDER BY ds DESC NULLS LAST, is_change) = 1"""

LISTING_VERSIONS = f"""
WITH days AS (
    SELECT *, {{t: title, y: type, l: location, p: price}} AS state,
           state IS DISTINCT FROM lag(state) OVER (PARTITION BY url ORDER BY scrape_day) AS is_new
    FROM {latest_rows_sql(DATED_ROWS, "url, scrape_day")}
)
SELECT url, version_no, min(scrape_day) AS valid_from,
       lead(min(scrape_day)) OVER (PARTITION BY url ORDER BY version_no) AS valid_to,
       title, type, location, price, count(*) AS n_days
FROM (SELECT *, sum(is_new::INT) OVER (PARTITION BY url ORDER BY scrape_day)::INT AS version_no FROM days)
GROUP BY url, version_no, title, type, location, price"""
