"""DuckDB SQL for the final results of the ``cards`` streams whose output is independent of arrival order."""

from lodgebook.plans.facilities_sql import UNKNOWN_FACILITY_OCCURRENCES
from lodgebook.plans.parsing_sql import CARD_IDENTITIES, CARD_PRICES

CURRENT_PRICES = f"""
SELECT url, card_id, fetched_at, price, min(price) OVER listing AS min_price, max(price) OVER listing AS max_price,
       count(*) OVER listing AS n_cards
FROM card_texts JOIN ({CARD_IDENTITIES}) USING (card_id) JOIN ({CARD_PRICES}) USING (card_id)
WHERE url IS NOT NULL AND price IS NOT NULL
WINDOW listing AS (PARTITION BY url)
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, card_id DESC) = 1"""

DAILY_UNKNOWN_FACILITIES = f"""
SELECT facility, fetched_at::DATE AS scrape_day, count(*) AS n_cards, min(fetched_at) AS first_seen
FROM {UNKNOWN_FACILITY_OCCURRENCES} GROUP BY ALL"""
