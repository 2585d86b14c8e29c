"""DuckDB SQL equivalents of the ``snapshots`` jobs that do not parse HTML or CSV text."""

from lodgebook.plans.facilities_sql import (
    KNOWN_FACILITIES,
    flags,
    quoted_items_sql,
    unknown_items_sql,
)
from lodgebook.plans.parsing_sql import (
    first_quantity_sql,
    parse_number_sql,
    trim_sql,
    room_tokens_sql,
)
from lodgebook.plans.planning_sql import parse_date_sql
from lodgebook.schemas import LETTER_COLUMNS


def _with_file_metadata_sql(relation: str) -> str:
    """Build a subquery that adds ``scrape_day`` and ``search_alias``, parsed from each row's file name."""
    return f"""(
    SELECT *, CASE WHEN length(file_name) > 15 AND file_name[-15] = '_' AND file_name[-4:] = '.csv'
                   THEN {parse_date_sql("file_name[-14:-5]")} END AS scrape_day,
           CASE WHEN scrape_day IS NOT NULL THEN file_name[:-16] END AS search_alias
    FROM {relation})"""


def _join_day_pairs_sql(relation: str, key_column: str) -> str:
    """Build a subquery that pairs rows from consecutive days on ``key_column``, as ``new`` and ``old`` structs."""
    return f"""(
    WITH days AS (SELECT DISTINCT search_alias, scrape_day FROM {_with_file_metadata_sql("letter_rows")} WHERE scrape_day IS NOT NULL)
    SELECT pair.search_alias, pair.scrape_day, r.{key_column},
           arg_min(r, r.row_no) FILTER (r.scrape_day = pair.scrape_day) AS new,
           arg_min(r, r.row_no) FILTER (r.scrape_day < pair.scrape_day) AS old
    FROM (FROM days INTERSECT SELECT search_alias, scrape_day + 1 FROM days) pair
    JOIN {_with_file_metadata_sql(relation)} r ON r.search_alias = pair.search_alias AND pair.scrape_day - r.scrape_day IN (0, 1)
    GROUP BY ALL)"""


SNAPSHOT_PRICES_AND_REVIEWS = f"""
SELECT file_name, row_no, price_word, {parse_number_sql("regexp_replace(replace(price_word, ',', ''), '/$', '')")} AS price,
       CASE WHEN regexp_full_match(reviews, '[0-9]{{1,9}}') THEN {parse_number_sql("pieces[1]")} END AS score,
       CASE WHEN score IS NOT NULL THEN TRY_CAST(reviews AS INT) END AS n_reviews,
       coalesce(contains(string_split(g, ';')[1], 'out of 5'), false) AS has_scale
FROM (SELECT *, string_split(e, ' ')[1][2:] AS price_word, string_split(string_split(g, ';')[2], ' ') AS pieces,
             string_split({trim_sql("pieces[2]")}[:-2], '(')[2] AS reviews
      FROM letter_rows)"""

SNAPSHOT_ROOM_COUNTS = f"""
SELECT file_name, row_no, guests, bedrooms, beds, is_studio, baths, half_baths, shared_baths,
       is_studio IS NULL AS rejected
FROM list_rows LEFT JOIN (
    SELECT file_name, row_no,
           {first_quantity_sql("guests")} AS guests,
           {first_quantity_sql("bedrooms", "bedroom", "Studio")} AS bedrooms,
           {first_quantity_sql("beds")} AS beds,
           bool_or(unit = 'Studio' AND n_words = 1) AS is_studio,
           {first_quantity_sql("baths", "bath")} AS baths,
           {first_quantity_sql("Half-bath")} AS half_baths,
           {first_quantity_sql("shared-baths")} AS shared_baths
    FROM ({room_tokens_sql("list_rows", "file_name, row_no", quoted_items_sql("room_info"))})
    GROUP BY file_name, row_no
    HAVING bool_and(kind != 'broken' AND n_words < 4) AND bool_or(unit IN ('bedrooms', 'bedroom', 'Studio'))
) USING (file_name, row_no)"""

SNAPSHOT_FLAGS = f"""
SELECT file_name, row_no, {flags("items", "known", absent="NULL")}, {unknown_items_sql("items", "known")} AS unknown_items
FROM (SELECT *, {quoted_items_sql("basic_facilities")} AS items, {KNOWN_FACILITIES} AS known FROM list_rows)"""

UNIONED_SNAPSHOTS = f"""
WITH stacked AS (
    SELECT 'letter' AS layout, file_name, row_no, a AS url, b AS title, c AS top_row, d AS room_info, e AS price_text,
           f AS basic_facilities, g AS rating_text, h AS reviews_text
    FROM letter_rows
    UNION ALL BY NAME
    SELECT 'list' AS layout, * FROM list_rows
), labelled AS (
    SELECT *, (SELECT arg_max(search_filter, length(search_filter)) FROM search_filters
               WHERE search_filter != '' AND ends_with(search_alias, '_' || search_filter)
                 AND length(search_alias) > length(search_filter) + 1) AS label
    FROM {_with_file_metadata_sql("stacked")}
)
SELECT layout, file_name, row_no, coalesce(search_alias[:-length(label) - 2], search_alias) AS place_alias,
       CASE WHEN scrape_day IS NOT NULL THEN coalesce(label, '') END AS search_filter, scrape_day,
       url, title, top_row, room_info, price_text, basic_facilities, rating_text, reviews_text
FROM labelled"""

SNAPSHOT_HEAD_AND_TAIL = """
SELECT file_name, row_no, rank() OVER (PARTITION BY file_name ORDER BY row_no) <= 5 AS in_head,
       rank() OVER (PARTITION BY file_name ORDER BY row_no DESC) <= 5 AS in_tail, a, b, c, d, e, f, g, h
FROM letter_rows QUALIFY in_head OR in_tail"""

SNAPSHOT_ROW_COUNTS = f"""
WITH sizes AS (FROM {_with_file_metadata_sql("(SELECT file_name, count(*) AS n_rows FROM letter_rows GROUP BY file_name)")})
SELECT new.file_name, new.search_alias, new.scrape_day, new.n_rows, old.n_rows AS prev_rows,
       new.n_rows - old.n_rows AS row_change
FROM sizes new LEFT JOIN sizes old ON old.search_alias = new.search_alias AND old.scrape_day = new.scrape_day - 1"""

EQUAL_CELLS = f"""
SELECT search_alias, scrape_day, row_no, new IS NOT NULL AND old IS NOT NULL AS in_both,
       {", ".join(f"coalesce(new.{name} = old.{name}, false) AS {name}_equal" for name in LETTER_COLUMNS)}
FROM {_join_day_pairs_sql("letter_rows", "row_no")}"""

EQUAL_CELL_COUNTS = f"""
SELECT search_alias, scrape_day, count(new) AS n_rows, count(old) AS prev_rows,
       n_rows = count(*) AND prev_rows = count(*) AS same_shape,
       {", ".join(f"count(*) FILTER (new.{name} = old.{name}) AS {name}_matches" for name in LETTER_COLUMNS)}
FROM {_join_day_pairs_sql("letter_rows", "row_no")} GROUP BY search_alias, scrape_day"""

LISTING_MOVES = f"""
SELECT search_alias, scrape_day, url,
       CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
            WHEN new.row_no = old.row_no THEN 'stayed' ELSE 'moved' END AS status,
       new.row_no AS row_no, old.row_no AS prev_row_no, new.e AS price_text, old.e AS prev_price_text
FROM {_join_day_pairs_sql("(SELECT *, string_split(a, '?')[1] AS url FROM letter_rows WHERE a IS NOT NULL)", "url")}"""
