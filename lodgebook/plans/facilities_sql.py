"""DuckDB SQL equivalents of the ``facilities`` jobs."""

from lodgebook.schemas import FLAG_COLUMNS, TABLE_SCHEMAS

KNOWN_FACILITIES = "(SELECT list(facility ORDER BY flag_pos) FROM facilities)"


def flags(items: str, known_names: str, absent: str = "false") -> str:
    """Build SQL for the flag columns of an item list. ``known_names`` must be in flag order."""
    return ", ".join(
        f"CASE WHEN list_contains({items}, {known_names}[{pos}]) THEN true ELSE {absent} END AS {name}"
        for pos, name in enumerate(FLAG_COLUMNS, start=1)
    )


def unknown_items_sql(items: str, known_names: str) -> str:
    """Build SQL for the distinct items not in ``known_names``, preserving their order."""
    return f"list_filter({items}, lambda x, i: list_position({items}, x) = i AND NOT list_contains({known_names}, x))"


def quoted_items_sql(expr: str) -> str:
    """Build SQL that extracts the non-empty items from a list serialized as a string."""
    return f"""[x[2:-2] FOR x IN regexp_extract_all(coalesce({expr}, ''), '''[^'']*''|"[^"]*"') IF length(x) > 2]"""


_FLAG_NAME = (
    "replace(regexp_replace(lower(facility), '[ /-]', '_', 'g'), '''', '') || '_bool'"
)
_CARD_ITEMS = """(
    SELECT DISTINCT card_id, place_alias, fetched_at, unnest(string_split(facility_text, ' · ')) AS facility
    FROM card_texts)"""
UNKNOWN_FACILITY_OCCURRENCES = (
    f"(FROM {_CARD_ITEMS} ANTI JOIN facilities USING (facility))"
)

CARD_FLAGS = f"""
SELECT card_id, listed_items, {flags("listed_items", "known")}, {unknown_items_sql("listed_items", "known")} AS unknown_items
FROM (SELECT card_id, coalesce(string_split(facility_text, ' · '), []) AS listed_items, {KNOWN_FACILITIES} AS known
      FROM card_texts)"""

UNKNOWN_FACILITIES = f"""
SELECT facility, count(*) AS n_cards, count(DISTINCT place_alias) AS n_places,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       first(card_id ORDER BY fetched_at, card_id) AS first_card_id
FROM {UNKNOWN_FACILITY_OCCURRENCES} GROUP BY facility"""

DISCOVERED_FACILITIES = f"""
WITH sightings AS (
    SELECT *, row_number() OVER (ORDER BY file_name, row_no, pos) AS turn
    FROM (SELECT file_name, row_no, unnest(items) AS facility, generate_subscripts(items, 1) AS pos
          FROM (SELECT *, {quoted_items_sql("basic_facilities")} AS items FROM list_rows))
), seen AS (
    SELECT facility, min(turn) AS turn, arg_min(file_name, turn) AS first_file, arg_min(row_no, turn) AS first_row_no,
           count(DISTINCT (file_name, row_no)) AS n_rows
    FROM sightings GROUP BY facility
)
SELECT facility,
       coalesce(flag_pos, max(flag_pos) OVER () + row_number() OVER (PARTITION BY flag_pos ORDER BY turn))::INT
           AS vocab_pos,
       flag_pos IS NOT NULL AS is_known, first_file, first_row_no, coalesce(n_rows, 0) AS n_rows
FROM seen FULL JOIN facilities USING (facility)"""

FACILITY_COLUMN_NAMES = f"""
SELECT *, count(*) OVER (PARTITION BY flag_name) > 1 AS clashes
FROM (SELECT facility, {_FLAG_NAME} AS flag_name, facility IN (SELECT facility FROM facilities) AS is_known
      FROM (SELECT facility FROM facilities UNION SELECT facility FROM facility_answers))"""

EXTENDED_VOCABULARY = f"""
WITH answers AS (
    SELECT *, translate(column_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM facility_answers ANTI JOIN facilities USING (facility)
), per_facility AS (
    FROM answers
    WHERE is_new = 'y' AND column_name NOT IN ('', 'exit') AND folded NOT IN {tuple(TABLE_SCHEMAS["listing_history"])}
    QUALIFY answer_id = min(answer_id) OVER (PARTITION BY facility)
), kept AS (
    FROM per_facility QUALIFY answer_id = min(answer_id) OVER (PARTITION BY folded)
), vocabulary AS (
    SELECT facility, flag_pos, {_FLAG_NAME} AS column_name, NULL::BIGINT AS answer_id FROM facilities
    UNION ALL
    SELECT facility, ((SELECT max(flag_pos) FROM facilities) + row_number() OVER (ORDER BY answer_id))::INT,
           column_name, answer_id
    FROM kept
)
SELECT vocabulary.*, count(card_id) AS n_cards FROM vocabulary LEFT JOIN {_CARD_ITEMS} USING (facility) GROUP BY ALL"""
