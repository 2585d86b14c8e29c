"""DuckDB SQL equivalents of the ``parsing`` jobs. Strings are parsed step by step, without the jobs' regexes."""

_WHITESPACE_CHARS = r"\t-\r\x{85}\pZ"


def parse_number_sql(expr: str) -> str:
    """Build SQL that casts a plain decimal string to a double, or returns null for any other value."""
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]+([.][0-9]+)?') THEN TRY_CAST({expr} AS DOUBLE) END"


def trim_sql(expr: str) -> str:
    """Build SQL that trims leading and trailing whitespace."""
    return f"regexp_replace({expr}, '^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$', '', 'g')"


def room_tokens_sql(source: str, key: str, items: str) -> str:
    """Build a query that explodes the list ``items`` into one row per parsed room token."""
    return f"""
    SELECT {key}, CAST(pos - 1 AS INT) AS token_pos, token, len(w) AS n_words,
           CASE WHEN w IN (['Studio'], ['Half-bath']) THEN w[1]
                WHEN len(w) = 2 THEN w[2]
                WHEN len(w) = 3 THEN w[2] || '-' || w[3]
                WHEN len(w) > 3 AND w[2] = 'total' THEN 'bedrooms'
                WHEN len(w) > 3 THEN array_to_string(w, ' ') END AS unit,
           CASE WHEN unit IS NULL THEN 'broken'
                WHEN len(w) > 3 AND w[2] != 'total' THEN 'long' ELSE 'plain' END AS kind,
           CASE WHEN len(w) > 1 THEN w[1] WHEN unit IS NOT NULL THEN '0' END AS quantity
    FROM (SELECT *, regexp_extract_all(token, '[^{_WHITESPACE_CHARS}]+') AS w
          FROM (SELECT {key}, unnest({items}) AS token, generate_subscripts({items}, 1) AS pos FROM {source}))"""


def last_quantity(*units: str) -> str:
    """Build a SQL aggregate for the quantity of the last token that matches any of ``units``."""
    return (
        f"arg_max(quantity, token_pos) FILTER (unit IN ({', '.join(map(repr, units))}))"
    )


def first_quantity_sql(*units: str) -> str:
    """Build a SQL aggregate for the numeric quantity of the first unit present, checking ``units`` in order."""
    return parse_number_sql(f"coalesce({', '.join(map(last_quantity, units))})")


def card_identities_sql(source: str) -> str:
    """Build a query for each card's URL, title, property type and location."""
    return f"""
    SELECT card_id, string_split('http://stays.example' || href, '?')[1] AS url,
           string_split(title_text, ' - null - ')[1] AS title,
           CASE WHEN contains(top_row, ' in ') THEN string_split(top_row, ' in ')[1] END AS type,
           string_split(top_row, ' in ')[2] AS location
    FROM {source}"""


def card_prices_sql(source: str) -> str:
    """Build a query for each card's nightly price."""
    amount_expr = trim_sql(
        "replace(CASE WHEN contains(word, '/') THEN word[:-2] ELSE word END, ',', '')"
    )
    return f"""
    SELECT card_id, {parse_number_sql(amount_expr)} AS price, price IS NULL AS parse_error
    FROM (SELECT card_id, string_split(string_split(price_text, '$')[2], ' ')[1] AS word FROM {source})"""


def stored_room_counts_sql(source: str) -> str:
    """Build a query for each card's room columns, using the datasets' conventions."""
    return f"""
    SELECT card_id, beds AS guests, bedrooms, beds, coalesce(is_studio, false) AS is_studio,
           baths, half_baths, shared_baths, readable.card_id IS NULL AS parse_error
    FROM {source} LEFT JOIN (
        SELECT card_id,
               {first_quantity_sql("bedrooms", "bedroom", "Studio")} AS bedrooms,
               {first_quantity_sql("beds")} AS beds,
               bool_or(unit = 'Studio' AND n_words = 1) AS is_studio,
               {first_quantity_sql("baths", "bath")} AS baths,
               {first_quantity_sql("Half-bath")} AS half_baths,
               {first_quantity_sql("shared-baths")} AS shared_baths
        FROM ({room_tokens_sql(source, "card_id", "string_split(room_text, ' · ')")})
        GROUP BY card_id HAVING bool_and(kind != 'broken')
    ) readable USING (card_id)"""


_CARD_TOKENS = room_tokens_sql(
    "card_texts", "card_id", "string_split(room_text, ' · ')"
)


def _intended_quantity_sql(*units: str) -> str:
    return parse_number_sql(f"regexp_replace({last_quantity(*units)}, '[+]$', '')")


CARD_IDENTITIES = card_identities_sql("card_texts")
CARD_PRICES = card_prices_sql("card_texts")
STORED_ROOM_COUNTS = stored_room_counts_sql("card_texts")
ROOM_TOKENS = (
    f"SELECT card_id, token_pos, token, kind, unit, quantity FROM ({_CARD_TOKENS})"
)

CARD_RATINGS = f"""
SELECT card_id, CASE WHEN reviews IS NOT NULL THEN stars END AS avg_rating,
       CASE WHEN stars IS NOT NULL THEN reviews END AS n_reviews
FROM (SELECT card_id, {parse_number_sql(trim_sql("parts[1]"))} AS stars,
             {parse_number_sql(trim_sql("string_split(parts[2][:-2], '(')[2]"))} AS reviews
      FROM (SELECT card_id, string_split(rating_text, chr(160)) AS parts FROM card_texts))"""

INTENDED_ROOM_COUNTS = f"""
SELECT card_id, {_intended_quantity_sql("guest", "guests")} AS guests,
       CASE WHEN {last_quantity("bedroom", "bedrooms", "total-bedrooms")} IS NOT NULL
                THEN {_intended_quantity_sql("bedroom", "bedrooms", "total-bedrooms")}
            WHEN bool_or(unit = 'Studio' AND n_words = 1) THEN 0 END AS bedrooms,
       {_intended_quantity_sql("bed", "beds")} AS beds,
       coalesce(bool_or(unit = 'Studio' AND n_words = 1), false) AS is_studio,
       {_intended_quantity_sql("bath", "baths", "private-bath", "private-baths")} AS baths,
       CASE WHEN bool_or(unit = 'Half-bath' AND n_words = 1) THEN 1::DOUBLE END AS half_baths,
       {_intended_quantity_sql("shared-bath", "shared-baths")} AS shared_baths
FROM card_texts LEFT JOIN ({_CARD_TOKENS}) USING (card_id)
GROUP BY card_id"""

ROOM_ANOMALIES = f"""
WITH tokens AS ({_CARD_TOKENS}), findings AS (
    SELECT card_id, token,
           CASE WHEN kind != 'plain' THEN kind
                WHEN unit NOT IN ('guests', 'bedrooms', 'bedroom', 'Studio', 'beds', 'baths', 'bath', 'Half-bath',
                                  'shared-baths') THEN 'unused_unit'
                WHEN {parse_number_sql("quantity")} IS NULL THEN 'bad_quantity' END AS reason
    FROM tokens
    UNION ALL
    SELECT card_id, '', CASE WHEN room_text IS NULL THEN 'no_room_line' ELSE 'no_bedrooms' END
    FROM card_texts ANTI JOIN (FROM tokens WHERE unit IN ('bedrooms', 'bedroom', 'Studio')) USING (card_id)
)
SELECT reason, token, count(DISTINCT card_id) AS n_cards, min(card_id) AS example_card_id
FROM findings WHERE reason IS NOT NULL GROUP BY ALL"""

CARD_VALIDATION_ERRORS = f"""
SELECT card_id, fault.reason, place_alias, fault.raw_text
FROM (
    SELECT card_id, place_alias, unnest([
        {{reason: 'no_link', raw_text: href, found: href IS NULL}},
        {{reason: 'no_title', raw_text: title_text, found: title_text IS NULL}},
        {{reason: 'bad_top_row', raw_text: top_row, found: top_row IS NULL OR NOT contains(top_row, ' in ')}},
        {{reason: 'bad_room_info', raw_text: room_text, found: rooms.parse_error}},
        {{reason: 'bad_price', raw_text: price_text, found: price IS NULL}},
        {{reason: 'bad_rating', raw_text: rating_text, found: rating_text != 'New' AND avg_rating IS NULL}},
        {{reason: 'unknown_facility', raw_text: facility_text,
          found: NOT list_has_all((SELECT list(facility) FROM facilities), string_split(facility_text, ' · '))}}
    ]) AS fault
    FROM card_texts
    JOIN ({STORED_ROOM_COUNTS}) rooms USING (card_id)
    JOIN ({CARD_PRICES}) USING (card_id)
    JOIN ({CARD_RATINGS}) USING (card_id)
)
WHERE fault.found"""
