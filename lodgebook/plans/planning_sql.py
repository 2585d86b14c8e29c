"""DuckDB SQL equivalents of the ``planning`` jobs that do not parse HTML."""


def parse_date_sql(expr: str) -> str:
    """Build SQL that casts a valid ``YYYY-MM-DD`` string to a date, or returns null for any other value."""
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({expr} AS DATE) END"


DAY_FROM_DS = parse_date_sql("string_split(ds, ' ')[1]")
DS_FROM_FETCHED_AT = (
    "replace(strftime(fetched_at, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '')"
)

PAIRED_PLACE_LISTS = """
SELECT list_id, pos, slug, place_alias, string_split(slug, '--')[1] AS city,
       place_alias IN (SELECT place_alias FROM places) AS is_listed
FROM (SELECT list_id, (generate_subscripts(slugs, 1) - 1)::INT AS pos, unnest(slugs) AS slug,
             unnest(aliases) AS place_alias
      FROM place_lists
      WHERE len(slugs) = len(aliases) AND list_count(slugs) = len(slugs) AND list_count(aliases) = len(aliases))"""

SEARCH_PLAN = """
SELECT place_alias, search_filter, string_split(slug, '--')[1] AS city,
       concat_ws('_', place_alias, nullif(search_filter, '')) AS search_alias,
       concat_ws('?', 'http://www.stays.example/s/' || slug || '/homes',
                 nullif(concat_ws('&', 'room_types[]=' || room_type,
                                  CASE WHEN superhost THEN 'superhost=true' END), '')) AS search_url
FROM (SELECT *, unnest((SELECT list(search_filters) FROM search_filters), recursive := true) FROM places)"""

PLACE_FRESHNESS = f"""
SELECT place_alias, row_id AS last_row_id, {DAY_FROM_DS} AS last_day,
       last_day IS NOT DISTINCT FROM DATE '2024-02-04' AS is_fresh
FROM places LEFT JOIN (
    FROM listing_history QUALIFY row_id = max(row_id) OVER (PARTITION BY place_alias)
) USING (place_alias)"""

PAGE_LABELS = f"""
WITH requests AS (
    SELECT DISTINCT page_id, run_id, url, fetched_at, length(html)::INT AS html_chars,
           regexp_extract(url, '(?s)^(.*)([?&])items_offset=([1-9][0-9]{{0,8}})$', ['base', 'joiner', 'n']) AS cut
    FROM search_pages
), numbered AS (
    SELECT *, CASE WHEN TRY_CAST(cut.n AS INT) % 20 = 0 AND (cut.joiner = '&') = contains(cut.base, '?')
                   THEN TRY_CAST(cut.n AS INT) // 20 + 1 ELSE 1 END AS position
    FROM requests
), owners AS (
    FROM ({SEARCH_PLAN}) QUALIFY row_number() OVER (PARTITION BY search_url ORDER BY place_alias, search_filter) = 1
)
SELECT page_id, run_id, place_alias, search_filter, CASE WHEN place_alias IS NOT NULL THEN position END AS page_no,
       {DS_FROM_FETCHED_AT} AS ds, html_chars
FROM numbered LEFT JOIN owners ON search_url = CASE WHEN position > 1 THEN cut.base ELSE url END"""
