"""Build raw snapshots, load them from CSV, and clean their string columns.

There are two layouts. The *letter* layout stores a card's raw strings in columns ``a`` to ``h``. The *list* layout has
``url``, plus ``room_info`` and ``basic_facilities`` as lists serialised to text.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from lodgebook.config import SITE, Facility, Site
from lodgebook.functions import cards as card_text
from lodgebook.functions import csv_text, names, rooms
from lodgebook.functions.facilities import flags, find_unknown_items
from lodgebook.functions.text import (
    contains,
    first_part,
    parse_list_items,
    literal,
    literal_array,
    second_part,
)
from lodgebook.operators import records
from lodgebook.operators.frontier import FETCH_ORDER, SEARCH_RUN_KEY
from lodgebook.operators.grouping import last_by, alias_expressions
from lodgebook.schemas import LETTER_COLUMNS, LIST_COLUMNS

ROW_KEY = ["file_name", "row_no"]

# The source card fields for columns a to h, and the names those columns take when the layouts are unioned.
LETTER_FIELDS = (
    "href",
    "title_text",
    "top_row",
    "room_text",
    "price_text",
    "facility_text",
    "rating_box_text",
    "reviews_text",
)
LETTER_NAMES = (
    "url",
    "title",
    "top_row",
    "room_info",
    "price_text",
    "basic_facilities",
    "rating_text",
    "reviews_text",
)


def to_letter_layout(
    cards: DataFrame,
    keep_columns: Sequence[str],
    site: Site = SITE,
    query_strings: bool = True,
) -> DataFrame:
    """Select ``keep_columns`` followed by each card's ``LETTER_FIELDS`` as columns ``a`` to ``h``."""
    url_expr = f"concat({literal(f'https://{site.host}')}, href)"
    column_exprs = {
        **dict(zip(LETTER_COLUMNS, LETTER_FIELDS)),
        "a": url_expr if query_strings else first_part(url_expr, "?"),
        "e": second_part("price_text", card_text.PRICE_LABEL),
        "f": "coalesce(replace(facility_text, ' '), '[]')",
    }
    return cards.selectExpr(*keep_columns, *alias_expressions(column_exprs))


def select_daily_pages(used_pages: DataFrame) -> DataFrame:
    """Select the snapshot pages for each ``search_alias`` and ``scrape_day``, adding their ``first_row_no``.

    A search is dated by its first page. If several runs performed it on the same day, the last to start is used.
    """
    page_window = f"PARTITION BY {', '.join(SEARCH_RUN_KEY)} ORDER BY page_no"
    pages_with_offsets = used_pages.selectExpr(
        "*", f"sum(n_cards) OVER ({page_window}) - n_cards AS first_row_no"
    )
    first_pages = used_pages.filter("page_no = 1").selectExpr(
        "*",
        f"{names.search_alias('place_alias', 'search_filter')} AS search_alias",
        "CAST(fetched_at AS DATE) AS scrape_day",
    )
    return pages_with_offsets.join(
        last_by(
            first_pages, ["search_alias", "scrape_day"], FETCH_ORDER, SEARCH_RUN_KEY
        ),
        SEARCH_RUN_KEY,
    )


def parse_csv_files(files: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Parse each file's ``body`` into one row per record, with its ``layout`` and the columns of both layouts.

    Columns are matched by header name. ``fault`` is null for valid records. A malformed record has null values and
    its raw text in ``record``. A file that is missing (null body), is empty or has a header matching neither layout
    produces a single row with a ``fault`` and a null ``row_no``.
    """
    valid_headers = ", ".join(
        literal_array(sorted(layout)) for layout in (LETTER_COLUMNS, LIST_COLUMNS)
    )
    header_expr = f"transform({csv_text.split_csv_fields('get(records, 0)')}, field -> {csv_text.unquote_csv_field('field')})"
    file_error_expr = f"""CASE WHEN records IS NULL THEN 'missing_file'
                          WHEN size(records) = 0 THEN 'empty_file'
                          WHEN sort_array(header) NOT IN ({valid_headers}) THEN 'bad_header' END"""
    lines_expr = "IF(file_fault IS NULL, slice(records, 2, size(records)), array(get(records, 0)))"
    row_error_expr = f"""CASE WHEN file_fault IS NOT NULL THEN file_fault
                     WHEN {csv_text.has_unclosed_quote("element_at(fields, -1)")} THEN 'unclosed_quote'
                     WHEN size(fields) != size(header) THEN 'wrong_field_count' END"""
    column_exprs = {
        name: csv_text.unquote_csv_field(
            f"get(fields, IF(fault IS NULL, INT(array_position(header, '{name}')), 0) - 1)"
        )
        for name in (*LETTER_COLUMNS, *LIST_COLUMNS)
    }
    return (
        files.selectExpr(
            *keep_columns, f"{csv_text.split_csv_records('body')} AS records"
        )
        .selectExpr("*", f"{header_expr} AS header")
        .selectExpr("*", f"{file_error_expr} AS file_fault")
        .selectExpr(
            *keep_columns,
            "header",
            "file_fault",
            f"posexplode({lines_expr}) AS (pos, line)",
        )
        .selectExpr("*", f"{csv_text.split_csv_fields('line')} AS fields")
        .selectExpr("*", f"{row_error_expr} AS fault")
        .selectExpr(
            *keep_columns,
            "IF(file_fault IS NULL, pos, NULL) AS row_no",
            *alias_expressions(column_exprs),
            "IF(file_fault IS NULL, IF(array_contains(header, 'a'), 'letter', 'list'), NULL) AS layout",
            "fault",
            "IF(fault IS NULL, NULL, line) AS record",
        )
    )


def select_snapshot_files(
    files: DataFrame, places: DataFrame, labels: Sequence[str], day: date | str
) -> DataFrame:
    """Return the snapshot ``file_name`` and ``body`` (null if missing) for each place and label on ``day``."""
    day = date.fromisoformat(str(day)).isoformat()
    file_name_expr = names.build_snapshot_name(
        names.search_alias("place_alias", "search_filter"), literal(day)
    )
    expected_searches = places.selectExpr(
        "place_alias",
        f"explode({literal_array(dict.fromkeys(labels))}) AS search_filter",
    )
    daily_files = files.filter(f"endswith(file_name, '_{day}.csv')")
    return expected_searches.selectExpr("*", f"{file_name_expr} AS file_name").join(
        daily_files, "file_name", "left"
    )


def with_search_metadata(df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Add ``place_alias``, ``search_filter`` and ``scrape_day``, parsed from ``file_name`` (null if it has no date)."""
    return (
        df.selectExpr("*", f"{names.parse_snapshot_alias('file_name')} AS search_alias")
        .selectExpr(
            "*", f"{names.parse_alias_label('search_alias', labels)} AS search_filter"
        )
        .selectExpr(
            "* EXCEPT (search_alias)",
            f"{names.parse_alias_place('search_alias', 'search_filter')} AS place_alias",
            f"{names.parse_snapshot_date('file_name')} AS scrape_day",
        )
    )


def union_layouts(
    letter_df: DataFrame, list_df: DataFrame, labels: Sequence[str]
) -> DataFrame:
    """Union both layouts under common column names, adding the search and date parsed from each file name."""
    renamed_df = letter_df.selectExpr(
        "'letter' AS layout",
        *ROW_KEY,
        *alias_expressions(dict(zip(LETTER_NAMES, LETTER_COLUMNS))),
    )
    combined_df = renamed_df.unionByName(
        list_df.selectExpr("'list' AS layout", "*"), allowMissingColumns=True
    )
    return with_search_metadata(combined_df, labels).selectExpr(
        "layout", *ROW_KEY, "place_alias", "search_filter", "scrape_day", *LETTER_NAMES
    )


def parse_prices_and_reviews(letter_df: DataFrame) -> DataFrame:
    """Parse numeric values from the price (``e``) and rating (``g``) columns."""
    price_token = card_text.extract_snapshot_price_token("e")
    score, n_reviews = card_text.parse_snapshot_rating("g")
    return letter_df.selectExpr(
        *ROW_KEY,
        f"{price_token} AS price_word",
        f"{card_text.parse_snapshot_price(price_token)} AS price",
        f"{score} AS score",
        f"{n_reviews} AS n_reviews",
        f"{contains(first_part('g', ';'), card_text.RATING_SCALE)} AS has_scale",
    )


def extract_room_counts(list_df: DataFrame) -> DataFrame:
    """Parse the room columns, marking a row ``rejected`` if it has no bedroom information or a malformed token."""
    reject_condition = f"""NOT {rooms.has_unit("tokens", rooms.SNAPSHOT_UNITS["bedrooms"])}
                   OR {rooms.has_malformed_token("tokens")} OR array_max(tokens.n_words) > 3"""
    room_exprs = rooms.parse_rooms_strict("tokens", rooms.SNAPSHOT_UNITS)
    return (
        list_df.selectExpr(
            *ROW_KEY, f"{rooms.room_tokens(parse_list_items('room_info'))} AS tokens"
        )
        .selectExpr("*", f"{reject_condition} AS rejected")
        .selectExpr(
            *ROW_KEY,
            *(
                f"IF(rejected, NULL, {expr}) AS {name}"
                for name, expr in room_exprs.items()
            ),
            "rejected",
        )
    )


def extract_facility_flags(
    list_df: DataFrame, vocabulary: Sequence[Facility]
) -> DataFrame:
    """Return one flag per known facility, plus ``unknown_items``. Unlisted facilities are null rather than false."""
    return list_df.selectExpr(
        *ROW_KEY, f"{parse_list_items('basic_facilities')} AS items"
    ).selectExpr(
        *ROW_KEY,
        *flags("items", vocabulary, absent="NULL"),
        f"{find_unknown_items('items', vocabulary)} AS unknown_items",
    )


def build_legacy_records(
    letter_df: DataFrame, labels: Sequence[str], vocabulary: Sequence[Facility]
) -> DataFrame:
    """Build listing records from dated files. No capture time was stored, so ``ds`` is midnight on the file's date."""
    avg_rating, n_reviews = card_text.parse_snapshot_rating("g")
    field_exprs = {
        "ds": "concat(scrape_day, ' 00:00:00')",
        "search_filter": "search_filter",
        "url": f"regexp_replace({first_part('a', '?')}, '^https://', 'http://')",
        **records.description_fields(title_text="b", top_row="c"),
        **records.room_fields(),
        "price": card_text.parse_nightly_price("e"),
        "avg_rating": avg_rating,
        "n_reviews": f"CAST({n_reviews} AS DOUBLE)",
    }
    # Column f was saved without spaces, so remove them from the facility names before matching.
    normalised_vocabulary = [
        Facility(facility.name.replace(" ", ""), facility.column)
        for facility in vocabulary
    ]
    lineage_columns = ["'legacy' AS origin", "BIGINT(row_no) AS source_id", "file_name"]
    dated_df = with_search_metadata(letter_df, labels).filter("scrape_day IS NOT NULL")
    return (
        records.with_room_tokens(dated_df, room_text="d")
        .selectExpr("*", "coalesce(split(f, '·'), array()) AS items")
        .selectExpr(
            *lineage_columns,
            "place_alias",
            *alias_expressions(field_exprs),
            *flags("items", normalised_vocabulary),
        )
    )


def filter_undated_rows(df: DataFrame) -> DataFrame:
    """Return the rows whose file name cannot be parsed into a search and date."""
    return df.filter(f"{names.parse_snapshot_date('file_name')} IS NULL")
