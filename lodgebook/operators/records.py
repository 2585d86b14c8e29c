"""Parse raw card strings into typed listing records. All transformations are narrow and require no shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lodgebook.config import SITE, Facility, Site
from lodgebook.functions import cards as card_text
from lodgebook.functions import rooms
from lodgebook.functions.facilities import flags, find_unknown_items
from lodgebook.functions.text import split_line_items, literal, quoted
from lodgebook.functions.times import format_capture_timestamp
from lodgebook.operators.grouping import alias_expressions
from lodgebook.schemas import (
    CARD_TEXT_COLUMNS,
    FLAG_COLUMNS,
    record_types,
    require_columns,
)

# Maps each validation error reason to the raw text column it applies to.
ERROR_SOURCE_COLUMNS = {
    "no_link": "href",
    "no_title": "title_text",
    "bad_top_row": "top_row",
    "bad_room_info": "room_text",
    "bad_price": "price_text",
    "bad_rating": "rating_text",
    "unknown_facility": "facility_text",
}


def description_fields(
    title_text: str = "title_text", top_row: str = "top_row"
) -> dict[str, str]:
    """Return SQL expressions for a card's ``title``, ``type`` and ``location``."""
    return {
        "title": card_text.parse_listing_title(title_text),
        "type": card_text.parse_home_type(top_row),
        "location": card_text.parse_home_location(top_row),
    }


def identity_fields(site: Site = SITE) -> dict[str, str]:
    """Return SQL expressions for a card's ``url``, ``title``, ``type`` and ``location``."""
    return {
        "url": card_text.build_listing_url("href", site.host),
        **description_fields(),
    }


def offer_fields() -> dict[str, str]:
    """Return SQL expressions for a card's ``price``, ``avg_rating`` and ``n_reviews``."""
    avg_rating, n_reviews = card_text.parse_rating("rating_text")
    return {
        "price": card_text.parse_nightly_price("price_text"),
        "avg_rating": avg_rating,
        "n_reviews": n_reviews,
    }


def room_fields() -> dict[str, str]:
    """Return SQL expressions for the seven room columns, using the stored datasets' parsing rules.

    The expressions require the column added by ``with_room_tokens``.
    """
    return rooms.parse_rooms_strict("room_tokens", rooms.DATASET_UNITS)


def with_room_tokens(cards: DataFrame, room_text: str = "room_text") -> DataFrame:
    """Add the ``room_tokens`` array, which is empty exactly when the room text is missing or has a malformed token."""
    return cards.selectExpr(
        "*", f"{rooms.room_tokens(split_line_items(room_text))} AS all_tokens"
    ).selectExpr(
        "* EXCEPT (all_tokens)",
        f"IF({rooms.has_malformed_token('all_tokens')}, array(), all_tokens) AS room_tokens",
    )


def explode_room_tokens(cards: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Explode each card's room text into one row per token, with its ``kind``, ``unit`` and ``quantity``."""
    return (
        cards.selectExpr(
            *keep_columns,
            f"posexplode({split_line_items('room_text')}) AS (token_pos, token)",
        )
        .selectExpr("*", f"{rooms.words('token')} AS words")
        .selectExpr(
            "* EXCEPT (words)", *alias_expressions(rooms.parse_token_fields("words"))
        )
    )


def _with_listed_items(cards: DataFrame) -> DataFrame:
    return cards.selectExpr("*", f"{split_line_items('facility_text')} AS listed_items")


def build_facility_flags(
    cards: DataFrame, vocabulary: Sequence[Facility], keep_columns: Sequence[str]
) -> DataFrame:
    """Return each card's ``listed_items``, one flag per known facility, and its ``unknown_items``."""
    return _with_listed_items(cards).selectExpr(
        *keep_columns,
        "listed_items",
        *flags("listed_items", vocabulary),
        f"{find_unknown_items('listed_items', vocabulary)} AS unknown_items",
    )


def build_listing_records(
    cards: DataFrame,
    vocabulary: Sequence[Facility],
    keep_columns: Sequence[str],
    site: Site = SITE,
) -> DataFrame:
    """Return ``keep_columns`` followed by each card's listing record, in the schema's column order and types.

    ``cards`` must contain ``fetched_at``, ``search_filter`` and the raw text columns. Unparseable values become null
    and the row is retained. Flags are never null.
    """
    field_exprs = {
        "ds": format_capture_timestamp("fetched_at"),
        "search_filter": "search_filter",
        **identity_fields(site),
        **room_fields(),
        **offer_fields(),
    }
    return _with_listed_items(with_room_tokens(cards)).selectExpr(
        *keep_columns,
        *alias_expressions(field_exprs),
        *flags("listed_items", vocabulary),
    )


def build_storage_records(
    cards: DataFrame,
    vocabulary: Sequence[Facility],
    lineage_columns: Sequence[str],
    site: Site = SITE,
) -> DataFrame:
    """Build listing records for storage, including ``place_alias`` and ``lineage_columns``.

    Facilities without a standard flag are stored by name, so their flags can be backfilled when the vocabulary grows.
    """
    standard_facilities = [
        facility for facility in vocabulary if facility.column in FLAG_COLUMNS
    ]
    extra_items = (
        f"{find_unknown_items('listed_items', standard_facilities)} AS extra_items"
    )
    return build_listing_records(
        cards, vocabulary, [*lineage_columns, extra_items, "place_alias"], site
    )


def _error_reasons_sql(
    vocabulary: Sequence[Facility],
    home_type: str,
    invalid_rooms: str,
    price: str,
    rating: str,
    items: str,
) -> str:
    """Build the SQL for a card's array of validation errors, based on its raw text and parsed values."""
    error_conditions = {
        "no_link": "href IS NULL",
        "no_title": "title_text IS NULL",
        "bad_top_row": f"{home_type} IS NULL",
        "bad_room_info": invalid_rooms,
        "bad_price": f"{price} IS NULL",
        "bad_rating": f"rating_text != {literal(card_text.UNRATED)} AND {rating} IS NULL",
        "unknown_facility": f"size({find_unknown_items(items, vocabulary)}) > 0",
    }
    reason_arrays = ", ".join(
        f"IF({error_conditions[reason]}, array('{reason}'), array())"
        for reason in ERROR_SOURCE_COLUMNS
    )
    return f"concat({reason_arrays}) AS reasons"


def with_validation_errors(
    cards: DataFrame, vocabulary: Sequence[Facility]
) -> DataFrame:
    """Add ``reasons``, an array of all the card's validation errors. It is empty for valid cards."""
    offer_exprs = offer_fields()
    home_type = card_text.parse_home_type("top_row")
    items = split_line_items("facility_text")
    invalid_rooms = f"room_text IS NULL OR {rooms.has_malformed_token(rooms.room_tokens(split_line_items('room_text')))}"
    return cards.selectExpr(
        "*",
        _error_reasons_sql(
            vocabulary,
            home_type,
            invalid_rooms,
            offer_exprs["price"],
            offer_exprs["avg_rating"],
            items,
        ),
    )


def build_validated_records(
    cards: DataFrame,
    vocabulary: Sequence[Facility],
    lineage_columns: Sequence[str],
    context_columns: Sequence[str],
    site: Site = SITE,
) -> DataFrame:
    """Return the output of ``build_storage_records`` with validation errors, parsing each card only once.

    ``fault`` is null for valid cards. Otherwise it holds the card's ``context_columns``, raw text and ``reasons``.
    """
    card_struct = f"struct({', '.join([*context_columns, *CARD_TEXT_COLUMNS])})"
    validation_inputs = f"struct({card_struct} AS card, size(room_tokens) = 0 AS no_rooms, listed_items) AS fault"
    reasons_expr = _error_reasons_sql(
        vocabulary,
        "record.type",
        "no_rooms",
        "record.price",
        "record.avg_rating",
        "listed_items",
    )
    return (
        build_storage_records(
            cards, vocabulary, [*lineage_columns, validation_inputs], site
        )
        # Flags can have any name, so nest the record in a struct to avoid collisions with the raw text columns.
        .selectExpr("struct(* EXCEPT (fault)) AS record", "fault.*", "fault.card.*")
        .selectExpr("record", "card", reasons_expr)
        .selectExpr(
            "record.*", "IF(size(reasons) > 0, struct(card.*, reasons), NULL) AS fault"
        )
    )


def explode_validation_errors(
    cards: DataFrame, keep_columns: Sequence[str]
) -> DataFrame:
    """Explode ``reasons`` into one row per ``reason``, with the ``raw_text`` that failed validation."""
    when_clauses = " ".join(
        f"WHEN '{reason}' THEN {column}"
        for reason, column in ERROR_SOURCE_COLUMNS.items()
    )
    # With a plain explode, Spark would infer a filter on the array's size and evaluate the reasons two more times.
    errors = cards.selectExpr("*", "explode_outer(reasons) AS reason").filter(
        "reason IS NOT NULL"
    )
    return errors.selectExpr(
        *keep_columns,
        "reason",
        "place_alias",
        f"CASE reason {when_clauses} END AS raw_text",
    )


def add_missing_flags(records: DataFrame, vocabulary: Sequence[Facility]) -> DataFrame:
    """Add any flag columns in the vocabulary that older records lack, defaulting to false."""
    missing_columns = [
        facility.column
        for facility in vocabulary
        if facility.column not in records.columns
    ]
    return records.selectExpr(
        "*", *(f"false AS {quoted(name)}" for name in missing_columns)
    )


def conform_to_schema(
    records: DataFrame, flag_columns: Sequence[str] = FLAG_COLUMNS
) -> DataFrame:
    """Validate records against the declared schema, and fill nulls that mean false or "unfiltered" with defaults."""
    require_columns(records, record_types(flag_columns))
    defaults = {
        "search_filter": "''",
        **dict.fromkeys(("is_studio", *flag_columns), "false"),
    }
    return records.selectExpr(
        *(
            (
                f"coalesce({quoted(name)}, {defaults[name]}) AS {quoted(name)}"
                if name in defaults
                else quoted(name)
            )
            for name in records.columns
        )
    )
