"""Explicit schema definitions. The library never infers the schema of an input."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from lodgebook.config import STANDARD_FACILITIES

TEXT = StringType()
FLAG = BooleanType()
NUMBER = DoubleType()
INT = IntegerType()
LONG = LongType()
DAY = DateType()
TIME = TimestampNTZType()

FLAG_COLUMNS = tuple(facility.column for facility in STANDARD_FACILITIES)
IDENTITY_COLUMNS = ("url", "title", "type", "location")
ROOM_COLUMNS = (
    "guests",
    "bedrooms",
    "beds",
    "is_studio",
    "baths",
    "half_baths",
    "shared_baths",
)

# The raw string columns of a card, and the two snapshot layouts that have been used to store them.
CARD_TEXT_COLUMNS = (
    "href",
    "title_text",
    "top_row",
    "room_text",
    "facility_text",
    "price_text",
    "rating_text",
)
LETTER_COLUMNS = ("a", "b", "c", "d", "e", "f", "g", "h")
LIST_COLUMNS = ("url", "room_info", "basic_facilities")

# The column types of a listing record, excluding the facility flags.
BASE_RECORD_TYPES = {
    "ds": TEXT,
    "search_filter": TEXT,
    **dict.fromkeys(IDENTITY_COLUMNS, TEXT),
    **{name: FLAG if name == "is_studio" else NUMBER for name in ROOM_COLUMNS},
    "price": NUMBER,
    "avg_rating": NUMBER,
    "n_reviews": NUMBER,
}
NUMERIC_COLUMNS = tuple(
    name for name, dtype in BASE_RECORD_TYPES.items() if dtype == NUMBER
)

# The source of a stored record: an imported history, a captured card, a fetched page or a legacy snapshot. Its
# source_id is, respectively, the row ID, the card ID, the page ID (see card_pos) or the row number (see file_name).
ORIGINS = ("stored", "new", "crawl", "legacy")
SOURCE_KEY_TYPES = {
    "origin": TEXT,
    "source_id": LONG,
    "card_pos": INT,
    "file_name": TEXT,
}
PROVENANCE_TYPES = {
    **SOURCE_KEY_TYPES,
    # The record's ID in the most recently imported history, and the run and page of the search that returned it.
    "row_id": LONG,
    "run_id": LONG,
    "page_no": INT,
    # The number of identical records it represents, and the facilities on its card that have no standard flag.
    "n_copies": LONG,
    "extra_items": ArrayType(TEXT),
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def build_schema(columns: Mapping[str, DataType]) -> StructType:
    """Build a schema of nullable columns."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


def record_types(flags: Iterable[str] = FLAG_COLUMNS) -> dict[str, DataType]:
    """Return the column types of a listing record in storage order (52 columns with the standard flags)."""
    return {**BASE_RECORD_TYPES, **dict.fromkeys(flags, FLAG)}


def require_columns(df: DataFrame, expected: Mapping[str, DataType]) -> None:
    """Raise a ``SchemaError`` listing every expected column that is missing from ``df`` or has the wrong type."""
    actual = dict(df.dtypes)
    errors = [
        (
            f"{name} is {actual[name]}, not {dtype.simpleString()}"
            if name in actual
            else f"{name} is missing"
        )
        for name, dtype in expected.items()
        if actual.get(name) != dtype.simpleString()
    ]
    if errors:
        raise SchemaError("; ".join(errors))


_TIMESTAMP_TYPES = {"fetched_at": TIME, "stored_at": TIME}
_SNAPSHOT_KEY_TYPES = {"file_name": TEXT, "row_no": INT}

TABLE_SCHEMAS = {
    "places": {"place_alias": TEXT, "slug": TEXT},
    "place_lists": {
        "list_id": LONG,
        "slugs": ArrayType(TEXT),
        "aliases": ArrayType(TEXT),
    },
    "search_filters": {"search_filter": TEXT, "room_type": TEXT, "superhost": FLAG},
    "facilities": {"facility": TEXT, "flag_pos": INT},
    "facility_answers": {
        "answer_id": LONG,
        "facility": TEXT,
        "is_new": TEXT,
        "column_name": TEXT,
    },
    "search_pages": {
        "page_id": LONG,
        "run_id": LONG,
        "url": TEXT,
        **_TIMESTAMP_TYPES,
        "html": TEXT,
    },
    "pages": {"page_id": LONG, "url": TEXT, "html": TEXT},
    "card_texts": {
        "card_id": LONG,
        "place_alias": TEXT,
        "search_filter": TEXT,
        **_TIMESTAMP_TYPES,
        **dict.fromkeys(CARD_TEXT_COLUMNS, TEXT),
    },
    "listing_history": {"row_id": LONG, "place_alias": TEXT, **record_types()},
    "letter_rows": {**_SNAPSHOT_KEY_TYPES, **dict.fromkeys(LETTER_COLUMNS, TEXT)},
    "list_rows": {**_SNAPSHOT_KEY_TYPES, **dict.fromkeys(LIST_COLUMNS, TEXT)},
    "csv_files": {"file_name": TEXT, "body": TEXT},
}
