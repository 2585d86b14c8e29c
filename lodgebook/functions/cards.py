"""Parsers for a listing card's link, title, top row, price and rating."""

from __future__ import annotations

from lodgebook.functions.text import (
    COUNT_PATTERN,
    NUMBER_PATTERN,
    WHITESPACE_PATTERN,
    contains,
    extract,
    first_part,
    literal,
    second_part,
)

TITLE_SEPARATOR = " - null - "
TOP_ROW_SEPARATOR = " in "
PRICE_LABEL = "Price:"
RATING_SCALE = "out of 5"
UNRATED = "New"


def build_listing_url(href: str, host: str, scheme: str = "http") -> str:
    """Build a listing's URL without the query string, which changes with every view."""
    return first_part(f"concat({literal(f'{scheme}://{host}')}, {href})", "?")


def parse_listing_title(title_text: str) -> str:
    """Extract the title, stripping the town suffix added by the site."""
    return first_part(title_text, TITLE_SEPARATOR)


def parse_home_type(top_row: str) -> str:
    """``Entire cabin`` from ``Entire cabin in Velmar``; null if the row names no location."""
    return f"IF({contains(top_row, TOP_ROW_SEPARATOR)}, {first_part(top_row, TOP_ROW_SEPARATOR)}, NULL)"


def parse_home_location(top_row: str) -> str:
    """``Velmar`` from ``Entire cabin in Velmar``, or from ``Entire cabin in Velmar in the Vale``."""
    return second_part(top_row, TOP_ROW_SEPARATOR)


def parse_nightly_price(price_text: str) -> str:
    """The first dollar amount: 1200 from ``$1,200/ night``, 100 from ``Was $100 Price:$85 / night``.

    The amount has to end its word, apart from a slash, so ``$85d`` and ``$85/night`` are unreadable.
    """
    first_amount_pattern = r"\A[^$]*+\$([^$ /]*+)/?(?:[$ ]|\z)"
    padded_number_pattern = (
        rf"\A{WHITESPACE_PATTERN}*+({NUMBER_PATTERN}){WHITESPACE_PATTERN}*+\z"
    )
    amount_text = (
        f"replace(regexp_extract({price_text}, {literal(first_amount_pattern)}), ',')"
    )
    return f"CAST({extract(amount_text, padded_number_pattern)} AS DOUBLE)"


def parse_rating(rating_text: str) -> tuple[str, str]:
    """Parse the rating and review count from ``4.5 (12)`` (with a non-breaking space). Both are null if either is invalid."""
    nbsp = r"\xa0"
    padding = f"[{WHITESPACE_PATTERN}&&[^{nbsp}]]"
    rating_pattern = f"{padding}*+({NUMBER_PATTERN}){padding}*+"
    # The count starts after "(" and ends at the next "(" or just before the token's last character.
    reviews_pattern = rf"[^({nbsp}]*+\({padding}*+({NUMBER_PATTERN}){padding}*(?:\([^{nbsp}]*+|[^{nbsp}])"
    pattern = rf"\A{rating_pattern}{nbsp}{reviews_pattern}(?:{nbsp}|\z)"
    return (
        f"CAST({extract(rating_text, pattern, 1)} AS DOUBLE)",
        f"CAST({extract(rating_text, pattern, 2)} AS DOUBLE)",
    )


def extract_snapshot_price_token(price_text: str) -> str:
    """The first word of a snapshot's price without its currency sign: ``1,200/`` from ``$1,200/ night``."""
    return f"substr({first_part(price_text, ' ')}, 2)"


def parse_snapshot_price(price_token: str) -> str:
    """Parse a snapshot price token as a double, allowing thousands separators and a trailing slash."""
    amount_text = f"replace({price_token}, ',')"
    pattern = rf"\A({NUMBER_PATTERN})/?\z"
    return f"CAST({extract(amount_text, pattern)} AS DOUBLE)"


def parse_snapshot_rating(rating_text: str) -> tuple[str, str]:
    """Stars and number of reviews from a snapshot's ``Rated 4.5 out of 5;4.5 (12)``: both, or neither."""
    # Same as the card format, but spaces and semicolons delimit tokens, and whitespace may follow the ")".
    reviews_pattern = rf"[^( ;]*+\(({COUNT_PATTERN})(?:\([^ ;]*+|[^;{WHITESPACE_PATTERN}][{WHITESPACE_PATTERN}&&[^ ]]*+)"
    pattern = rf"\A[^;]*+;({NUMBER_PATTERN}) {reviews_pattern}(?:[ ;]|\z)"
    return (
        f"CAST({extract(rating_text, pattern, 1)} AS DOUBLE)",
        f"CAST({extract(rating_text, pattern, 2)} AS INT)",
    )
