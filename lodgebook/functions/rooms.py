"""Parsers for a card's room line, such as ``4 guests · 2 bedrooms · 3 beds · 2 shared baths``.

A line is first converted to tokens (``room_tokens``), each with a unit and a quantity. A strict or lenient parser then
maps units to columns. Select the tokens into a column before applying a parser so they are computed only once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from lodgebook.functions.text import (
    NUMBER_PATTERN,
    WHITESPACE_PATTERN,
    extract,
    literal,
    literal_array,
    to_number,
)
from lodgebook.schemas import ROOM_COLUMNS

STUDIO, HALF_BATH = "Studio", "Half-bath"

# Units mapped to each column, in priority order. The singular "bed" and "shared bath" have never been parsed, and
# adding them would make new data inconsistent with stored history.
SNAPSHOT_UNITS = {
    "guests": ("guests",),
    "bedrooms": ("bedrooms", "bedroom", STUDIO),
    "beds": ("beds",),
    "baths": ("baths", "bath"),
    "half_baths": (HALF_BATH,),
    "shared_baths": ("shared-baths",),
}
# Existing datasets store the bed count in the ``guests`` column.
DATASET_UNITS = {**SNAPSHOT_UNITS, "guests": ("beds",)}

# All unit spellings that appear on cards, by column.
UNIT_ALIASES = {
    "guests": ("guest", "guests"),
    "bedrooms": ("bedroom", "bedrooms", "total-bedrooms"),
    "beds": ("bed", "beds"),
    "baths": ("bath", "baths", "private-bath", "private-baths"),
    "shared_baths": ("shared-bath", "shared-baths"),
}


def words(token: str) -> str:
    """Split a token on whitespace into an array of non-empty words."""
    return f"regexp_extract_all({token}, {literal(f'[^{WHITESPACE_PATTERN}]+')}, 0)"


def parse_token_fields(token_words: str) -> dict[str, str]:
    """Parse ``kind``, ``unit`` and ``quantity`` from a token's array of words.

    ``2 beds``, ``2 shared baths`` (unit ``shared-baths``), ``4 total bedrooms here`` (unit ``bedrooms``) and the
    standalone keywords ``Studio`` and ``Half-bath`` (quantity 0) are ``plain``. Other tokens are ``long`` if they have
    four or more words, and ``broken`` if they have fewer than two.
    """
    n_words = f"size({token_words})"
    first_word = f"get({token_words}, 0)"
    second_word = f"get({token_words}, 1)"
    is_keyword = (
        f"({n_words} = 1 AND {first_word} IN ({literal(STUDIO)}, {literal(HALF_BATH)}))"
    )
    return {
        "kind": f"""CASE WHEN {is_keyword} OR {n_words} IN (2, 3) OR {second_word} = 'total' THEN 'plain'
                         WHEN {n_words} > 3 THEN 'long'
                         ELSE 'broken' END""",
        "unit": f"""CASE WHEN {n_words} IN (2, 3) THEN concat_ws('-', {second_word}, get({token_words}, 2))
                         WHEN {is_keyword} THEN {first_word}
                         WHEN {second_word} = 'total' THEN 'bedrooms'
                         WHEN {n_words} > 3 THEN array_join({token_words}, ' ') END""",
        "quantity": f"CASE WHEN {n_words} > 1 THEN {first_word} WHEN {is_keyword} THEN '0' END",
    }


def room_tokens(items: str) -> str:
    """Parse an array of strings into (``n_words``, ``unit``, ``quantity``) structs. Malformed tokens have a null unit.

    The array is reversed so that a first-match lookup returns the last occurrence of a repeated unit.
    """
    fields = parse_token_fields("w")
    token = f"named_struct('n_words', size(w), 'unit', {fields['unit']}, 'quantity', {fields['quantity']})"
    return (
        f"transform(transform(reverse({items}), item -> {words('item')}), w -> {token})"
    )


def has_unit(tokens: str, units: Sequence[str]) -> str:
    """Check whether any token has one of the given units."""
    return f"coalesce(arrays_overlap({tokens}.unit, {literal_array(units)}), false)"


def has_malformed_token(tokens: str) -> str:
    """Check whether any token is empty or a single unrecognized word."""
    return f"exists({tokens}, token -> token.unit IS NULL)"


def _has_bare_word(tokens: str, word: str) -> str:
    # The lambda also excludes the record's projection from whole-stage codegen, which would put all columns in one
    # method too large for the JVM to compile. Generated separately, the projection is split up and runs 3x as fast.
    return f"exists({tokens}, token -> token.n_words = 1 AND token.unit <=> {literal(word)})"


def _order_room_columns(column_exprs: Mapping[str, str]) -> dict[str, str]:
    return {name: column_exprs[name] for name in ROOM_COLUMNS}


def parse_rooms_strict(
    tokens: str, units_by_column: Mapping[str, Sequence[str]]
) -> dict[str, str]:
    """Parse the seven room columns, taking each count from its first matching unit in ``units_by_column``."""

    def get_quantity(unit: str) -> str:
        return f"get({tokens}.quantity, CAST(array_position({tokens}.unit, {literal(unit)}) AS INT) - 1)"

    counts = {
        name: to_number(f"coalesce({', '.join(map(get_quantity, units))})")
        for name, units in units_by_column.items()
    }
    return _order_room_columns({**counts, "is_studio": _has_bare_word(tokens, STUDIO)})


def parse_rooms_lenient(tokens: str) -> dict[str, str]:
    """Parse the seven room columns, accepting all unit aliases and treating ``16+`` as 16 and a half bath as 1."""

    def parse_quantity(units: Sequence[str]) -> str:
        token = f"get(filter({tokens}, token -> array_contains({literal_array(units)}, token.unit)), 0)"
        pattern = rf"\A({NUMBER_PATTERN})\+?\z"
        return f"CAST({extract(f'{token}.quantity', pattern)} AS DOUBLE)"

    counts = {name: parse_quantity(units) for name, units in UNIT_ALIASES.items()}
    is_studio = _has_bare_word(tokens, STUDIO)
    return _order_room_columns(
        {
            **counts,
            "bedrooms": f"IF({is_studio} AND NOT {has_unit(tokens, UNIT_ALIASES['bedrooms'])}, 0D, {counts['bedrooms']})",
            "is_studio": is_studio,
            "half_baths": f"IF({_has_bare_word(tokens, HALF_BATH)}, 1D, NULL)",
        }
    )
