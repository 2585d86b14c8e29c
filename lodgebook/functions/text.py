"""SQL expression builders for literals, string splitting and strict numeric parsing."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
# Stricter than a cast, which would also accept '4d', '1e3', '-1' and 'NaN'.
NUMBER_PATTERN = r"[0-9]+(?:\.[0-9]+)?"
COUNT_PATTERN = r"[0-9]{1,9}"
# Delimits the items in a card's room and facility lines.
ITEM_SEPARATOR = " · "


def literal(value: str) -> str:
    """Return ``value`` as a SQL string literal. Also escapes ``${`` to prevent Spark variable substitution."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        + "'"
    )


def literal_array(values: Iterable[str]) -> str:
    """Return ``values`` as a SQL array of string literals."""
    return f"CAST(array({', '.join(map(literal, values))}) AS ARRAY<STRING>)"


def map_lookup(key: str, mapping: Mapping[str, str]) -> str:
    """Look up ``key`` in a small, static mapping, returning null if it is missing."""
    return f"try_element_at(map_from_arrays({literal_array(mapping)}, {literal_array(mapping.values())}), {key})"


def quoted(name: str) -> str:
    """Quote an arbitrary column name for safe use as a SQL identifier."""
    # Backticks do not support escape sequences, so insert an unset variable to stop Spark from substituting "${".
    return "`" + name.replace("`", "``").replace("${", "$${lodgebook.unset}{") + "`"


def percent_encode(text: str, char_pattern: str) -> str:
    """Encode every ASCII character that matches ``char_pattern`` as ``%XX``."""
    encoded = f"IF(c RLIKE {literal(char_pattern)}, concat('%', hex(c)), c)"
    return f"array_join(transform(regexp_extract_all({text}, '(?s).', 0), c -> {encoded}), '')"


def columns(*expressions: str) -> list[Column]:
    """Convert SQL expressions to ``Column`` objects for DataFrame methods that do not accept SQL strings."""
    return [F.expr(expression) for expression in expressions]


def extract(text: str, pattern: str, group: int = 1) -> str:
    """Extract a capture group from the first match, returning null if there is no match or the group is empty."""
    return f"nullif(regexp_extract({text}, {literal(pattern)}, {group}), '')"


def to_number(text: str) -> str:
    """Parse ASCII digits with an optional fractional part as a double, returning null for other input."""
    pattern = rf"\A({NUMBER_PATTERN})\z"
    return f"CAST({extract(text, pattern)} AS DOUBLE)"


def to_count(text: str) -> str:
    """Parse one to nine ASCII digits as an int, returning null for other input."""
    pattern = rf"\A({COUNT_PATTERN})\z"
    return f"CAST({extract(text, pattern)} AS INT)"


def contains(text: str, substring: str) -> str:
    """Check whether the text contains ``substring``, returning false for null input."""
    return f"coalesce(contains({text}, {literal(substring)}), false)"


def first_part(text: str, separator: str) -> str:
    """Return the text before the first separator, or the whole text if there is no separator."""
    return f"substring_index({text}, {literal(separator)}, 1)"


def second_part(text: str, separator: str) -> str:
    """Return the second field of the text split on ``separator``, or null if there is no separator."""
    remainder = (
        f"substr({text}, instr({text}, {literal(separator)}) + {len(separator)})"
    )
    return f"IF(contains({text}, {literal(separator)}), {first_part(remainder, separator)}, NULL)"


def split_line_items(line: str) -> str:
    """Split a line such as ``Wifi · Pool`` into items, keeping empty ones. Null yields an empty array."""
    return f"coalesce(split({line}, {literal(ITEM_SEPARATOR)}), array())"


def parse_list_items(text: str) -> str:
    """The non-empty items of a list saved as text, such as ``['Wifi', "Kids' playroom"]``; null has none."""
    # The lookbehinds detect the opening quote, so one capture group handles both quote styles.
    pattern = r"""(['"])((?<=')[^']*+|(?<=")[^"]*+)\1"""
    return f"array_remove(regexp_extract_all(coalesce({text}, ''), {literal(pattern)}, 2), '')"
