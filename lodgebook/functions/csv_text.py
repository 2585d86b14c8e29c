"""Parse and format CSV text stored in a column.

Spark's CSV reader expects files, and ``from_csv`` parses single records without reporting their field count.
Neither can number a file's records or map each file's columns by its own header, so this module uses regexes.
All quantifiers are possessive, so matching takes linear time and cannot overflow the stack on long fields.
"""

from __future__ import annotations

from collections.abc import Iterable

from lodgebook.functions.text import literal

_QUOTED_PREFIX_PATTERN = r'"(?:[^"]++|"")*+'
_UNQUOTED_PATTERN = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD_PATTERN = rf'(?:{_QUOTED_PREFIX_PATTERN}"?+)?+{_UNQUOTED_PATTERN}'


def format_csv_record(values: Iterable[str]) -> str:
    """Format the values as a CSV record, quoting non-null values and writing nulls as empty fields."""
    fields = (
        f"""coalesce(concat('"', replace({value}, '"', '""'), '"'), '')"""
        for value in values
    )
    return f"concat_ws(',', {', '.join(fields)})"


def split_csv_records(content: str) -> str:
    """Split CSV content into records, dropping the byte order mark, line terminators and empty lines."""
    # \G anchors each match to the previous one, so a match cannot start inside a record or a line terminator.
    pattern = rf"\G(?:\A\x{{feff}})?+(?:\r?\n)*+(?!\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"
    return f"regexp_extract_all({content}, {literal(pattern)}, 1)"


def split_csv_fields(record: str) -> str:
    """Split a record into fields, preserving their quotes."""
    return f"regexp_extract_all(concat(',', {record}), {literal(f',({_FIELD_PATTERN})')}, 1)"


def has_unclosed_quote(field: str) -> str:
    """Check whether the field has an opening quote but no closing quote."""
    pattern = rf"\A{_QUOTED_PREFIX_PATTERN}\z"
    return f"{field} RLIKE {literal(pattern)}"


def unquote_csv_field(field: str) -> str:
    """Unquote and unescape a field, returning null if it is empty."""
    unquoted = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""CASE WHEN {field} IN ('', '""') THEN NULL
                    WHEN startswith({field}, '"') AND endswith({field}, '"') THEN {unquoted}
                    ELSE {field} END"""
