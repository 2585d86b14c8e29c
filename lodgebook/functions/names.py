"""Build and parse search aliases and snapshot file names: ``{place_alias}[_{search_filter}]_{YYYY-MM-DD}.csv``."""

from __future__ import annotations

from collections.abc import Iterable

from lodgebook.functions.text import literal
from lodgebook.functions.times import ISO_DATE_PATTERN

_DATE_SUFFIX_LENGTH = len("_YYYY-MM-DD.csv")


def search_alias(place_alias: str, label: str) -> str:
    """Build a search alias from the place alias and the filter label, if any."""
    return f"IF({label} = '', {place_alias}, concat({place_alias}, '_', {label}))"


def build_snapshot_name(alias: str, snapshot_date: str) -> str:
    """Build the snapshot file name for a search alias and date."""
    return f"concat({alias}, '_', CAST({snapshot_date} AS STRING), '.csv')"


def parse_snapshot_date(file_name: str) -> str:
    """Parse the date from a snapshot file name, or return null if the name is malformed."""
    # Match one extra character before the date suffix to ensure the alias is not empty.
    pattern = rf"(?s)\A._{ISO_DATE_PATTERN}\.csv\z"
    has_date_suffix = (
        f"right({file_name}, {_DATE_SUFFIX_LENGTH + 1}) RLIKE {literal(pattern)}"
    )
    return f"IF({has_date_suffix}, try_cast(substr({file_name}, {1 - _DATE_SUFFIX_LENGTH}, 10) AS DATE), NULL)"


def parse_snapshot_alias(file_name: str) -> str:
    """Extract the search alias from a snapshot file name, or return null if the name is malformed."""
    alias = f"left({file_name}, length({file_name}) - {_DATE_SUFFIX_LENGTH})"
    return f"IF({parse_snapshot_date(file_name)} IS NULL, NULL, {alias})"


def parse_alias_label(alias: str, labels: Iterable[str]) -> str:
    """Return the longest label that is a suffix of the alias and follows a non-empty place, or ``''`` if none is."""
    when_clauses = " ".join(
        f"WHEN endswith(substr({alias}, 2), {literal('_' + label)}) THEN {literal(label)}"
        for label in sorted(filter(None, labels), key=len, reverse=True)
    )
    return f"CASE WHEN {alias} IS NULL THEN NULL {when_clauses} ELSE '' END"


def parse_alias_place(alias: str, label: str) -> str:
    """Extract the place alias from a search alias, given its filter label."""
    return f"IF({label} = '', {alias}, left({alias}, length({alias}) - length({label}) - 1))"
