"""SQL expression builders for capture timestamps and dates.

Crawl timestamps are timezone-naive. ``date_format`` and ``date_trunc`` are avoided because they convert through the
session time zone, which shifts timestamps that fall in a daylight-saving gap.
"""

from __future__ import annotations

from lodgebook.functions.text import literal

ISO_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def format_capture_timestamp(timestamp: str) -> str:
    """Format a timestamp for the ``ds`` field, with six fractional digits or none if the fraction is zero."""
    text = f"CAST({timestamp} AS STRING)"
    return f"IF(contains({text}, '.'), rpad({text}, 26, '0'), {text})"


def starts_with_iso_date(ds: str) -> str:
    """Check whether the first word of ``ds`` matches ``YYYY-MM-DD``. A cast alone would also accept ``2024-1``."""
    pattern = rf"\A{ISO_DATE_PATTERN}(?: |\z)"
    return f"{ds} RLIKE {literal(pattern)}"


def parse_capture_date(ds: str) -> str:
    """Parse the first word of ``ds`` as a date, returning null unless it is a valid ``YYYY-MM-DD``."""
    return f"IF({starts_with_iso_date(ds)}, try_cast({ds} AS DATE), NULL)"


def hour_start(timestamp: str) -> str:
    """Truncate a timestamp to the start of the hour."""
    return f"make_timestamp_ntz(year({timestamp}), month({timestamp}), day({timestamp}), hour({timestamp}), 0, 0)"
