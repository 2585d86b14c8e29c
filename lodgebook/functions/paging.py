"""Expressions for search URLs, result counts and pagination."""

from __future__ import annotations

from lodgebook.config import Site
from lodgebook.functions.text import (
    contains,
    extract,
    first_part,
    literal,
    second_part,
    to_count,
)

OFFSET_PARAMETER = "items_offset="
_OFFSET_SUFFIX_PATTERN = rf"[?&]{OFFSET_PARAMETER}([1-9][0-9]{{0,8}})\z"

# Separators in a result count such as "21 – 40 of 300+ stays".
_RANGE_SEPARATOR = " – "
_TOTAL_SEPARATOR = " of "


def parse_city(slug: str) -> str:
    """Extract the city from a ``City--Region--Country`` slug."""
    return first_part(slug, "--")


def build_search_url(slug: str, query_string: str, site: Site) -> str:
    """Build the URL of a search's first page."""
    return f"concat({literal(site.search_prefix)}, {slug}, {literal(site.search_suffix)}, {query_string})"


def page_url(first_page_url: str, page_no: str, site: Site) -> str:
    """Build the URL of a results page, preserving the filters in the first page's URL."""
    separator = f"IF(contains({first_page_url}, '?'), '&', '?')"
    offset = f"CAST(({page_no} - 1L) * {site.page_size} AS STRING)"
    return f"IF({page_no} = 1, {first_page_url}, concat({first_page_url}, {separator}, {literal(OFFSET_PARAMETER)}, {offset}))"


def get_first_page_url(url: str) -> str:
    """Strip any trailing offset parameter from the URL."""
    return f"regexp_replace({url}, {literal(_OFFSET_SUFFIX_PATTERN)}, '')"


def parse_page_number(url: str, site: Site) -> str:
    """Derive the page number from the URL's offset, defaulting to 1 if there is no offset."""
    return f"CAST(coalesce(CAST({extract(url, _OFFSET_SUFFIX_PATTERN)} AS INT), 0) DIV {site.page_size} + 1 AS INT)"


def parse_result_count(count_text: str) -> dict[str, str]:
    """Parse ``first_item``, ``last_item``, ``total`` and ``capped`` from text like ``21 – 40 of 300+ stays``."""
    range_text = f"IF({contains(count_text, _TOTAL_SEPARATOR)}, {first_part(count_text, _TOTAL_SEPARATOR)}, NULL)"
    total = first_part(second_part(count_text, _TOTAL_SEPARATOR), " ")
    return {
        "first_item": to_count(first_part(range_text, _RANGE_SEPARATOR)),
        "last_item": to_count(second_part(range_text, _RANGE_SEPARATOR)),
        "total": to_count(f"replace({total}, '+')"),
        "capped": f"contains({total}, '+')",
    }


def parse_page_count(count_text: str, site: Site) -> str:
    """Derive the page count from a result count, or return null if it is unparseable or has an unexpected cap."""
    total_text = second_part(count_text, _TOTAL_SEPARATOR)
    total_token = first_part(total_text, " ")
    total = to_count(
        f"replace({total_token}, ',')" if site.commas_in_counts else total_token
    )
    return f"""CASE WHEN contains({count_text}, '{site.max_results}+') THEN {site.max_pages}
                    WHEN NOT contains({total_text}, '+') THEN CAST(ceil({total} / {site.page_size}) AS INT) END"""


def get_page_count_or_default(count_text: str, site: Site) -> str:
    """Return the parsed page count, defaulting to 1 because the current page is known to exist."""
    return f"coalesce({parse_page_count(count_text, site)}, 1)"
