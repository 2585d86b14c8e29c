"""Builders for small test input tables. All places, listings and texts are synthetic."""

from __future__ import annotations

import html
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from lodgebook.config import STANDARD_FACILITIES
from lodgebook.schemas import TABLE_SCHEMAS, build_schema

NBSP = "\N{NO-BREAK SPACE}"
EM_SPACE = "\N{EM SPACE}"
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
# Daylight saving time starts in Los Angeles on this date (02:00 jumps to 03:00).
START = datetime(2024, 3, 10)

SETTINGS = {
    "facilities": [
        {"facility": item.name, "flag_pos": pos}
        for pos, item in enumerate(STANDARD_FACILITIES, start=1)
    ],
    "search_filters": [
        {"search_filter": "", "room_type": None, "superhost": False},
        {"search_filter": "super_hosts", "room_type": None, "superhost": True},
        {
            "search_filter": "entire_homes",
            "room_type": "Entire home",
            "superhost": False,
        },
        {
            "search_filter": "hotel_room_super_hosts",
            "room_type": "Hotel room",
            "superhost": True,
        },
    ],
}


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    """Write rows to Parquet using the table's declared schema, filling missing columns with nulls."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(build_schema(TABLE_SCHEMAS[name]))),
        path,
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write the given tables, plus default search filters and facilities unless overridden."""
    for name, rows in {**SETTINGS, **tables}.items():
        write_table(folder / f"{name}.parquet", name, rows)
    return str(folder)


def card(number: int = 1, **overrides: str | None) -> dict:
    """Build the raw text fields of a valid listing card, with optional overrides."""
    return {
        "href": f"/rooms/{number}?view=7",
        "title_text": f"Nest {number} - null - Velmar",
        "top_row": "Entire cabin in Velmar",
        "room_text": "4 guests · 2 bedrooms · 3 beds · 1 bath",
        "facility_text": "Wifi · Pool",
        "price_text": "Price:$85 / night",
        "rating_text": f"4.5{NBSP}(12)",
        **overrides,
    }


def captured(
    card_id: int, number: int = 1, at: datetime = START, **overrides: str | None
) -> dict:
    """Build a ``card_texts`` row."""
    row = {
        "card_id": card_id,
        "place_alias": "velmar",
        "search_filter": "",
        "fetched_at": at,
        "stored_at": at,
    }
    return {**row, **card(number, **overrides)}


def stored(
    row_id: int, number: int = 1, day: int | None = 1, **overrides: object
) -> dict:
    """Build a ``listing_history`` row scraped on the given day of March 2024."""
    ds = None if day is None else f"2024-03-{day:02d} 08:00:00"
    url = f"http://stays.example/rooms/{number}"
    row = {
        "row_id": row_id,
        "place_alias": "velmar",
        "ds": ds,
        "search_filter": "",
        "url": url,
        "price": 85.0,
    }
    return {**row, **overrides}


def card_html(strings: dict) -> str:
    templates = {
        "href": '<a href="{}"><img src="x.gif"></a>',
        "title_text": '<meta content="{}">',
        "top_row": '<div class="top-row"><div>{}</div></div>',
        "room_text": '<div class="info-line">{}</div>',
        "facility_text": "<DIV\nCLASS='muted info-line'>{}</DIV>",
        "price_text": '<div class=price-box><!-- <div class="price-box">$1</div> -->{}</div>',
        "rating_text": '<div class="rating-box"><span class="sr-note">Rated;</span><span class="score">{}</span>'
        '<span class="sr-note">12 reviews</span></div>',
    }
    parts = (
        templates[name].format(html.escape(text))
        for name, text in strings.items()
        if text is not None
    )
    return f'<div class="stay-card">{"".join(parts)}</div>'


def page_html(cards: list[dict], count_text: str | None = "1 – 2 of 2 stays") -> str:
    count_html = (
        "" if count_text is None else f'<div class="result-count">{count_text}</div>'
    )
    script = """<script>var row = '<div class="stay-card"></div>';</script>"""
    return f'<!DOCTYPE html><html>{script}<main><div class="grid">{"".join(map(card_html, cards))}</div>{count_html}</main>'


def fetch(
    page_id: int,
    query: str,
    body: str | None,
    at: datetime = START,
    run_id: int = 1,
    slug: str = "Velmar",
) -> dict:
    """Build a ``search_pages`` row."""
    url = f"http://www.stays.example/s/{slug}/homes{query}"
    return {
        "page_id": page_id,
        "run_id": run_id,
        "url": url,
        "fetched_at": at,
        "stored_at": at,
        "html": body,
    }
