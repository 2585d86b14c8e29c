"""Data quality checks for scraped cards and stored datasets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lodgebook.config import SearchFilter
from lodgebook.functions import rooms
from lodgebook.functions.text import (
    split_line_items,
    literal,
    literal_array,
    map_lookup,
    to_number,
)
from lodgebook.operators.grouping import aggregate
from lodgebook.operators.history import filter_dated_rows
from lodgebook.schemas import NUMERIC_COLUMNS, ROOM_COLUMNS

# Room types supported by the site's search. Cards show the last three verbatim, but label entire homes by building type.
ENTIRE_HOME = "Entire home"
SINGLE_ROOMS = ("Hotel room", "Private room", "Shared room")


def count_room_anomalies(cards: DataFrame) -> DataFrame:
    """Count cards whose room line cannot be fully parsed, by ``reason`` and offending ``token``.

    Room lines have low cardinality, so cards are pre-aggregated by line and each distinct line is parsed once.
    """
    line_counts = aggregate(
        cards, ["room_text"], n_cards="count(*)", example_card_id="min(card_id)"
    )
    known_units = literal_array(
        unit for variants in rooms.SNAPSHOT_UNITS.values() for unit in variants
    )
    token = rooms.parse_token_fields("words")
    has_bedrooms = rooms.has_unit(
        rooms.room_tokens(split_line_items("room_text")),
        rooms.SNAPSHOT_UNITS["bedrooms"],
    )
    reason = f"""CASE WHEN room_text IS NULL THEN 'no_room_line'
                      WHEN token IS NULL THEN IF({has_bedrooms}, NULL, 'no_bedrooms')
                      WHEN {token["kind"]} != 'plain' THEN {token["kind"]}
                      WHEN NOT array_contains({known_units}, {token["unit"]}) THEN 'unused_unit'
                      WHEN {to_number(token["quantity"])} IS NULL THEN 'bad_quantity' END"""
    # Append a null token as a sentinel for line-level checks.
    tokens = f"concat(array_distinct({split_line_items('room_text')}), array(NULL))"
    anomalies = (
        line_counts.selectExpr("*", f"explode({tokens}) AS token")
        .selectExpr("*", f"{rooms.words('token')} AS words")
        .selectExpr(
            f"{reason} AS reason",
            "coalesce(token, '') AS token",
            "n_cards",
            "example_card_id",
        )
        .filter("reason IS NOT NULL")
    )
    return aggregate(
        anomalies,
        ["reason", "token"],
        n_cards="sum(n_cards)",
        example_card_id="min(example_card_id)",
    )


def _with_room_types(history: DataFrame, filters: Sequence[SearchFilter]) -> DataFrame:
    """Filter to room-type searches and add the ``searched`` and ``shown`` types. ``shown`` is null if ambiguous."""
    room_type_by_label = {
        search.label: search.room_type
        for search in filters
        if search.room_type is not None
    }
    shown_type = f"""CASE WHEN startswith(type, 'Entire ') THEN {literal(ENTIRE_HOME)}
                     WHEN array_contains({literal_array(SINGLE_ROOMS)}, type) THEN type END"""
    return history.filter(
        history.search_filter.isin(list(room_type_by_label))
    ).selectExpr(
        "*",
        f"{map_lookup('search_filter', room_type_by_label)} AS searched",
        f"{shown_type} AS shown",
    )


def find_label_corrections(
    history: DataFrame, filters: Sequence[SearchFilter]
) -> DataFrame:
    """Return rows stored under the wrong room type, with the label of the search that matches their actual type.

    Superhost searches map to superhost labels. ``corrected_filter`` is null if no matching search is configured.
    """
    labels = {
        superhost: {
            search.room_type: search.label
            for search in filters
            if search.room_type and search.superhost == superhost
        }
        for superhost in (True, False)
    }
    is_superhost = f"array_contains({literal_array(search.label for search in filters if search.superhost)}, search_filter)"
    corrected = f"IF({is_superhost}, {map_lookup('shown', labels[True])}, {map_lookup('shown', labels[False])})"
    mismatches = _with_room_types(history, filters).filter("shown != searched")
    return mismatches.selectExpr(
        "row_id",
        "place_alias",
        "url",
        "type",
        "search_filter",
        f"{corrected} AS corrected_filter",
    )


def audit_labels(history: DataFrame, filters: Sequence[SearchFilter]) -> DataFrame:
    """Count rows whose room type does not match the search filter, per place and room-type search."""
    return aggregate(
        _with_room_types(history, filters).selectExpr(
            "place_alias", "search_filter", "shown != searched AS is_wrong"
        ),
        ["place_alias", "search_filter"],
        n_rows="count(*)",
        n_unclear="count_if(is_wrong IS NULL)",
        n_wrong="count_if(is_wrong)",
        wrong_share="try_divide(count_if(is_wrong), count(is_wrong))",
    )


def profile_columns(
    history: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Compute null and distinct counts, min, max and mean per place and numeric column from one value histogram."""
    unpivoted = history.unpivot("place_alias", list(columns), "column_name", "value")
    return aggregate(
        aggregate(unpivoted, ["place_alias", "column_name", "value"], n="count(*)"),
        ["place_alias", "column_name"],
        n_rows="sum(n)",
        n_null="sum(IF(value IS NULL, n, 0))",
        n_distinct="count(value)",
        min_value="min(value)",
        max_value="max(value)",
        mean_value="sum(value * n) / sum(n) FILTER (WHERE value IS NOT NULL)",
    )


def find_recording_gaps(history: DataFrame) -> DataFrame:
    """Return the missing date ranges between consecutive scrapes of each place."""
    scrape_days = (
        filter_dated_rows(history).select("place_alias", "scrape_day").distinct()
    )
    return (
        scrape_days.selectExpr(
            "place_alias",
            "date_add(lag(scrape_day) OVER (PARTITION BY place_alias ORDER BY scrape_day), 1) AS gap_start",
            "date_sub(scrape_day, 1) AS gap_end",
        )
        .filter("gap_start <= gap_end")
        .selectExpr("*", "datediff(gap_end, gap_start) + 1 AS n_days")
    )


def find_special_rooms(history: DataFrame) -> DataFrame:
    """Return the room columns for studios and listings with shared or half baths."""
    special_rooms = history.filter(
        "is_studio OR shared_baths IS NOT NULL OR half_baths IS NOT NULL"
    )
    return special_rooms.selectExpr("row_id", "place_alias", "url", *ROOM_COLUMNS)
