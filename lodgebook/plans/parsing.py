"""Jobs that parse and validate the raw strings of captured cards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgebook.config import SITE, Site
from lodgebook.functions import rooms
from lodgebook.functions.text import split_line_items
from lodgebook.operators import audits, records
from lodgebook.operators.grouping import alias_expressions
from lodgebook.sources.folder import DataFolder
from lodgebook.sources.tables import Tables


def _read_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).read("card_texts")


def _read_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read_cards(spark, tables_dir).selectExpr(
        "card_id", *alias_expressions(records.offer_fields())
    )


def parse_card_identity(
    spark: SparkSession, tables_dir: str, *, site: Site = SITE
) -> DataFrame:
    """Parse each card's listing URL, title, property type and location."""
    return _read_cards(spark, tables_dir).selectExpr(
        "card_id", *alias_expressions(records.identity_fields(site))
    )


def parse_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse each card's nightly price in dollars."""
    return _read_offers(spark, tables_dir).selectExpr(
        "card_id", "price", "price IS NULL AS parse_error"
    )


def parse_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse each card's average rating and review count."""
    return _read_offers(spark, tables_dir).select("card_id", "avg_rating", "n_reviews")


def parse_room_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokenize each card's room text into units and quantities, retaining unrecognized tokens."""
    return records.explode_room_tokens(_read_cards(spark, tables_dir), ["card_id"])


def parse_room_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse room counts using the datasets' conventions: guests equal beds, one bed is null, and a half bath is 0."""
    cards_df = records.with_room_tokens(
        Tables(spark, tables_dir).read_spread("card_texts")
    )
    return cards_df.selectExpr(
        "card_id",
        *alias_expressions(records.room_fields()),
        "size(room_tokens) = 0 AS parse_error",
    )


def parse_room_info_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse corrected room counts, handling actual guest counts, singular units, and private and half baths."""
    cards_df = Tables(spark, tables_dir).read_spread("card_texts")
    tokens_df = cards_df.selectExpr(
        "card_id", f"{rooms.room_tokens(split_line_items('room_text'))} AS tokens"
    )
    return tokens_df.selectExpr(
        "card_id", *alias_expressions(rooms.parse_rooms_lenient("tokens"))
    )


def room_info_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count partially parsed or unparseable room text by reason and token."""
    return audits.count_room_anomalies(_read_cards(spark, tables_dir))


def validate_cards(
    spark: SparkSession,
    tables_dir: str,
    data_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Validate cards, quarantine the invalid ones, and return each validation error with its raw text.

    Writes the ``checked_cards`` table in a single pass, partitioned by ``status``. With ``strict``, the first invalid
    card fails the job and nothing is published.
    """
    tables = Tables(spark, tables_dir)
    error_expr = "raise_error(concat('Unreadable card ', card_id, ': ', array_join(reasons, ', ')))"
    status_expr = f"IF(size(reasons) = 0, 'sound', {error_expr if strict else repr('quarantined')}) AS status"
    table = DataFolder(spark, data_dir).table("checked_cards")
    cards_df = records.with_validation_errors(
        tables.read_spread("card_texts"), tables.vocabulary()
    )
    table.publish(cards_df.selectExpr("*", status_expr), partition_by=["status"])
    return records.explode_validation_errors(
        table.read().filter("status = 'quarantined'"), ["card_id"]
    )
