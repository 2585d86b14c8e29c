"""Provenance, capture ordering and deduplication of stored records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lodgebook.functions.facilities import pack_nullable_flags, unpack_nullable_flags
from lodgebook.functions.text import quoted
from lodgebook.operators.grouping import (
    aggregate,
    alias_expressions,
    with_global_row_number,
)
from lodgebook.schemas import SOURCE_KEY_TYPES, PROVENANCE_TYPES
from lodgebook.sources.datasets import join_on_source_key

# Capture order is determined by ds, with these columns as tiebreakers.
SOURCE_ORDER = ("origin", "file_name", "source_id", "card_pos")


def get_record_columns(records: DataFrame) -> list[str]:
    """Return the quoted names of the place and record columns, excluding provenance columns."""
    return [quoted(name) for name in records.columns if name not in PROVENANCE_TYPES]


def to_history(records: DataFrame) -> DataFrame:
    """Convert stored records to the history schema without sorting or copying. Records with a null URL are dropped.

    The analyses use ``row_id`` only as a tiebreaker, so a struct of the source key is sufficient.
    """
    row_id = f"struct({', '.join(SOURCE_ORDER)}) AS row_id"
    return records.filter("url IS NOT NULL").selectExpr(
        row_id, *get_record_columns(records)
    )


def to_numbered_history(records: DataFrame) -> DataFrame:
    """Convert records with a URL to a ``listing_history`` table, numbered in capture order, keeping the source key."""
    rows = records.filter("url IS NOT NULL").selectExpr(
        *get_record_columns(records), *SOURCE_KEY_TYPES
    )
    return with_global_row_number(rows, ["ds", *SOURCE_ORDER], "row_id").selectExpr(
        "row_id", "* EXCEPT (row_id)"
    )


def with_row_ids(records: DataFrame, history: DataFrame) -> DataFrame:
    """Look up each record's ``row_id`` in the history by source key; it is null for unmatched records."""
    return join_on_source_key(
        records.drop("row_id"), history.select(*SOURCE_KEY_TYPES, "row_id"), "left"
    )


def deduplicate_records(
    records: DataFrame, order_by: Sequence[str] = SOURCE_ORDER
) -> DataFrame:
    """Deduplicate records that differ only in provenance, keeping the first by ``order_by``.

    ``n_copies`` holds the size of each group. Existing counts are summed, so the operation is idempotent.
    """
    provenance_sql = ", ".join(name for name in PROVENANCE_TYPES if name != "n_copies")
    flag_cols = [name for name, dtype in records.dtypes if dtype == "boolean"]
    non_flag_cols = [name for name in records.columns if name not in flag_cols]
    packed = records.selectExpr(
        *map(quoted, non_flag_cols), *alias_expressions(pack_nullable_flags(flag_cols))
    )
    content_cols = get_record_columns(packed.drop("place_alias"))
    # The hash avoids comparing whole records in the ``min_by`` sort. The place is the leading key, as in a write.
    deduplicated = aggregate(
        packed,
        ["place_alias", f"xxhash64({', '.join(content_cols)})", *content_cols],
        origin=f"min_by(struct({provenance_sql}), struct({', '.join(order_by)}))",
        n_copies="sum(coalesce(n_copies, 1))",
    )
    unpacked_flags = {
        quoted(name): f"{flag} AS {quoted(name)}"
        for name, flag in unpack_nullable_flags(flag_cols).items()
    }
    return deduplicated.selectExpr(
        "origin.*",
        "n_copies",
        *(unpacked_flags.get(name, name) for name in get_record_columns(records)),
    )
