"""Inspect snapshots and compare each with the previous day's snapshot of the same search.

All pairs of days are compared in a single shuffle, using a window partitioned by search and row number (or listing)
and ordered by day. Each window partition has one row per day, so even a very large snapshot is spread across all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from lodgebook.functions import names
from lodgebook.functions.text import first_part
from lodgebook.operators.grouping import (
    aggregate,
    top_n_per_group,
    join_groups,
    last_by,
)
from lodgebook.operators.snapshots import ROW_KEY
from lodgebook.schemas import LETTER_COLUMNS

SNAPSHOT_KEY = ["search_alias", "scrape_day"]
_IN_BOTH_DAYS_SQL = "new IS NOT NULL AND old IS NOT NULL"


def sample_rows(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Sample ``n`` rows per file. Rows are ordered by a hash of the seed and row key, so retries are deterministic."""
    return top_n_per_group(
        df,
        ["file_name"],
        f"xxhash64({int(seed)}L, file_name, row_no), row_no",
        n,
        "draw",
    ).drop("draw")


def select_head_and_tail(df: DataFrame, n: int) -> DataFrame:
    """Return the first and last ``n`` rows of each file, flagged with ``in_head`` and ``in_tail``."""
    value_columns = [name for name in df.columns if name not in ROW_KEY]
    # Use two top-n windows instead of one, because only a simple limit is pushed down before the shuffle.
    head = top_n_per_group(df, ["file_name"], "row_no", n, "from_start")
    tail = top_n_per_group(df, ["file_name"], "row_no DESC", n, "from_end")
    return aggregate(
        head.unionByName(tail, allowMissingColumns=True),
        [*ROW_KEY, *value_columns],
        in_head="count(from_start) > 0",
        in_tail="count(from_end) > 0",
    ).selectExpr(*ROW_KEY, "in_head", "in_tail", *value_columns)


def _with_snapshot_key(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        f"{names.parse_snapshot_alias('file_name')} AS search_alias",
        f"{names.parse_snapshot_date('file_name')} AS scrape_day",
    )


def _filter_dated_snapshots(df: DataFrame) -> DataFrame:
    return _with_snapshot_key(df).filter("scrape_day IS NOT NULL").drop("file_name")


def _align_with_previous_day(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return one row per snapshot and ``keys``, with non-key columns in structs ``new`` and ``old`` (previous day).

    Either struct may be null, as in a full outer join: keys missing on the next day also get a row for that day.
    """
    value_struct = f"struct({', '.join(name for name in df.columns if name not in (*SNAPSHOT_KEY, *keys))})"
    window_spec = (
        f"OVER (PARTITION BY {', '.join(['search_alias', *keys])} ORDER BY scrape_day)"
    )
    return (
        df.selectExpr(*SNAPSHOT_KEY, *keys, f"{value_struct} AS own")
        .selectExpr(
            "*",
            f"IF(lag(scrape_day) {window_spec} = scrape_day - 1, lag(own) {window_spec}, NULL) AS previous",
            f"lead(scrape_day) {window_spec} <=> scrape_day + 1 AS goes_on",
        )
        .selectExpr("*", "explode_outer(IF(goes_on, array(0), array(0, 1))) AS shift")
        .selectExpr(
            "search_alias",
            "scrape_day + shift AS scrape_day",
            *keys,
            "IF(shift = 0, own, NULL) AS new",
            "IF(shift = 0, previous, own) AS old",
        )
    )


def _filter_paired_snapshots(
    comparison: DataFrame, snapshot_rows: DataFrame
) -> DataFrame:
    """Keep only comparisons where a snapshot exists on both days."""
    paired_keys = (
        compare_row_counts(snapshot_rows)
        .filter("prev_rows IS NOT NULL")
        .select(*SNAPSHOT_KEY)
    )
    return join_groups(comparison, paired_keys, SNAPSHOT_KEY, "left_semi")


def compare_row_counts(df: DataFrame) -> DataFrame:
    """Compare each file's row count with the previous day's."""
    row_counts = _with_snapshot_key(aggregate(df, ["file_name"], n_rows="count(*)"))
    # Undated files have a null alias, so fall back to the file name to avoid one skewed window partition.
    window_spec = (
        "OVER (PARTITION BY coalesce(search_alias, file_name) ORDER BY scrape_day)"
    )
    prev_rows = f"IF(lag(scrape_day) {window_spec} = scrape_day - 1, lag(n_rows) {window_spec}, NULL) AS prev_rows"
    comparison = row_counts.selectExpr("file_name", *SNAPSHOT_KEY, "n_rows", prev_rows)
    return comparison.selectExpr("*", "n_rows - prev_rows AS row_change")


def compare_cells(df: DataFrame) -> DataFrame:
    """Flag the cells that match the previous day, for each row number present on either day. Nulls never match."""
    match_exprs = [
        f"coalesce(new.{name} = old.{name}, false) AS {name}_equal"
        for name in LETTER_COLUMNS
    ]
    aligned = _align_with_previous_day(_filter_dated_snapshots(df), ["row_no"])
    return _filter_paired_snapshots(
        aligned.selectExpr(
            *SNAPSHOT_KEY, "row_no", f"{_IN_BOTH_DAYS_SQL} AS in_both", *match_exprs
        ),
        df,
    )


def count_matching_cells(df: DataFrame) -> DataFrame:
    """Count matching cells per column for each pair of consecutive days."""
    return aggregate(
        _align_with_previous_day(_filter_dated_snapshots(df), ["row_no"]),
        SNAPSHOT_KEY,
        n_rows="count(new)",
        prev_rows="count(old)",
        same_shape=f"every({_IN_BOTH_DAYS_SQL})",
        **{
            f"{name}_matches": f"count_if(new.{name} = old.{name})"
            for name in LETTER_COLUMNS
        },
    ).filter("n_rows > 0 AND prev_rows > 0")


def count_matching_cells_by_file(
    files: DataFrame, snapshot_rows: DataFrame
) -> DataFrame:
    """Like ``count_matching_cells``, but return a row for each of ``files``, even if empty or without a previous day."""
    match_aggs = {
        f"{name}_matches": f"count_if(new.{name} = old.{name})"
        for name in LETTER_COLUMNS
    }
    aligned = _align_with_previous_day(
        snapshot_rows.select(*SNAPSHOT_KEY, "row_no", *LETTER_COLUMNS), ["row_no"]
    )
    counts = aggregate(
        aligned, SNAPSHOT_KEY, n_rows="count(new)", prev_rows="count(old)", **match_aggs
    )
    has_prev_day = "lag(scrape_day) OVER (PARTITION BY search_alias ORDER BY scrape_day) = scrape_day - 1 AS follows"
    count_exprs = (
        f"IF(follows, coalesce({name}, 0), NULL) AS {name}"
        for name in ("prev_rows", *match_aggs)
    )
    return (
        files.selectExpr("file_name", *SNAPSHOT_KEY, has_prev_day)
        .join(counts, SNAPSHOT_KEY, "left")
        .selectExpr(
            "file_name", *SNAPSHOT_KEY, "coalesce(n_rows, 0) AS n_rows", *count_exprs
        )
    )


def diff_listings(df: DataFrame) -> DataFrame:
    """Classify each listing as added, removed, stayed or moved since the previous day, with both days' price text."""
    with_urls = df.filter("a IS NOT NULL").selectExpr(
        *ROW_KEY, f"{first_part('a', '?')} AS url", "e AS price_text"
    )
    listings = last_by(
        _filter_dated_snapshots(with_urls),
        [*SNAPSHOT_KEY, "url"],
        ["-BIGINT(row_no)"],
        ["row_no", "price_text"],
    )
    status = """CASE WHEN old IS NULL THEN 'added'
                     WHEN new IS NULL THEN 'removed'
                     WHEN new.row_no = old.row_no THEN 'stayed'
                     ELSE 'moved' END"""
    comparison = _align_with_previous_day(listings, ["url"]).selectExpr(
        *SNAPSHOT_KEY,
        "url",
        f"{status} AS status",
        "new.row_no",
        "old.row_no AS prev_row_no",
        "new.price_text",
        "old.price_text AS prev_price_text",
    )
    return _filter_paired_snapshots(comparison, df)
