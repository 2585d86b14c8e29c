"""Deduplicate runs of lines using a suffix array over the corpus's line id sequences, keeping the first occurrence.

Lines are split on ``\\n`` and compared by 128-bit hash without normalization. Blank lines neither match nor break a
run. The corpus is ordered by ``doc_id`` (nulls last, ties broken by text hash) and then by line number. Rows with the
same id and text are treated as one document and get the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgebook.llm.frames import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SQL,
    with_document_key,
    with_running_total,
)
from lodgebook.llm.suffix_array import maximal_repeats
from lodgebook.operators.grouping import aggregate, join_groups
from lodgebook.sources.scratch import stage, stage_result

MIN_LINES = 1
MIN_BYTES = 100

_SPLIT_LINES_SQL = r"split({}, '\n')"
_RUN_COLUMNS = [
    "first_line",
    "last_line",
    "n_lines",
    "n_bytes",
    "source_doc_id",
    "source_line",
]


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its index among all lines (``line``) and non-blank lines (``place``)."""
    size_sql = r"IF(content RLIKE r'\S', octet_length(content), 0)"
    line_struct_sql = f"struct(line, {size_sql} AS n_bytes, xxhash64(content) AS high, xxhash64(1, content) AS low)"
    line_hashes_sql = f"filter(transform({_SPLIT_LINES_SQL.format('text')}, (content, line) -> {line_struct_sql}), x -> x.n_bytes > 0)"
    line_hashes_df = docs.selectExpr(
        "bigint(doc_id) AS doc_id", *DOCUMENT_KEY_SQL, f"{line_hashes_sql} AS outline"
    )
    distinct_docs_df = stage(line_hashes_df.dropDuplicates(DOCUMENT_KEY))
    return distinct_docs_df.selectExpr(
        "doc_id", *DOCUMENT_KEY, "posexplode(outline) AS (place, x)"
    ).selectExpr("* EXCEPT (x)", "x.*")


def _build_line_sequences(
    lines_df: DataFrame, min_lines: int, min_bytes: int
) -> DataFrame:
    """Group lines into the input sequences for the suffix array.

    A unique line cannot be part of a repeat, so it ends the current sequence and is dropped. Sequences too short to
    contain a qualifying run are also dropped.
    """
    duplicate_hashes_df = (
        aggregate(lines_df, ["high", "low"], n="count(*)").filter("n > 1").drop("n")
    )
    partition_by = f"PARTITION BY {', '.join(DOCUMENT_KEY)}"
    sequences_df = (
        join_groups(lines_df, duplicate_hashes_df, ["high", "low"])
        .selectExpr(
            "*",
            f"place - row_number() OVER ({partition_by} ORDER BY place) AS stretch",
            f"sum(n_bytes) OVER ({partition_by} ORDER BY place ROWS UNBOUNDED PRECEDING) AS bytes_so_far",
        )
        .selectExpr(
            "*",
            f"place - min(place) OVER ({partition_by}, stretch) AS lines_before",
            f"count(*) OVER ({partition_by}, stretch) AS all_lines",
            f"sum(n_bytes) OVER ({partition_by}, stretch) AS all_bytes",
        )
        .filter(f"all_lines >= {min_lines} OR all_bytes >= {min_bytes}")
    )
    return with_running_total(sequences_df, "at", [*DOCUMENT_KEY, "place"]).selectExpr(
        "*",
        "struct(high, low) AS symbol",
        "at - lines_before AS begin",
        "at - lines_before + all_lines AS end",
    )


def _runs(lines_df: DataFrame, min_lines: int, min_bytes: int) -> DataFrame:
    """Return the maximal repeats that meet either size threshold, with their document keys and line numbers."""
    run_starts_df = lines_df.selectExpr(
        "at",
        "doc_id",
        *DOCUMENT_KEY,
        "line AS first_line",
        "bytes_so_far - n_bytes AS skipped",
    )
    return (
        stage_result(maximal_repeats, lines_df)
        .selectExpr("*", "at + length - 1 AS last")
        .join(
            lines_df.selectExpr("at AS last", "line AS last_line", "bytes_so_far"),
            "last",
        )
        .join(run_starts_df, "at")
        .selectExpr("*", "length AS n_lines", "bytes_so_far - skipped AS n_bytes")
        .filter(f"n_lines >= {min_lines} OR n_bytes >= {min_bytes}")
    )


def find_repeated_runs(
    docs: DataFrame, min_lines: int = MIN_LINES, min_bytes: int = MIN_BYTES
) -> DataFrame:
    """Find maximal runs that duplicate an earlier run and have at least ``min_lines`` lines or ``min_bytes`` bytes.

    Each row has ``doc_id``, the document key, the zero-based ``first_line`` and ``last_line``, and ``n_lines`` and
    ``n_bytes`` excluding blank lines and newlines. ``source_doc_id`` and ``source_line`` point to the start of an
    earlier occurrence, which may be in the same document. Runs may overlap but never contain one another. By default,
    a single line of any length counts as a run, so every duplicate after a line's first occurrence is covered.
    """
    lines_df = _build_line_sequences(_explode_lines(docs), min_lines, min_bytes)
    sources_df = lines_df.selectExpr(
        "at AS source", "doc_id AS source_doc_id", "line AS source_line"
    )
    return (
        _runs(lines_df, min_lines, min_bytes)
        .join(sources_df, "source")
        .select("doc_id", *DOCUMENT_KEY, *_RUN_COLUMNS)
    )


def _group_runs_by_document(
    docs: DataFrame, min_lines: int, min_bytes: int
) -> DataFrame:
    runs_df = _runs(
        _build_line_sequences(_explode_lines(docs), min_lines, min_bytes),
        min_lines,
        min_bytes,
    )
    return aggregate(
        runs_df,
        DOCUMENT_KEY,
        runs="sort_array(collect_list(struct(first_line, last_line)))",
    )


def delete_repeated_runs(
    docs: DataFrame, min_lines: int = MIN_LINES, min_bytes: int = MIN_BYTES
) -> DataFrame:
    """Delete the runs reported by ``find_repeated_runs`` from each row's ``text``, including blank lines within a run.

    The first occurrence of a line is never deleted. Adds or replaces the ``deleted_runs`` column, which lists each
    run's ``first_line`` and ``last_line``; all other columns are preserved. Text with no runs, including null, is left
    unchanged, and text that loses all its lines becomes an empty string. Empty input produces an empty result.
    """
    runs_df = stage_result(_group_runs_by_document, docs, min_lines, min_bytes)
    start = "coalesce(get(runs, i - 1).last_line + 1, 0)"
    stop = "coalesce(get(runs, i).first_line, size(lines))"
    retained_lines_sql = f"transform(sequence(0, size(runs)), i -> slice(lines, {start} + 1, greatest({stop} - {start}, 0)))"
    deduplicated_text = F.expr(
        rf"IF(runs IS NULL, doc.text, array_join(flatten({retained_lines_sql}), '\n'))"
    )
    return (
        with_document_key(docs.drop("deleted_runs"))
        # The runs grow with the corpus, so never broadcast them. A shuffle hash join avoids sorting the texts.
        .join(runs_df.hint("shuffle_hash"), DOCUMENT_KEY, "left")
        .selectExpr(
            "doc",
            "runs",
            f"IF(runs IS NULL, NULL, {_SPLIT_LINES_SQL.format('doc.text')}) AS lines",
        )
        .select("doc", "runs", deduplicated_text.alias("shortened"))
        .select(F.col("doc").withField("text", F.col("shortened")).alias("doc"), "runs")
        .selectExpr("doc.*", "coalesce(runs, array()) AS deleted_runs")
    )
