"""Generalized suffix array, longest common prefix (LCP) array and repeat detection over multiple sequences.

Sequences are concatenated. The input has one row per symbol, with the columns ``at`` (its position, contiguous from
0), ``symbol`` (a non-null scalar or struct of scalars), and ``begin`` and ``end`` (the half-open range of its
sequence). Suffixes do not cross sequence boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lodgebook.llm.frames import with_group_rank
from lodgebook.operators.grouping import aggregate
from lodgebook.sources.scratch import stage, stage_result

_CURRENT_RANK_SQL = "element_at(ranks, -1)"
_ENTRY_COLUMNS = ["rank", "head", "at", "lcp", "length", "source"]


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _refine_ranks(suffixes: DataFrame, rank_sql: str, sort_key_sql: str) -> DataFrame:
    """Break ties in ``rank_sql`` using ``sort_key_sql`` and append the new rank to ``ranks``.

    Each group of tied suffixes is spread across tasks by position, so arbitrarily skewed groups are supported.
    """
    refined = with_group_rank(
        suffixes, "shift", group=rank_sql, key=sort_key_sql, spread="at"
    )
    return refined.selectExpr(
        "at", "begin", "end", f"array_append(ranks, {rank_sql} + shift) AS ranks"
    )


def _double_prefixes(symbols: DataFrame) -> DataFrame:
    """Run prefix doubling. Each round shuffles twice: to pair ranks within each sequence, then to sort the pairs."""
    max_length = symbols.selectExpr("coalesce(max(end - begin), 0)").first()[0]
    unsorted = symbols.selectExpr(
        "at", "begin", "end", "symbol", "CAST(array() AS array<bigint>) AS ranks"
    )
    active = _refine_ranks(unsorted, "0L", "symbol")
    finished = []
    prefix_length = 1
    while prefix_length < max_length:
        finished.append(active.filter(f"end - begin < {prefix_length}"))
        next_rank_sql = f"lead({_CURRENT_RANK_SQL}, {prefix_length}, -1) OVER (PARTITION BY begin ORDER BY at)"
        active = _refine_ranks(
            active.filter(f"end - begin >= {prefix_length}"),
            _CURRENT_RANK_SQL,
            next_rank_sql,
        )
        prefix_length *= 2
    return (
        _union_all([active, *finished])
        .selectExpr("at", "end", f"{_CURRENT_RANK_SQL} AS rank", "ranks")
        .hint("rebalance")
    )


def sort_suffixes(symbols: DataFrame) -> DataFrame:
    """Return ``at``, ``end``, ``rank`` and ``ranks`` for every suffix, using prefix doubling (Manber and Myers, 1993).

    ``rank`` is the number of smaller suffixes, i.e. the index in the suffix array; equal suffixes share a rank.
    ``ranks[k]`` is the rank based on only the first ``2 ** k`` symbols. Refining one group does not affect the ranks of
    others (Larsson and Sadakane, 2007), so a sequence is finished once the sorted prefix length exceeds its length.
    """
    return stage_result(_double_prefixes, symbols)


def _extend_lcp(pairs: DataFrame) -> DataFrame:
    """Extend ``lcp`` by the longest common prefix implied by the matching ranks of suffixes ``one`` and ``other``."""
    equal_levels_sql = (
        "size(filter(zip_with(one.ranks, other.ranks, (x, y) -> x = y), same -> same))"
    )
    increment_sql = (
        "IF(one.rank = other.rank, one.end - one.at, shiftleft(1L, levels) DIV 2)"
    )
    return (
        pairs.selectExpr("*", f"{equal_levels_sql} AS levels")
        .selectExpr("*", f"{increment_sql} AS gain")
        .selectExpr(
            "entry",
            "lcp + gain AS lcp",
            "IF(gain > 1 AND gain < least(one.end - one.at, other.end - other.at), "
            "array(one.at + gain, other.at + gain), NULL) AS unread",
        )
    )


def build_lcp_array(suffixes: DataFrame) -> DataFrame:
    """Compute the ``lcp`` of each distinct suffix with its predecessor in the suffix array.

    Each row also includes the suffix's ``rank``, its first position (``at``) and its first symbol's rank (``head``).
    Each iteration determines one more bit of every unresolved LCP length.
    """
    rank_groups = stage(
        aggregate(
            suffixes,
            ["rank"],
            size="count(*)",
            first="min(struct(at, end, rank, ranks))",
        )
    )
    neighbours = rank_groups.join(
        rank_groups.selectExpr("rank + size AS rank", "first AS other"), "rank", "left"
    )
    pairs = neighbours.selectExpr(
        "struct(rank, first.ranks[0] AS head, first.at AS at) AS entry",
        "0L AS lcp",
        "first AS one",
        "other",
    )
    finished = []
    while True:
        extended = stage(_extend_lcp(pairs))
        finished.append(
            extended.filter("unread IS NULL").selectExpr(
                "entry.*", "coalesce(lcp, 0) AS lcp"
            )
        )
        unresolved = extended.selectExpr("entry", "lcp", "explode(unread) AS at")
        if unresolved.isEmpty():
            return _union_all(finished)
        suffix_sql = "struct(at, end, rank, ranks)"
        pairs = aggregate(
            unresolved.join(suffixes, "at"),
            ["entry", "lcp"],
            one=f"min({suffix_sql})",
            other=f"max({suffix_sql})",
        )


def _find_nearest_earlier(positions: np.ndarray, lcps: np.ndarray) -> np.ndarray:
    """For each entry, find the nearest preceding entry with a smaller position. Return their LCP and that position."""
    stack, matches = [(-1, 0)], []
    for position, lcp in zip(positions.tolist(), lcps.tolist()):
        while stack[-1][0] > position:
            lcp = min(lcp, stack.pop()[1])
        matches.append((lcp if len(stack) > 1 else 0, stack[-1][0]))
        stack.append((position, lcp))
    return np.array(matches).T


def _match_within_block(block: pa.Table) -> pa.Table:
    """Find the longest previous matches within a block of the LCP array and flag unresolved entries as ``open``.

    An entry's longest match is the depth of the innermost LCP interval it shares with an earlier position. An entry is
    open if it has the earliest position in an interval touching a block boundary. Only open entries can have a longer
    match in another block or be needed by one. Their ``lcp`` is recomputed relative to the previous open entry.
    """
    columns = {name: block[name].to_numpy().copy() for name in _ENTRY_COLUMNS}
    positions = columns["at"]
    lcps = columns["lcp"]
    lengths = columns["length"]
    reverse_matches = _find_nearest_earlier(positions[::-1], np.roll(lcps, -1)[::-1])[
        :, ::-1
    ]
    for match_lengths, sources in (
        _find_nearest_earlier(positions, lcps),
        reverse_matches,
    ):
        is_longer = match_lengths > lengths
        lengths[is_longer], columns["source"][is_longer] = (
            match_lengths[is_longer],
            sources[is_longer],
        )

    lcp_with_first = np.minimum.accumulate(np.r_[np.inf, lcps[1:]])
    lcp_with_last = np.minimum.accumulate(np.r_[np.inf, lcps[:0:-1]])[::-1]
    is_open = np.maximum(lcp_with_first, lcp_with_last) > lengths
    lcps[is_open] = np.minimum.reduceat(
        lcps, np.r_[0, np.flatnonzero(is_open)[:-1] + 1]
    )
    return pa.table({**columns, "open": is_open})


def _match_within_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    open_entries: list[pa.Table] = []
    for batch in filter(len, batches):
        tables = [
            *(table.select(_ENTRY_COLUMNS) for table in open_entries),
            pa.table(batch.columns, _ENTRY_COLUMNS),
        ]
        matched = _match_within_block(pa.concat_tables(tables))
        is_open = matched["open"].to_numpy()
        open_entries = [matched.filter(is_open)]
        yield from matched.filter(~is_open).to_batches()
    for table in open_entries:
        yield from table.to_batches()


def find_longest_previous_matches(
    suffixes: DataFrame, lcp_array: DataFrame
) -> DataFrame:
    """For each position ``at``, return the ``length`` and start position (``source``) of its longest earlier match.

    The suffix array is range-partitioned by rank. LCP intervals that span partitions are resolved in a second pass,
    which reads only their earliest entry from each partition.
    """
    entries = lcp_array.selectExpr("*", "0L AS length", "-1L AS source")
    schema = ", ".join(f"{name} bigint" for name in _ENTRY_COLUMNS) + ", open boolean"
    local_matches = stage(
        entries.repartitionByRange("rank")
        .sortWithinPartitions("rank")
        .mapInArrow(_match_within_partition, schema)
    )
    open_groups = local_matches.filter("open").groupBy("head")
    boundary_matches = open_groups.applyInArrow(
        lambda table: _match_within_block(table.sort_by("rank")), schema
    )
    matched = (
        local_matches.filter("NOT open")
        .unionByName(boundary_matches)
        .selectExpr("rank", "at AS first", "length", "source")
    )
    return suffixes.join(matched, "rank").selectExpr(
        "at",
        "end",
        "IF(at = first, length, end - at) AS length",
        "IF(at = first, source, first) AS source",
    )


def maximal_repeats(symbols: DataFrame) -> DataFrame:
    """Return ``at``, ``length`` and ``source`` for each repeat of an earlier span not contained in a longer repeat."""
    previous_length_sql = (
        "lag(length, 1, 0) OVER (PARTITION BY end ORDER BY at) AS previous"
    )
    suffixes = sort_suffixes(symbols)
    matches = find_longest_previous_matches(
        suffixes, build_lcp_array(suffixes)
    ).selectExpr("*", previous_length_sql)
    return matches.filter("length > 0 AND length >= previous").select(
        "at", "length", "source"
    )
