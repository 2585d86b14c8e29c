"""Size-balanced sharding that co-locates linked documents, using balanced label propagation.

Linked nodes are first distributed evenly at random. In each iteration, a node proposes a move to the shard with most
of its neighbours, and as many moves are admitted as shard capacity allows (after Ugander and Backstrom, WSDM 2013).
Isolated nodes do not affect the edge cut, so they are assigned last to balance the shards.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgebook.llm.frames import create_lookup_table, with_running_total
from lodgebook.operators.grouping import aggregate, join_groups
from lodgebook.sources.scratch import stage

RECORD_OVERHEAD = 8
SLOTS_PER_FILE = 100_000
MAX_MOVE_GROUPS = 1 << 18
_GAIN_LEVELS = 8


class MoveGroup(NamedTuple):
    """Proposed moves that are admitted or rejected together. A higher ``grade`` removes more cut edges per byte."""

    shard: int
    target: int
    grade: int
    size: int
    gain: int


def admit_moves(
    move_groups: Sequence[MoveGroup], loads: np.ndarray, capacity: float
) -> tuple[list[MoveGroup], np.ndarray]:
    """Return the admitted move groups and the resulting shard loads. No shard grows beyond ``capacity``.

    All groups are tentatively admitted, so full shards can still exchange nodes. Overloaded shards then reject the
    incoming groups with the lowest gain per byte until no shard exceeds its limit.
    """
    limits = np.maximum(loads, capacity)
    loads = loads.copy()
    incoming = defaultdict(list)
    for group in sorted(
        move_groups, key=lambda group: (group.size / group.gain, group)
    ):
        incoming[group.target].append(group)
        loads[group.shard] -= group.size
        loads[group.target] += group.size
    while (loads > limits).any():
        group = incoming[int(np.argmax(loads - limits))].pop()
        loads[group.shard] += group.size
        loads[group.target] -= group.size
    return [group for admitted in incoming.values() for group in admitted], loads


def _compute_shard_loads(assignments: DataFrame, n_shards: int) -> np.ndarray:
    load_by_shard = dict(aggregate(assignments, ["shard"], load="sum(size)").collect())
    return np.array(
        [load_by_shard.get(shard, 0) for shard in range(n_shards)], np.int64
    )


def _distribute_nodes(
    nodes: DataFrame, total_size: int, loads: np.ndarray
) -> DataFrame:
    """Randomly assign nodes, whose sizes sum to ``total_size``, to even out the least loaded shards (water-filling)."""
    target_load = (
        (np.cumsum(np.sort(loads)) + total_size) / np.arange(1, len(loads) + 1)
    ).min()
    bounds = ", ".join(
        f"{bound!r}D"
        for bound in np.cumsum(np.maximum(target_load - loads, 0)).tolist()
    )
    shard_expr = f"least(size(filter(array({bounds}), brim -> brim <= poured + size / 2)), {len(loads) - 1})"
    with_offsets = with_running_total(
        nodes.select("node", "size"),
        "poured",
        ["xxhash64(node)", "node"],
        weight="size",
    )
    return with_offsets.selectExpr("node", "size", f"{shard_expr} AS shard")


def _propose_moves(
    assignments: DataFrame, edges: DataFrame, full_shards: set[int], seed: int
) -> DataFrame:
    """Propose moves for nodes with more neighbours in a ``target`` shard than in their own, skipping full targets."""
    neighbour_counts = aggregate(
        edges.join(
            assignments.selectExpr("node AS neighbour", "shard AS target"), "neighbour"
        ),
        ["node", "target"],
        pull="count(*)",
    )
    is_eligible = (
        f"target NOT IN ({', '.join(['shard', *map(str, sorted(full_shards))])})"
    )
    candidates = aggregate(
        neighbour_counts.join(assignments, "node"),
        ["node", "size", "shard"],
        degree="sum(pull)",
        at_home="sum(IF(target = shard, pull, 0))",
        best=f"max(struct(pull, xxhash64({seed}, target) AS draw, target)) FILTER (WHERE {is_eligible})",
    )
    return candidates.filter("best.pull > at_home").selectExpr(
        "node",
        "size",
        "shard",
        "best.target AS target",
        "best.pull - at_home AS gain",
        f"struct((best.pull - at_home) / degree AS share, xxhash64({seed}, node) AS draw, node) AS urge",
    )


def _drop_conflicting_moves(proposals: DataFrame, edges: DataFrame) -> DataFrame:
    """Drop a move if a higher-priority neighbour would leave its target shard or enter its source shard.

    This ensures that every remaining move reduces the edge cut.
    """
    neighbour_moves = proposals.selectExpr(
        "node AS neighbour", "struct(shard, target, urge) AS other"
    )
    conflicts = (
        proposals.join(edges, "node")
        .join(neighbour_moves, "neighbour")
        .filter("other.urge > urge AND (other.shard = target OR other.target = shard)")
    )
    return proposals.join(conflicts.select("node").distinct(), "node", "left_anti")


def _propagate_labels(
    assignments: DataFrame, edges: DataFrame, n_shards: int, capacity: float
) -> tuple[DataFrame, np.ndarray]:
    """Move nodes until no proposals remain or two consecutive iterations admit none.

    Every move reduces the edge cut, which guarantees termination. Only move group totals are collected to the driver,
    at most ``MAX_MOVE_GROUPS`` rows.

    If there are too many shards to group moves by (source, target) pair, the groups omit the source shard. A shard then
    accepts only what fits at the start of the iteration, ignoring capacity freed by outgoing moves.
    """
    by_pair = _GAIN_LEVELS * n_shards**2 <= MAX_MOVE_GROUPS
    n_splits = min(
        32, MAX_MOVE_GROUPS // (_GAIN_LEVELS * n_shards * (n_shards if by_pair else 1))
    )
    source_expr = "shard" if by_pair else f"{n_shards} AS shard"
    gain_level_expr = f"least(greatest(floor(log(8, gain / greatest(size, 1))), {1 - _GAIN_LEVELS}), 0)"
    loads = _compute_shard_loads(assignments, n_shards)
    full_shards = set()
    last_move_iteration = -1
    for iteration in count():
        if iteration - last_move_iteration > 2:
            break
        proposals = stage(_propose_moves(assignments, edges, full_shards, iteration))
        if proposals.isEmpty():
            if not full_shards:
                break
            # Moves to the temporarily excluded shards may still be possible.
            full_shards = set()
            continue
        grade_expr = f"{gain_level_expr} * {n_splits} + pmod(xxhash64({iteration}, node), {n_splits}) AS grade"
        candidates = stage(
            _drop_conflicting_moves(proposals, edges).selectExpr(
                "node", source_expr, "target", grade_expr, "size", "gain"
            )
        )
        totals = aggregate(
            candidates, MoveGroup._fields[:3], size="sum(size)", gain="sum(gain)"
        )
        move_groups = [MoveGroup(*row) for row in totals.collect()]
        admitted, expected_loads = admit_moves(
            move_groups, np.append(loads, 0), capacity
        )
        admitted_keys = create_lookup_table(
            assignments.sparkSession,
            [group[:3] for group in admitted],
            MoveGroup._fields[:3],
        )
        moves = candidates.join(
            admitted_keys, admitted_keys.columns, "left_semi"
        ).select("node", "target")
        with_targets = assignments.join(moves, "node", "left")
        assignments = stage(
            with_targets.selectExpr("node", "size", "coalesce(target, shard) AS shard")
        )
        loads = (
            expected_loads[:-1]
            if by_pair
            else _compute_shard_loads(assignments, n_shards)
        )

        # Exclude shards that rejected nodes as targets for one iteration, so those nodes' neighbours can move out instead.
        full_shards = {group.target for group in set(move_groups).difference(admitted)}
        if len(full_shards) > n_shards // 2:
            full_shards = set()
        if admitted:
            last_move_iteration = iteration
    return assignments, loads


def partition_graph(
    nodes: DataFrame, links: DataFrame, n_shards: int, slack: float = 0.01
) -> DataFrame:
    """Assign a ``shard`` to each unique ``node``, balancing by ``size`` and cutting few ``links`` (``src``, ``dst``).

    No shard exceeds the mean load by more than the fraction ``slack`` or the largest node's size, whichever is greater.
    Links are undirected; self-loops, duplicates and links to null or unknown nodes are ignored.
    """
    if not 1 <= n_shards <= MAX_MOVE_GROUPS // _GAIN_LEVELS:
        raise ValueError(
            f"Between 1 and {MAX_MOVE_GROUPS // _GAIN_LEVELS} shards are possible"
        )
    symmetric_edges_expr = "inline(array(struct(src AS node, dst AS neighbour), struct(dst AS node, src AS neighbour)))"
    edges = stage(
        links.filter("src != dst").selectExpr(symmetric_edges_expr).distinct()
    )
    endpoints = edges.selectExpr("node", "true AS linked").distinct()
    nodes = stage(
        nodes.select("node", "size")
        .join(endpoints, "node", "left")
        .fillna({"linked": False})
    )

    # Assign large nodes before small ones, so the remaining imbalance is at most the size of a small node.
    mean_size = nodes.selectExpr("coalesce(avg(size), 0)").first()[0]
    predicates = [
        "linked",
        f"NOT linked AND size > {mean_size}",
        f"NOT linked AND size <= {mean_size}",
    ]
    linked_nodes, large_nodes, small_nodes = (
        nodes.filter(predicate) for predicate in predicates
    )
    total_sizes = nodes.selectExpr(
        *(
            f"coalesce(sum(size) FILTER (WHERE {predicate}), 0)"
            for predicate in predicates
        )
    ).first()

    initial_assignments = stage(
        _distribute_nodes(linked_nodes, total_sizes[0], np.zeros(n_shards))
    )
    linked_assignments, loads = _propagate_labels(
        initial_assignments, edges, n_shards, (1 + slack) * sum(total_sizes) / n_shards
    )
    large_assignments = _distribute_nodes(large_nodes, total_sizes[1], loads)
    small_assignments = _distribute_nodes(
        small_nodes,
        total_sizes[2],
        loads + _compute_shard_loads(large_assignments, n_shards),
    )
    return linked_assignments.unionByName(large_assignments).unionByName(
        small_assignments
    )


def _build_duplicate_edges(nodes: DataFrame, n_shards: int) -> DataFrame:
    """Link each node to the first with the same text. Groups too large for one shard are split into shard-sized parts."""
    mean_load = nodes.selectExpr("coalesce(sum(size), 1)").first()[0] / n_shards
    groups = aggregate(
        nodes, ["digest"], n="count(*)", n_parts=f"ceil(sum(size) / {mean_load!r}D)"
    ).filter("n > 1")
    part_expr = "pmod(xxhash64(node), n_parts) AS part"
    duplicates = stage(
        join_groups(nodes, groups, ["digest"]).selectExpr(
            "node AS src", "digest", part_expr
        )
    )
    first_nodes = aggregate(duplicates, ["digest", "part"], dst="min(src)")
    return join_groups(duplicates, first_nodes, ["digest", "part"]).select("src", "dst")


def shard_documents(
    docs: DataFrame,
    n_shards: int,
    links: DataFrame | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``shard``, ``slot`` and a ``doc`` struct of the ``carry`` SQL expressions.

    Size is the text's UTF-8 byte length plus ``RECORD_OVERHEAD``, and shards are approximately equal in size. The slot
    is a row's zero-based index in its shard. Rows with the same text are linked, treating null as empty, so duplicates
    are co-located in one shard, or in several if necessary. ``links`` can add ``src`` and ``dst`` id pairs, where a
    duplicated id refers to its first row. Duplicate rows and rows with null ids each get their own slot. Ties are broken
    by hash, so the result does not depend on input partitioning. Empty input returns an empty result.
    """
    with_metadata = docs.selectExpr(
        "doc_id",
        f"bigint(coalesce(octet_length(text), 0)) + {RECORD_OVERHEAD} AS size",
        "unhex(md5(coalesce(text, ''))) AS digest",
        f"struct({', '.join(carry) or 'doc_id'}) AS doc",
        "monotonically_increasing_id() AS serial",
    )
    staged = stage(with_metadata)
    nodes = with_running_total(
        staged.drop("doc"), "node", ["doc_id", "digest", "serial"]
    )
    edges = _build_duplicate_edges(nodes, n_shards)
    if links is not None:
        first_nodes = aggregate(nodes, ["doc_id"], node="min(node)")
        extra_links = join_groups(
            links.select("src", "dst"), first_nodes.toDF("src", "src_node"), ["src"]
        )
        edges = edges.union(
            join_groups(
                extra_links, first_nodes.toDF("dst", "dst_node"), ["dst"]
            ).select("src_node", "dst_node")
        )

    assignments = partition_graph(nodes, edges, n_shards).select("node", "shard")
    slots = with_running_total(assignments, "slot", ["node"], group="shard").join(
        nodes.select("node", "serial"), "node"
    )
    # The ``carry`` columns may contain full texts. This is their only shuffle, and a shuffle hash join avoids sorting them.
    return staged.join(slots.hint("shuffle_hash"), "serial").select(
        "doc_id", "size", "shard", "slot", "doc"
    )


def write_shards(
    docs: DataFrame,
    folder: str,
    n_shards: int,
    links: DataFrame | None = None,
    slots_per_file: int = SLOTS_PER_FILE,
) -> None:
    """Shard rows with ``shard_documents`` and write them to a new folder as Parquet, partitioned by ``shard``.

    All columns are preserved, except that existing ``shard`` and ``slot`` columns are replaced. Each shard is distributed
    across tasks in ranges of ``slots_per_file`` slots, and each file is sorted by slot. Empty input produces a folder
    with no shard partitions.
    """
    sharded = shard_documents(
        docs.drop("shard", "slot"), n_shards, links, carry=["*"]
    ).select("doc.*", "shard", "slot")
    repartitioned = sharded.repartition(
        "shard", F.expr(f"slot DIV {slots_per_file}")
    ).sortWithinPartitions("shard", "slot")
    repartitioned.write.option("maxRecordsPerFile", slots_per_file).parquet(
        folder, partitionBy="shard"
    )
