"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into its lowest-ranked neighbor under a new pseudo-random ordering, leaving at most
three quarters of the nodes on average. The iteration count is therefore logarithmic in the graph's size, regardless
of its diameter. Each task also merges the components within its own partition, which eliminates most of those
iterations. Edges can be partitioned arbitrarily, so high-degree nodes do not cause skew.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lodgebook.sources.scratch import stage

EDGES_PER_CHUNK = 1_000_000


def find_component_roots(
    left: np.ndarray, right: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Return the lowest node id in each node's connected component. Nodes are numbered from 0."""
    root = np.arange(n_nodes)
    while left.size:
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        unmerged = root[left] != root[right]
        left = root[left[unmerged]]
        right = root[right[unmerged]]
    return root


def _build_star_edges(edges: pa.Table) -> pa.RecordBatch:
    """Map each node in a chunk of edges to the lowest-ranked node of its component within that chunk."""
    endpoints = (
        pa.chunked_array(edges["src"].chunks + edges["dst"].chunks)
        .combine_chunks()
        .dictionary_encode()
    )
    codes = endpoints.indices.to_numpy()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[codes] = np.concatenate(
        [edges["src_rank"].to_numpy(), edges["dst_rank"].to_numpy()]
    )
    rank_order = np.argsort(ranks)
    left, right = np.argsort(rank_order)[codes].reshape(2, -1)
    nodes = endpoints.dictionary.take(rank_order)
    return pa.record_batch(
        [nodes, nodes.take(find_component_roots(left, right, len(nodes)))],
        names=["node", "root"],
    )


def _contract_edges(edges: DataFrame, seed: int, chunk_size: int) -> DataFrame:
    """Return one row per node and chunk containing it, with its local ``root`` and lowest-ranked root as ``label``."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, n_edges = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, chunk_size):
                chunk.append(batch.slice(start, chunk_size))
                n_edges += chunk[-1].num_rows
                if n_edges >= chunk_size:
                    yield _build_star_edges(pa.Table.from_batches(chunk))
                    chunk, n_edges = [], 0
        if chunk:
            yield _build_star_edges(pa.Table.from_batches(chunk))

    node_type = edges.schema["src"].dataType.simpleString()
    ranked = edges.selectExpr(
        "src",
        "dst",
        f"xxhash64({seed}, src) AS src_rank",
        f"xxhash64({seed}, dst) AS dst_rank",
    )
    window_spec = f"OVER (PARTITION BY node ORDER BY xxhash64({seed}, root), root)"
    return ranked.mapInArrow(
        contract_partition, f"node {node_type}, root {node_type}"
    ).selectExpr(
        "*",
        f"first(root) {window_spec} AS label",
        f"row_number() {window_spec} = 1 AS is_first",
    )


def connected_components(
    edges: DataFrame, chunk_size: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return one row per ``node`` in the (``src``, ``dst``) edges, with its component's representative as ``label``.

    Each task holds about ``chunk_size`` edges in memory at a time.
    """
    labels_by_iteration: list[DataFrame] = []
    for seed in itertools.count():
        star_edges = stage(_contract_edges(edges, seed, chunk_size))
        labels = star_edges.filter("is_first").select("node", "label")
        labels_by_iteration.append(labels)
        if star_edges.filter("root != label").isEmpty():
            break
        edges = (
            star_edges.selectExpr("root", "label AS node_label")
            .join(labels.toDF("root", "root_label"), "root")
            .filter("node_label != root_label")
            .selectExpr(
                "least(node_label, root_label) AS src",
                "greatest(node_label, root_label) AS dst",
            )
            .distinct()
        )

    # Propagate labels in reverse so the small, later iterations are joined first and the largest only once.
    labels = labels_by_iteration.pop()
    for prev_labels in reversed(labels_by_iteration):
        labels = prev_labels.join(
            labels.toDF("label", "later"), "label", "left"
        ).selectExpr("node", "coalesce(later, label) AS label")
    return labels
