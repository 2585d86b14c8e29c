"""Near-duplicate vector detection using a forest of random-projection spill trees.

Each tree node splits its vectors on a random hyperplane, and vectors close to the hyperplane go to both children
(Liu et al., NIPS 2004; Dasgupta and Sinha, COLT 2013). Vectors in the same leaf are compared exactly. The hyperplanes
pass through the origin, so the probability that a split separates two vectors depends only on their cosine similarity.
The number of trees is chosen to reach the target recall.

Pairs are never materialized as rows. Each pair is counted in the first leaf that contains it, and a leaf emits only
each vector's link count and a representative of its local connected component.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lodgebook.llm.batches import iter_batch_slices
from lodgebook.operators.components import connected_components, find_component_roots
from lodgebook.operators.grouping import aggregate, join_groups
from lodgebook.sources.scratch import stage

THRESHOLD = 0.9
RECALL = 0.99
LEAF_SIZE = 512
SPILL = 0.1

_N_DIRECTIONS = 1024
_VALUES_PER_BATCH = 1 << 18


def compute_forest_shape(
    n_vectors: int, threshold: float, recall: float, leaf_size: int, spill: float
) -> tuple[int, int]:
    """Return the depth at which leaves average half full, and the tree count needed for ``recall`` at the threshold."""
    normal = NormalDist()
    depth = max(
        1, math.ceil(math.log(2 * max(n_vectors, 1) / leaf_size, 1 / normal.cdf(spill)))
    )
    # Projections of two unit vectors are standard normal, with correlation equal to their cosine similarity.
    step = 0.005
    residual_std = max(math.sqrt(1 - threshold**2), 1e-9)
    grid = np.arange(spill + step / 2, 6, step)
    separation_prob = (
        2
        * step
        * sum(
            normal.pdf(x) * normal.cdf((-spill - threshold * x) / residual_std)
            for x in grid
        )
    )
    miss_prob = max(1 - (1 - separation_prob) ** depth, 1e-9)
    return depth, max(2, math.ceil(math.log(1 - recall, miss_prob)))


def _normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    values = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    values = np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _hash_child_nodes(nodes: np.ndarray, side: int) -> np.ndarray:
    """Return child node ids. An id hashes the node's path and selects its hyperplane, so trees need not be stored."""
    hashes = (nodes.view(np.uint64) + np.uint64(side)) * np.uint64(0x9E3779B97F4A7C15)
    return (hashes ^ hashes >> np.uint64(29)).view(np.int64)


def _route_vectors(
    batches: Iterator[pa.RecordBatch], levels: int, spill: float, seed: int
) -> Iterator[pa.RecordBatch]:
    """Route each vector down ``levels`` levels from its ``starts`` nodes, yielding one row per leaf reached."""
    for batch in batches:
        dimensions = batch["vector"].value_lengths().to_numpy()
        for dimension in np.unique(dimensions):
            dim_batch = batch.filter(dimensions == dimension)
            directions = np.random.default_rng(seed).standard_normal(
                (_N_DIRECTIONS, dimension)
            )
            for row_slice in iter_batch_slices(
                dimension * dim_batch["starts"].value_lengths().to_numpy(),
                _VALUES_PER_BATCH,
            ):
                rows = dim_batch[row_slice]
                unit_vectors = _normalize_vectors(rows["vector"])
                starts = rows["starts"].flatten()
                row_idx = np.repeat(
                    np.arange(len(rows)), rows["starts"].value_lengths().to_numpy()
                )
                start_idx = np.arange(len(starts))
                nodes = starts.to_numpy()
                for _ in range(levels):
                    projections = np.einsum(
                        "ij,ij->i",
                        unit_vectors[row_idx[start_idx]],
                        directions[nodes % _N_DIRECTIONS],
                    )
                    left_mask = projections <= spill
                    right_mask = projections > -spill
                    start_idx = np.concatenate(
                        [start_idx[left_mask], start_idx[right_mask]]
                    )
                    nodes = np.concatenate(
                        [
                            _hash_child_nodes(nodes[left_mask], 1),
                            _hash_child_nodes(nodes[right_mask], 2),
                        ]
                    )
                yield pa.record_batch(
                    [rows["point"].take(row_idx[start_idx]), nodes],
                    names=["point", "node"],
                )


def _build_forest(
    points: DataFrame,
    threshold: float,
    recall: float,
    leaf_size: int,
    spill: float,
    seed: int,
) -> DataFrame:
    """Return one row per ``point`` and leaf ``node``, with the leaf's ``size``.

    All leaves are at the depth used to choose the number of trees. Oversized leaves are compared in tiles, because
    splitting them further would separate pairs needed to reach the target recall.
    """
    levels, n_trees = compute_forest_shape(
        points.count(), threshold, recall, leaf_size, spill
    )
    roots_expr = f"transform(sequence(1, {n_trees}), tree -> xxhash64({seed}, tree, size(vector))) AS starts"
    route_to_leaves = partial(_route_vectors, levels=levels, spill=spill, seed=seed)
    assignments = stage(
        points.selectExpr("point", "vector", roots_expr).mapInArrow(
            route_to_leaves, "point bigint, node bigint"
        )
    )
    return join_groups(
        assignments, aggregate(assignments, ["node"], size="count(*)"), ["node"]
    )


def _have_common_leaf(earlier_leaves: pa.ListArray) -> np.ndarray:
    """Return a boolean matrix indicating which pairs of rows share a leaf."""
    row_idx = np.repeat(
        np.arange(len(earlier_leaves)), earlier_leaves.value_lengths().to_numpy()
    )
    _, leaf_idx, n_members = np.unique(
        earlier_leaves.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = n_members > 1
    membership = np.zeros((len(earlier_leaves), is_shared.sum()), np.float32)
    membership[
        row_idx[is_shared[leaf_idx]],
        (np.cumsum(is_shared) - 1)[leaf_idx[is_shared[leaf_idx]]],
    ] = 1
    return membership @ membership.T > 0


def _verify_candidate_pairs(
    group: pa.Table, across_tiles: bool, threshold: float
) -> pa.Table:
    """Verify candidate pairs within one leaf tile or across two, and reduce new links to counts and star edges."""
    unit_vectors = _normalize_vectors(group["vector"].combine_chunks())
    adjacency = np.triu(unit_vectors @ unit_vectors.T >= threshold, 1)
    if across_tiles:
        tile = group["tile"].to_numpy()
        adjacency &= tile[:, None] != tile
    linked_idx = np.flatnonzero(adjacency.any(axis=0) | adjacency.any(axis=1))
    group = group.take(linked_idx)
    left, right = np.nonzero(
        adjacency[np.ix_(linked_idx, linked_idx)]
        & ~_have_common_leaf(group["earlier"].combine_chunks())
    )

    points = group["point"].to_numpy()
    copies = group["copies"].to_numpy()
    n_links = np.bincount(left, copies[right], len(points)) + np.bincount(
        right, copies[left], len(points)
    )
    roots = points[find_component_roots(left, right, len(points))]
    return pa.table(
        {"src": points, "dst": roots, "n_links": n_links.astype(np.int64)}
    ).filter(n_links > 0)


def _search_leaves(
    points: DataFrame, leaves: DataFrame, threshold: float, leaf_size: int
) -> DataFrame:
    """Compare the vectors within each leaf. Large leaves are split into tiles, with one group per tile pair."""
    leaves_expr = f"collect_list(struct(node, ceil(size / {leaf_size}) AS n_tiles))"
    tiled_points = (
        points.join(aggregate(leaves, ["point"], leaves=leaves_expr), "point")
        .selectExpr(
            "point", "copies", "vector", "leaves.node AS nodes", "inline(leaves)"
        )
        .selectExpr(
            "*",
            "filter(nodes, other -> other < node) AS earlier",
            "pmod(xxhash64(point), n_tiles) AS tile",
        )
        .selectExpr(
            "* EXCEPT (nodes, n_tiles)", "explode(sequence(0, n_tiles - 1)) AS partner"
        )
        .selectExpr(
            "* EXCEPT (partner)",
            "least(tile, partner) AS low",
            "greatest(tile, partner) AS high",
        )
    )
    return tiled_points.groupBy("node", "low", "high").applyInArrow(
        lambda key, group: _verify_candidate_pairs(
            group.sort_by("point"), key[1] != key[2], threshold
        ),
        "src bigint, dst bigint, n_links bigint",
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    leaf_size: int = LEAF_SIZE,
    spill: float = SPILL,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id``, ``n_links`` and ``component_id`` for each input row of ``vec_id`` and ``embedding``.

    Rows are linked if their double-precision cosine similarity is at least ``threshold``. ``n_links`` counts a row's
    direct links, and ``component_id`` is the minimum id in its connected component. A pair at the threshold is found
    with probability of about ``recall``, and more similar pairs with higher probability. Exact duplicates are always
    found, because they are grouped before the forest is built.

    Vectors that are null, empty, zero or have a null or non-finite element are never linked, nor are vectors of
    different dimensions. Rows with null or duplicate ids are treated as separate vectors. Other columns are ignored,
    and empty input returns an empty result.
    """
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    is_usable = f"coalesce({is_finite} AND exists(embedding, x -> x != 0), false)"
    # Use a 128-bit hash as the join key after comparison, to avoid shuffling the vectors again.
    digest_expr = (
        "struct(xxhash64(embedding) AS high, xxhash64(1, embedding) AS low) AS digest"
    )
    vectors = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id",
        "embedding AS vector",
        digest_expr,
        f"{is_usable} AS usable",
    )
    deduplicated = aggregate(
        vectors.filter("usable"),
        ["digest", "vector"],
        copies="count(*)",
        first_id="min(vec_id)",
    )
    points = stage(
        deduplicated.selectExpr("*", "monotonically_increasing_id() AS point")
    )

    edges = stage(
        _search_leaves(
            points,
            _build_forest(points, threshold, recall, leaf_size, spill, seed),
            threshold,
            leaf_size,
        )
    )
    labels = connected_components(edges.select("src", "dst").distinct()).toDF(
        "point", "label"
    )
    degrees = aggregate(edges, ["src"], n_links="sum(n_links)").toDF("point", "n_links")
    labelled = stage(
        points.join(degrees.join(labels, "point"), "point", "left").selectExpr(
            "digest",
            "first_id",
            "coalesce(n_links, 0) + copies - 1 AS n_links",
            "coalesce(label, point) AS label",
        )
    )
    components = join_groups(
        labelled,
        aggregate(labelled, ["label"], component_id="min(first_id)"),
        ["label"],
    )
    clustered = (
        vectors.filter("usable")
        .join(components, "digest")
        .select("vec_id", "n_links", "component_id")
    )
    return clustered.union(
        vectors.filter("NOT usable").selectExpr("vec_id", "0L", "vec_id")
    )
