import math

import numpy as np
import pytest

from lodgebook.llm import projection_forest, queries
from tests.llm.corpus import to_multiset, label_components, make_df, min_component_ids

SCHEMA = "vec_id bigint, embedding array<double>"


def make_vectors_at_cosine(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    return cosine * unit_vectors + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


def search(spark, vectors: np.ndarray, **options) -> list:
    vectors_df = make_df(spark, list(enumerate(vectors.tolist())), SCHEMA)
    return sorted(
        projection_forest.find_near_duplicate_vectors(vectors_df, **options).collect()
    )


def test_finds_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(0)
    anchors = rng.normal(size=(1500, 64))
    above = make_vectors_at_cosine(rng, anchors[:1000], 0.90001)
    below = make_vectors_at_cosine(rng, anchors[1000:], 0.89999)
    actual = search(spark, np.vstack([anchors, above, below]))
    assert all(
        row[1:] in ((0, row.vec_id), (1, row.vec_id - 1500))
        for row in actual[1500:2500]
    )
    assert sum(row.n_links for row in actual[1500:2500]) >= 975
    assert all(row[1:] == (0, row.vec_id) for row in actual[2500:])


def test_maintains_recall_near_threshold_in_dense_cluster(spark):
    rng = np.random.default_rng(2)
    # Pairwise cosine similarity is about 0.85, so matching pairs only just exceed the threshold.
    cluster = make_vectors_at_cosine(
        rng, np.tile(rng.normal(size=64), (4000, 1)), math.sqrt(0.85)
    )
    true_degrees = (cluster @ cluster.T >= 0.9).sum(axis=1) - 1
    degrees = np.array(
        [
            row.n_links
            for row in search(spark, np.vstack([cluster, rng.normal(size=(8000, 64))]))
        ]
    )
    assert (degrees[:4000] <= true_degrees).all() and not degrees[4000:].any()
    assert degrees.sum() >= 0.99 * true_degrees.sum()


def test_links_are_counted_once_in_tight_clusters_duplicates_and_chains(spark):
    rng = np.random.default_rng(1)
    cluster = rng.normal(size=32) + 0.02 * rng.normal(size=(300, 32))
    chain = [rng.normal(size=(1, 32))]
    for _ in range(30):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.93))
    vectors = rng.permutation(
        np.vstack([cluster, cluster[[0] * 40], *chain, rng.normal(size=(500, 32))])
    )

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    ids = range(len(vectors))
    components = min_component_ids(
        ids, label_components(len(vectors), zip(*np.nonzero(adjacency)))
    )
    assert search(spark, vectors, leaf_size=64, recall=0.9999) == list(
        zip(ids, adjacency.sum(axis=1) - 1, components)
    )


EDGE_CASE_VECTORS = [
    (1, [1.0, 0.0], 6, 1),
    (2, [1e300, 1e299], 6, 1),
    (3, [1e-300, -0.0], 6, 1),
    (4, [1.0, 0.0], 6, 1),
    (4, [1.0, 0.0], 6, 1),
    (5, [1.0, -0.0], 6, 1),
    (None, [2.0, 0.1], 6, 1),
    (6, [1.0, 0.0, 0.0], 0, 6),
    (7, [-1.0, 0.0], 0, 7),
    *(
        (10 + i, vector, 0, 10 + i)
        for i, vector in enumerate([None, [], [0.0, 0.0], [1.0, None]] * 2)
    ),
    *(
        (20 + i, [value, 0.0], 0, 20 + i)
        for i, value in enumerate([math.nan, math.inf, -math.inf] * 2)
    ),
]


@pytest.mark.parametrize("cases", [EDGE_CASE_VECTORS, []], ids=["odd", "empty"])
def test_handles_edge_case_vectors(spark, tmp_path, cases):
    make_df(spark, [case[:2] for case in cases], SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    expected = [
        (vec_id, n_links, component, vec_id == component)
        for vec_id, _, n_links, component in cases
    ]
    assert to_multiset(
        queries.embedding_classes(spark, str(tmp_path)).collect()
    ) == to_multiset(expected)


def test_tree_depth_and_count_grow_with_table_size():
    small, large = (
        projection_forest.compute_forest_shape(n, 0.9, 0.99, 512, 0.1)
        for n in (10**4, 10**9)
    )
    assert small[0] < large[0] and small[1] < large[1] < 40
