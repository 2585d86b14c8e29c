"""Tests for grouping and graph operators, checked against brute-force results."""

import random
import statistics
from itertools import combinations

import pytest

from lodgebook.operators import linkage
from lodgebook.operators.components import connected_components
from lodgebook.operators.grouping import (
    aggregate,
    last_by,
    with_global_row_number,
    with_median_markers,
)
from tests.support.compare import values


def test_last_by_sorts_nulls_first_and_preserves_null_values(spark):
    rows = [
        ("a", None, 9, "x"),
        ("a", "1", 1, "y"),
        ("a", "1", 2, None),
        ("b", None, 1, "z"),
        (None, "1", 1, "w"),
    ]
    df = spark.createDataFrame(rows, "key STRING, ds STRING, id INT, value STRING")
    latest_df = last_by(df, ["key"], ["ds", "id"], ["value"], n="count(*)")
    assert values(latest_df, "key", "n", "value") == [
        ("a", 3, None),
        ("b", 1, "z"),
        (None, 1, "w"),
    ]


def test_computes_medians_from_histogram(spark):
    rng = random.Random(1)
    groups = {
        key: rng.choices([None, 1.0, 2.0, 2.5, 9.0], k=rng.randint(1, 9))
        for key in range(200)
    }
    df = spark.createDataFrame(
        [(key, x) for key, xs in groups.items() for x in xs], "key INT, x DOUBLE"
    )
    marked_df = with_median_markers(
        aggregate(df, ["key", "x"], n="count(*)"), ["key"], "x", "n"
    )
    expected = {
        key: statistics.median(filter(None, xs)) if any(xs) else None
        for key, xs in groups.items()
    }
    assert (
        dict(
            values(aggregate(marked_df, ["key"], median="avg(middle)"), "key", "median")
        )
        == expected
    )


def test_rows_are_numbered_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    numbered_df = with_global_row_number(
        spark.range(1000).selectExpr("(id * 37) % 1000 AS x"), ["x"], "position"
    )
    assert numbered_df.rdd.getNumPartitions() > 1
    assert values(numbered_df, "x", "position") == [(x, x + 1) for x in range(1000)]


def brute_force_components(edges):
    component_by_node = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    return {frozenset(nodes) for nodes in component_by_node.values()}


@pytest.mark.parametrize("chunk_size", [1, 50, 100_000])
def test_connected_components_on_chain_star_and_random_graphs(spark, chunk_size):
    rng = random.Random(1)
    edges = [
        *((f"chain {n}", f"chain {n + 1}") for n in range(300)),
        *(("hub", f"spoke {n}") for n in range(200)),
        *((f"{rng.randrange(300)}", f"{rng.randrange(300)}") for _ in range(200)),
        ("", ""),
    ]
    rng.shuffle(edges)
    edges_df = spark.createDataFrame(edges, "src STRING, dst STRING")
    labels = values(connected_components(edges_df, chunk_size), "node", "label")

    actual = {
        label: frozenset(n for n, node_label in labels if node_label == label)
        for label in dict(labels).values()
    }
    assert len(labels) == len(dict(labels))
    assert set(actual.values()) == brute_force_components(edges)
    assert all(label in nodes for label, nodes in actual.items())


def test_place_overlap_with_listings_shared_by_hundreds_of_places(spark):
    places = [f"{number:03d}" for number in range(300)]
    rows = [
        (place, url)
        for place in places
        for url in ("everywhere", "everywhere too", f"only in {place}")
    ]
    overlaps_df = linkage.compute_place_overlaps(
        spark.createDataFrame(rows, "place_alias STRING, url STRING")
    )
    assert values(overlaps_df, "place_a", "place_b", "jaccard") == [
        (*pair, 0.5) for pair in combinations(places, 2)
    ]
