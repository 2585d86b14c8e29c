import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lodgebook.llm import queries, sharding
from lodgebook.llm.sharding import MoveGroup
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, make_df


def get_shard_sizes(rows) -> Counter:
    """Assert that each shard's slots are contiguous, and return the size of each shard in bytes."""
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in rows:
        shard_sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return shard_sizes


def test_assigns_every_row_to_a_slot(spark, corpus):
    rows, corpus_dir = corpus
    assignments = queries.balanced_shards(spark, corpus_dir).collect()
    payloads = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [
        (doc_id, len(payload) + 8, zlib.crc32(payload), "bytes")
        for doc_id, payload in payloads
    ]
    assert to_multiset(row[:4] for row in assignments) == to_multiset(expected)
    shard_sizes = get_shard_sizes(assignments)
    assert set(shard_sizes) <= set(range(24))
    assert all(
        size <= shard_sizes.total() / 24 + max(row.size for row in assignments)
        for size in shard_sizes.values()
    )


def test_sample_shards_are_balanced_and_colocate_duplicates(spark, sample_dir):
    assignments = queries.balanced_shards(spark, sample_dir).collect()
    shard_sizes = get_shard_sizes(assignments)
    assert len(shard_sizes) == 24 and max(shard_sizes.values()) < 1.05 * min(
        shard_sizes.values()
    )
    assert len({(row.text_crc32, row.shard) for row in assignments}) == len(
        {row.text_crc32 for row in assignments}
    )


def test_oversized_duplicate_group_fills_two_shards_without_skew(spark):
    rows = [
        (doc_id, "the same" if doc_id % 3 == 0 else f"{doc_id:08}")
        for doc_id in range(3000)
    ]
    assignments = sharding.shard_documents(
        make_df(spark, rows), 6, carry=["text"]
    ).collect()
    shard_sizes = get_shard_sizes(assignments)
    assert (
        len(shard_sizes) == 6
        and max(shard_sizes.values()) <= 1.01 * shard_sizes.total() / 6
    )
    *_, second_largest, largest = sorted(
        Counter(row.shard for row in assignments if row.doc.text == "the same").values()
    )
    assert largest > 480 and largest + second_largest > 950

    rerun_df = sharding.shard_documents(
        make_df(spark, rows[::-1]).repartition(5), 6, carry=["text"]
    )
    assert to_multiset(rerun_df.collect()) == to_multiset(assignments)


def test_label_propagation_continues_through_small_gains_after_large_gain(spark):
    hub = 0
    local_nodes = range(1, 401)
    remote_nodes = range(401, 701)
    chain = range(701, 712)
    edges = [(hub, node) for node in (*local_nodes, *remote_nodes, *chain)]
    # All remote nodes move to the hub's shard at once. Each chain node moves one iteration after its predecessor.
    edges += zip([local_nodes[0], *chain], chain)
    edges_df = spark.createDataFrame(
        [*edges, *(edge[::-1] for edge in edges)], "node long, neighbour long"
    )
    initial_rows = [(node, 1, int(node > local_nodes[-1])) for node in range(712)]
    assignments_df, shard_sizes = sharding._propagate_labels(
        spark.createDataFrame(initial_rows, "node long, size long, shard int"),
        edges_df,
        2,
        712,
    )
    assert Counter(row.shard for row in assignments_df.collect()) == {0: 712}
    assert shard_sizes.tolist() == [712, 0]


def test_colocates_communities_when_all_shards_are_full(spark):
    rng, n = random.Random(0), 1200
    edges = [
        (node, node // 6 * 6 + rng.randrange(6)) for node in range(n) for _ in range(2)
    ]
    invalid_edges = [(None, 1), (5, 10**9)]
    docs_df = make_df(spark, [(doc_id, f"{doc_id:08}") for doc_id in range(n)])
    assignments = sharding.shard_documents(
        docs_df, 4, spark.createDataFrame(edges + invalid_edges, "src long, dst long")
    ).collect()
    shard_sizes = get_shard_sizes(assignments)
    shard_by_doc = {row.doc_id: row.shard for row in assignments}
    assert (
        len(assignments) == n
        and max(shard_sizes.values()) <= 1.01 * shard_sizes.total() / 4
    )
    # Random assignment would cut three quarters of the edges, excluding self-loops.
    assert sum(
        shard_by_doc[src] != shard_by_doc[dst] for src, dst in edges
    ) < 0.15 * len(edges)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_write_shards_preserves_all_rows_in_slot_order(spark, tmp_path, rows):
    docs_df = make_df(spark, rows)
    sharding.write_shards(docs_df, f"{tmp_path}/shards", 3, slots_per_file=4)
    expected_df = docs_df.drop("shard", "slot")
    written_df = spark.read.schema(
        expected_df.selectExpr("*", "0L AS slot", "0 AS shard").schema
    ).parquet(f"{tmp_path}/shards")
    assert to_multiset(written_df.drop("shard", "slot").collect()) == to_multiset(
        expected_df.collect()
    )
    assert set(
        get_shard_sizes(written_df.selectExpr("shard", "slot", "1 AS size").collect())
    ) <= {0, 1, 2}
    for file in tmp_path.glob("shards/shard=*/*.parquet"):
        slots = pq.read_table(file, columns=["slot"])["slot"].to_pylist()
        assert len(slots) <= 4 and slots == sorted(slots)


def test_fills_many_shards_exactly_to_capacity(spark):
    rows = [
        (doc_id, f"{doc_id // 2 if doc_id < 600 else doc_id:08}")
        for doc_id in range(3000)
    ]
    assignments = sharding.shard_documents(
        make_df(spark, rows), 300, carry=["text"]
    ).collect()
    assert get_shard_sizes(assignments) == dict.fromkeys(range(300), 160)
    assert len({(row.doc.text, row.shard) for row in assignments}) == 2700


@given(
    st.lists(
        st.tuples(
            st.integers(0, 3), st.integers(1, 3), st.integers(1, 9), st.integers(1, 9)
        ),
        max_size=20,
    )
)
def test_admitted_moves_never_overfill_a_shard(move_specs):
    moves = [
        MoveGroup(shard, (shard + offset) % 4, priority, *rest)
        for priority, (shard, offset, *rest) in enumerate(move_specs)
    ]
    sizes_before = np.array([200, 195, 190, 205])
    admitted, sizes_after = sharding.admit_moves(moves, sizes_before, capacity=200)
    assert (sizes_after <= np.maximum(sizes_before, 200)).all()
    assert sizes_after[0] == 200 + sum(
        move.size * ((move.target == 0) - (move.shard == 0)) for move in admitted
    )


def test_full_shards_admit_swaps_and_reject_lowest_priority_move():
    swap = [MoveGroup(0, 1, 0, 10, 5), MoveGroup(1, 0, 0, 10, 5)]
    low_priority_move = MoveGroup(0, 1, -1, 10, 1)
    assert (
        sorted(
            sharding.admit_moves(
                [low_priority_move, *swap], np.array([50, 50]), capacity=50
            )[0]
        )
        == swap
    )
