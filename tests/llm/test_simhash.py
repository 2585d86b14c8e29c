import random

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from lodgebook.llm import queries, simhash
from tests.llm.corpus import (
    to_multiset,
    label_components,
    make_df,
    min_component_ids,
    make_document,
)


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def reference_components(fingerprints: list[int], distance: int) -> list[int]:
    values = np.array(fingerprints, np.uint64)
    return label_components(
        len(values),
        zip(*np.nonzero(np.bitwise_count(values[:, None] ^ values) <= distance)),
    )


def flip_random_bits(rng: random.Random, value: int, n_bits: int) -> int:
    return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))


def test_simhash_classes_match_brute_force(spark, corpus):
    rows, folder = corpus
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    expected = zip(
        ids,
        (f"{value:016x}" for value in fingerprints),
        min_component_ids(ids, reference_components(fingerprints, 4)),
    )
    assert to_multiset(queries.simhash_classes(spark, folder).collect()) == to_multiset(
        expected
    )


@pytest.mark.parametrize("distance, tile_size", [(4, 32), (3, 512), (1, 512)])
def test_clusters_match_brute_force_with_skewed_anchors(
    spark, settings, distance, tile_size
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 999})
    rng, values = random.Random(distance), set()
    for i in range(700):
        values |= {
            (value := rng.getrandbits(64)),
            flip_random_bits(rng, value, distance + i % 2),
        }
    for _ in range(150):
        # Create skew: these fingerprints share their lower 32 bits, so they map to the same anchors.
        values |= {
            (value := rng.getrandbits(32) << 32 | 12345),
            flip_random_bits(rng, value, distance),
        }
    values = sorted(values)
    signed = np.array(values, np.uint64).view(np.int64).tolist()

    fingerprints_df = spark.createDataFrame(
        [(value,) for value in [*signed, *signed[:9], None]], "fingerprint bigint"
    )
    labels = dict(
        simhash.cluster_fingerprints(fingerprints_df, distance, tile_size).collect()
    )
    actual = min_component_ids(values, [labels.get(value, value) for value in signed])
    assert actual == min_component_ids(values, reference_components(values, distance))


@given(st.text("aBé\xa0\x1c  \n\x0b", max_size=40), st.integers(0, 12))
def test_fingerprint_is_independent_of_block_size(text, block_size):
    assert simhash.compute_fingerprint(
        text.encode(), block_size=block_size
    ) % 2**64 == reference_fingerprint(text)


def test_primary_anchor_offsets_cover_each_syndrome_exactly_once():
    primary_syndromes = [
        syndrome
        for half, syndrome, _, is_probe in simhash.generate_anchor_offsets(4)
        if half == 0 and not is_probe
    ]
    assert sorted(primary_syndromes) == list(range(32))


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    long_text = make_document(1, n_lines=200)
    expected_rows = [
        (3, long_text.upper()),
        (5, make_document(2)),
        (6, ""),
        (None, make_document(3)),
        (5, make_document(4)),
    ]
    duplicate_rows = [
        (9, long_text + " Appended."),
        (None, long_text),
        (5, make_document(2)),
        (7, None),
        (None, make_document(3)),
    ]
    deduplicated_df = simhash.drop_near_duplicates(
        make_df(spark, duplicate_rows + expected_rows)
    )
    assert deduplicated_df.columns == make_df(spark, expected_rows).columns
    assert to_multiset(deduplicated_df.collect()) == to_multiset(
        make_df(spark, expected_rows).collect()
    )
