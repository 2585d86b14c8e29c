"""Near-duplicate detection using SimHash (Charikar, 2002) and an anchor-point join (Afrati et al., ICDT 2014).

The anchors are the codewords of a covering code. Each fingerprint is assigned to its nearest anchor (build side) and
replicated to every anchor within the covering radius plus the threshold (probe side). By the triangle inequality, it
probes the assigned anchor of every near duplicate, so comparing each anchor's build and probe rows finds all edges.

A code on all 64 bits would need thousands of probes per fingerprint. However, two similar fingerprints are even closer
in one of their halves, so each half is covered separately by the Hamming code of length 31 (2 ** 26 anchors, radius 1).
For a Hamming distance of 4, the halves use thresholds of 2 and 1, giving about 172 probes per fingerprint.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import combinations, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgebook.llm.batches import (
    BLOCK_SIZE,
    SANITIZED_TEXT_SQL,
    get_segment_positions,
    iter_batch_slices,
    steps,
)
from lodgebook.llm.frames import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SQL,
    with_document_key,
    create_lookup_table,
)
from lodgebook.operators.components import connected_components, find_component_roots
from lodgebook.operators.grouping import aggregate, join_groups
from lodgebook.sources.scratch import stage

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
TILE_SIZE = 512

_CODE_LENGTH = 31
_COVERING_RADIUS = 1
_LARGEST_DISTANCE = 7
_SKEW_SAMPLE = 32
_COMPARISONS_PER_BATCH = 1 << 19
_WHITESPACE_PATTERN = re.compile(rb"\s")


def _iter_shingles(
    text: bytes, shingle_words: int, block_size: int
) -> Iterator[Iterable[Sequence[bytes]]]:
    """Yield a text's shingles block by block, carrying the trailing words of each block into the next."""
    words, start, is_short = [], 0, True
    while start < len(text):
        separator = _WHITESPACE_PATTERN.search(text, start + block_size)
        stop = separator.end() if separator else len(text)
        words = (
            words[max(len(words) - shingle_words + 1, 0) :]
            + text[start:stop].lower().split()
        )
        start = stop
        if len(words) >= shingle_words:
            is_short = False
            yield zip(*(words[offset:] for offset in range(shingle_words)))
    if is_short and words:
        yield [words]


def compute_fingerprint(
    text: bytes, shingle_words: int = SHINGLE_WORDS, block_size: int = BLOCK_SIZE
) -> int:
    """Return the SimHash of a text as a signed integer. A bit is set if over half of the shingle hashes set it."""
    bit_counts, n_hashes = np.zeros(64, np.uint32), 0
    for shingles in _iter_shingles(text, shingle_words, block_size):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)),
            "<u8",
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        n_hashes += len(hashes)
    return int.from_bytes(
        np.packbits(bit_counts > n_hashes // 2).tobytes(), "little", signed=True
    )


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text"):
            fingerprints = [
                compute_fingerprint(text, shingle_words)
                for text in batch["text"].cast(pa.large_binary()).to_pylist()
            ]
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(fingerprints, pa.int64())
            )

    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", *DOCUMENT_KEY_SQL, SANITIZED_TEXT_SQL
    )
    return texts.mapInArrow(
        fingerprint_batches,
        "doc_id bigint, id_order bigint, text_hash bigint, fingerprint bigint",
    )


def generate_anchor_offsets(max_distance: int) -> Iterator[tuple[int, int, int, int]]:
    """Yield ``(half, syndrome, flips, is_visitor)`` rows for the anchor lookup table.

    ``flips`` is the XOR mask that maps a word to an anchor. ``is_visitor`` is 1 for probe rows and 0 for build rows.
    A word's syndrome is the XOR of the 1-based positions of its set bits. Anchors have syndrome 0.
    """
    for half in range(min(2, max_distance + 1)):
        threshold = (max_distance - half) // 2
        for is_probe, radius in enumerate(
            (_COVERING_RADIUS, _COVERING_RADIUS + threshold)
        ):
            for n_flips in range(radius + 1):
                for positions in combinations(range(1, _CODE_LENGTH + 1), n_flips):
                    yield half, reduce(xor, positions, 0), sum(
                        1 << position - 1 for position in positions
                    ), is_probe


def _explode_anchors(fingerprints: DataFrame, offsets: DataFrame) -> DataFrame:
    """Expand each fingerprint to one row per build-side anchor and one per probe-side anchor."""
    parity_masks = [
        sum(1 << bit for bit in range(_CODE_LENGTH) if bit + 1 >> row & 1)
        for row in range(5)
    ]
    syndrome_sql = " + ".join(
        f"shiftleft(bit_count(word & {mask}) & 1, {row})"
        for row, mask in enumerate(parity_masks)
    )
    return (
        fingerprints.selectExpr("fingerprint", "explode(array(0L, 1L)) AS half")
        .selectExpr(
            "*",
            f"shiftright(fingerprint, int(32 * half)) & {2**_CODE_LENGTH - 1} AS word",
        )
        .selectExpr("*", f"bigint({syndrome_sql}) AS syndrome")
        .join(offsets, ["half", "syndrome"])
        .selectExpr("fingerprint", "2 * (word ^ flips) + half AS anchor", "is_visitor")
    )


def _assign_buckets(
    fingerprints: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Assign fingerprints to comparison cells, keyed by ``seat``: twice the cell ID, plus 1 for probe rows.

    Most anchors map to one cell. A skewed anchor is salted into a grid that pairs every build-side tile with every
    probe-side tile. Skew is estimated from a sample, which affects only partitioning, never which pairs are compared.
    """
    columns = ["half", "syndrome", "flips", "is_visitor"]
    offsets = create_lookup_table(
        fingerprints.sparkSession, list(generate_anchor_offsets(max_distance)), columns
    )
    sampled = _explode_anchors(
        fingerprints.filter(f"pmod(hash(fingerprint), {_SKEW_SAMPLE}) = 0"), offsets
    )
    tile_count_sql = f"count_if(is_visitor = {{}}) * {_SKEW_SAMPLE} DIV {tile_size} + 1"
    grids = aggregate(
        sampled,
        ["anchor"],
        n_rows=tile_count_sql.format(0),
        n_columns=tile_count_sql.format(1),
    )
    row_salt = "pmod(xxhash64(fingerprint), n_rows)"
    column_salt = "pmod(xxhash64(fingerprint), n_columns)"
    grid_cell = f"IF(is_visitor = 1, xxhash64(anchor, other, {column_salt}), xxhash64(anchor, {row_salt}, other))"
    return (
        _explode_anchors(fingerprints, offsets)
        .join(stage(grids.filter("n_columns > 1").hint("rebalance")), "anchor", "left")
        .selectExpr(
            "*",
            "explode_outer(sequence(0L, IF(is_visitor = 1, n_rows, n_columns) - 1)) AS other",
        )
        .selectExpr(
            f"shiftleft(IF(other IS NULL, anchor, {grid_cell}), 1) + is_visitor AS seat",
            "fingerprint",
        )
    )


def _build_spanning_forest(
    bucket_keys: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Compare build and probe rows within complete cells and return a spanning forest of the matching pairs."""
    build_rows = np.flatnonzero(bucket_keys & 1 == 0)
    probe_starts = np.searchsorted(bucket_keys, bucket_keys[build_rows] + 1)
    n_probes = (
        np.searchsorted(bucket_keys, bucket_keys[build_rows] + 1, side="right")
        - probe_starts
    )
    nodes, node_ids = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    for batch_slice in iter_batch_slices(n_probes, _COMPARISONS_PER_BATCH):
        left = np.repeat(build_rows[batch_slice], n_probes[batch_slice])
        right = np.repeat(
            probe_starts[batch_slice], n_probes[batch_slice]
        ) + get_segment_positions(n_probes[batch_slice])
        is_match = (
            np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
            <= max_distance
        )
        roots = find_component_roots(
            roots[node_ids[left[is_match]]],
            roots[node_ids[right[is_match]]],
            len(nodes),
        )[roots]
    is_non_root = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"src": nodes[roots[is_non_root]], "dst": nodes[is_non_root]}
    )


def _find_cell_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    buffered_rows = np.empty((2, 0), np.int64)
    for batch in filter(len, batches):
        rows = np.hstack(
            [buffered_rows, [batch["seat"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        complete_cells, buffered_rows = np.hsplit(
            rows, [np.searchsorted(rows[0], rows[0, -1] & ~1)]
        )
        yield _build_spanning_forest(*complete_cells, max_distance)
    yield _build_spanning_forest(*buffered_rows, max_distance)


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return ``fingerprint`` and ``label`` for each distinct fingerprint within ``max_distance`` bits of another.

    The label is a representative fingerprint of the connected component. The search is exact: no match is missed.
    """
    if not 0 <= max_distance <= _LARGEST_DISTANCE:
        raise ValueError(f"The distance must lie between 0 and {_LARGEST_DISTANCE}")
    # The input is small but fans out heavily, so set the partition count explicitly instead of by input size.
    n_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    distinct = (
        fingerprints.select("fingerprint")
        .dropna()
        .distinct()
        .repartition(n_partitions, F.xxhash64("fingerprint"))
    )
    cells = (
        _assign_buckets(distinct, max_distance, tile_size)
        .repartition(F.shiftright("seat", 1))
        .sortWithinPartitions("seat")
    )
    edges = cells.mapInArrow(
        partial(_find_cell_edges, max_distance=max_distance), "src bigint, dst bigint"
    )
    return connected_components(edges.distinct()).toDF("fingerprint", "label")


def _label_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprints = stage(_fingerprint_documents(docs, shingle_words))
    clusters = stage(cluster_fingerprints(fingerprints, max_distance))
    return stage(
        fingerprints.join(clusters, "fingerprint", "left").withColumn(
            "label", F.coalesce("label", "fingerprint")
        )
    )


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest ID in the cluster) for every row.

    Text is split on ASCII whitespace and only A-Z are lowercased. A text shorter than one shingle is treated as a
    single shingle. Null or blank text gets fingerprint 0 and is matched normally. Matching uses only the text, even
    when IDs are null or duplicated; a cluster with only null IDs has a null ``component_id``. Other columns are
    ignored, and empty input produces an empty result.
    """
    labeled_docs = _label_documents(docs, shingle_words, max_distance)
    component_ids = aggregate(labeled_docs, ["label"], component_id="min(doc_id)")
    return join_groups(labeled_docs, component_ids, ["label"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster found by ``cluster_near_duplicates``.

    The row with the smallest ID is kept, with nulls last. Ties are broken by text hash, then arbitrarily.
    """
    labeled_docs = _label_documents(docs, shingle_words, max_distance)
    doc_counts = aggregate(labeled_docs, ["label", *DOCUMENT_KEY], n_rows="count(*)")
    representatives = aggregate(
        doc_counts, ["label"], first="min(struct(id_order, text_hash, n_rows))"
    ).select("first.*")
    selected_docs = with_document_key(docs).join(
        stage(representatives).hint("shuffle_hash"), DOCUMENT_KEY
    )
    # Only the few rows with duplicate keys need a second shuffle.
    deduplicated = selected_docs.filter("n_rows > 1").dropDuplicates(DOCUMENT_KEY)
    return selected_docs.filter("n_rows = 1").unionByName(deduplicated).select("doc.*")
