"""Pack documents into training sequences by minimum bin slack (Gupta and Ho, 1999; Fleszar and Hindi, 2002).

Pieces of equal length are interchangeable, so bins are planned from a length histogram. The histogram has at most
``capacity`` rows regardless of corpus size, which allows planning over all pieces at once. Spark then ranks the pieces
within each length and joins them to the planned placements for that length.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from lodgebook.llm.batches import (
    TOKEN_ID_DTYPE,
    SANITIZED_TEXT_SQL,
    MemoisedEncoder,
    concat_lists,
    segments_to_lists,
    sizes_to_offsets,
    get_segment_positions,
    split_words,
    steps,
)
from lodgebook.llm.frames import (
    broadcast_object,
    create_lookup_table,
    with_running_total,
)
from lodgebook.llm.vocabulary import build_char_to_byte_map
from lodgebook.operators.grouping import aggregate
from lodgebook.sources.scratch import stage

# Plain words contain only Latin-1 letters and ASCII punctuation, except apostrophes, which may start a contraction.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = string.punctuation.replace("'", "")


class _LibraryEncoder(MemoisedEncoder):
    def __init__(self, tokenizer_path: str) -> None:
        super().__init__()
        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode_part(self, part: str) -> list[int]:
        return self._tokenizer.encode(part, add_special_tokens=False).ids


class _WordEncoder(_LibraryEncoder):
    """Vectorized encoder that lowercases plain words and splits them into runs of letters or punctuation.

    All variants of a plain word therefore share one cache entry, and a cache miss only calls the tokenizer's model.
    Other words are encoded whole.
    """

    def __init__(self, tokenizer_path: str) -> None:
        super().__init__(tokenizer_path)
        added_token_chars = "".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        punctuation = "".join(
            char
            for char in _PUNCTUATION
            if char not in added_token_chars and self._splits_off(char)
        )
        self._is_mark = np.isin(np.arange(256), list(punctuation.encode()))
        self._plain = re.compile(f"[{_LETTERS}{re.escape(punctuation)}]+")
        self._alphabet = {byte: char for char, byte in build_char_to_byte_map().items()}
        probes = [_LETTERS, "Word.", f"{punctuation}a{punctuation}"]
        if self.encode(pa.array([probes]))[0].as_py() != super().encode_part(
            " \n".join(probes)
        ):
            raise ValueError(f"{tokenizer_path} cannot be applied word by word")

    def _splits_off(self, char: str) -> bool:
        """Check whether the tokenizer preserves ``char``, splits it from letters and groups it with punctuation."""
        runs = [char, "a", char, "b", f"{char * 3}.{char}"]
        encoding = self._tokenizer.encode("".join(runs), add_special_tokens=False)
        expected = [
            (index, token.id)
            for index, run in enumerate(runs)
            for token in self._tokenizer.model.tokenize(run)
        ]
        return list(zip(encoding.word_ids, encoding.ids)) == expected

    def _runs(self, words: pa.Array) -> pa.ListArray:
        is_plain = pc.match_substring_regex(words, f"^{self._plain.pattern}$")
        normalized = pc.if_else(is_plain, pc.utf8_lower(words), words)
        sizes = pc.binary_length(normalized).to_numpy()
        data = normalized.buffers()[2]
        word_offsets = sizes_to_offsets(sizes)
        is_punctuation = self._is_mark.take(
            np.frombuffer(data, np.uint8, word_offsets[-1])
        )
        is_punctuation &= np.repeat(is_plain.to_numpy(zero_copy_only=False), sizes)
        is_run_start = np.diff(is_punctuation, prepend=False, append=False)
        is_run_start[word_offsets] = True
        run_offsets = np.flatnonzero(is_run_start)
        runs = pa.Array.from_buffers(
            pa.large_string(),
            len(run_offsets) - 1,
            [None, pa.py_buffer(run_offsets), data],
        )
        return segments_to_lists(
            runs, np.diff(np.searchsorted(run_offsets, word_offsets))
        )

    def encode(self, parts: pa.ListArray) -> pa.ListArray:
        dict_encoded = parts.flatten().dictionary_encode()
        ids = (
            super()
            .encode(self._runs(dict_encoded.dictionary))
            .take(dict_encoded.indices)
        )
        return concat_lists(ids, parts.value_lengths().to_numpy())

    def encode_part(self, part: str) -> list[int]:
        if not self._plain.fullmatch(part):
            return super().encode_part(part)
        if not part.isascii():
            part = part.encode().decode("latin-1").translate(self._alphabet)
        return [token.id for token in self._tokenizer.model.tokenize(part)]


def _chunk_token_ids(
    doc_ids: pa.Array, ids: pa.ListArray, capacity: int, end_id: int
) -> pa.RecordBatch:
    sizes = ids.value_lengths().to_numpy().astype(np.int64)
    tokens = np.insert(ids.flatten().to_numpy(), np.cumsum(sizes), end_id).astype(
        TOKEN_ID_DTYPE, copy=False
    )
    n_pieces = sizes // capacity + 1
    doc_indices = np.repeat(np.arange(len(sizes)), n_pieces)
    piece_indices = get_segment_positions(n_pieces)
    lengths = np.minimum(sizes[doc_indices] + 1 - piece_indices * capacity, capacity)
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize),
        pa.py_buffer(tokens),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
                pa.binary()
            ),
        }
    )


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    Each piece has ``doc_id``, its index ``piece``, its token offset ``start``, its ``length``, and its ``ids`` as
    little-endian 32-bit integers. Null or empty text produces one piece containing only ``end_id``. Duplicate rows are
    tokenized independently, and extra columns are ignored.

    ``by_word`` encodes each distinct word once, which is much faster. It requires a byte-level tokenizer that
    lowercases, drops whitespace and splits letters from punctuation; otherwise a probe check raises ``ValueError``.
    """
    encoder = broadcast_object(
        docs.sparkSession,
        (_WordEncoder if by_word else _LibraryEncoder)(tokenizer_path),
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in steps(batches, "text"):
            parts = (
                split_words(chunk["text"])
                if by_word
                else segments_to_lists(chunk["text"], np.ones(len(chunk), int))
            )
            yield _chunk_token_ids(
                chunk["doc_id"], encoder.value.encode(parts), capacity, end_id
            )

    texts_df = docs.selectExpr("bigint(doc_id) AS doc_id", SANITIZED_TEXT_SQL)
    return texts_df.mapInArrow(
        tokenize, "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    )


def find_fullest_bin(histogram: Mapping[int, int], capacity: int) -> Counter[int]:
    """Find the fullest bin containing the longest piece. ``histogram`` counts available pieces by length, descending.

    Solves subset sum with a bitset: bit ``s`` of ``sums`` is set if a subset of the pieces tried so far sums to ``s``.
    Longer pieces are tried first and the search stops at an exact fit, saving short pieces for the bins that need them.
    """
    max_length = next(iter(histogram))
    remaining_capacity = capacity - max_length
    sums = 1
    capacity_mask = (2 << remaining_capacity) - 1
    history = []
    for length, available in histogram.items():
        for _ in range(
            min(available - (length == max_length), remaining_capacity // length)
        ):
            new_sums = (sums | sums << length) & capacity_mask
            if new_sums == sums:
                break
            history.append((length, sums))
            sums = new_sums
        if sums >> remaining_capacity:
            break

    bin_contents = Counter([max_length])
    remaining_sum = sums.bit_length() - 1
    for length, prev_sums in reversed(history):
        if not prev_sums >> remaining_sum & 1:
            bin_contents[length] += 1
            remaining_sum -= length
    return bin_contents


def plan_bins(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Greedily pack all pieces, yielding each fullest bin's piece counts by length and how many times it repeats.

    A bin layout remains the fullest until its pieces run out, so the number of searches depends on ``capacity`` rather
    than on the number of pieces.
    """
    remaining_counts = dict(sorted(histogram.items(), reverse=True))
    while remaining_counts:
        bin_contents = find_fullest_bin(remaining_counts, capacity)
        n_bins = min(
            remaining_counts[length] // copies
            for length, copies in bin_contents.items()
        )
        for length, copies in bin_contents.items():
            remaining_counts[length] -= copies * n_bins
            if not remaining_counts[length]:
                del remaining_counts[length]
        yield bin_contents, n_bins


class _Placement(NamedTuple):
    """Assignment of a rank range of equal-length pieces to consecutive sequences, ``copies`` pieces per sequence."""

    length: int
    first_rank: int
    end_rank: int
    copies: int
    first_sequence: int
    first_offset: int


def _places(histogram: Mapping[int, int], capacity: int) -> Iterator[_Placement]:
    next_rank, first_sequence = Counter(), 0
    for bin_contents, n_bins in plan_bins(histogram, capacity):
        offset = 0
        for length, copies in sorted(bin_contents.items(), reverse=True):
            yield _Placement(
                length,
                next_rank[length],
                next_rank[length] + copies * n_bins,
                copies,
                first_sequence,
                offset,
            )
            next_rank[length] += copies * n_bins
            offset += copies * length
        first_sequence += n_bins


def _join_placements(
    ranked_df: DataFrame, histogram: Mapping[int, int], capacity: int
) -> DataFrame:
    """Join each piece to its placement using a bucketed range join on ``length`` and ``rank``.

    A common length may appear in thousands of different bins. Its ranks are split into one equal-width bucket per
    placement, so each piece is compared with about two placements on average instead of all placements for its length.
    """
    placements = list(_places(histogram, capacity))
    bucket_widths = {
        length: -(-histogram[length] // n)
        for length, n in Counter(placement.length for placement in placements).items()
    }
    bucketed_placements = [
        (bucket, *placement)
        for placement in placements
        for bucket in range(
            placement.first_rank // bucket_widths[placement.length],
            (placement.end_rank - 1) // bucket_widths[placement.length] + 1,
        )
    ]
    return (
        ranked_df.join(
            create_lookup_table(
                ranked_df.sparkSession, list(bucket_widths.items()), ["length", "width"]
            ),
            "length",
        )
        .selectExpr("*", "rank DIV width AS slab")
        .join(
            create_lookup_table(
                ranked_df.sparkSession,
                bucketed_placements,
                ["slab", *_Placement._fields],
            ),
            ["length", "slab"],
        )
        .filter("rank >= first_rank AND rank < end_rank")
    )


def pack_pieces(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` so that no sequence exceeds ``capacity`` tokens.

    Both start at 0, leave no gaps and replace existing columns of the same name. All other columns are preserved and
    shuffled once. Equal-length pieces are assigned in row hash order, and duplicate rows are placed independently.
    Raises ``ValueError`` if any ``length`` is null or outside 1 to ``capacity``. Empty input produces an empty result.
    """
    input_df = pieces_df.drop("sequence_id", "offset")
    validated_length_sql = (
        f"IF(length BETWEEN 1 AND {capacity}, bigint(length), 0) AS length"
    )
    indexed_df = input_df.selectExpr(
        "struct(*) AS piece",
        validated_length_sql,
        "monotonically_increasing_id() AS serial",
    )
    staged_df = stage(indexed_df.selectExpr("*", "xxhash64(piece) AS draw"))
    histogram = dict(staged_df.groupBy("length").count().collect())
    if 0 in histogram:
        raise ValueError(
            f"{histogram[0]} pieces have no length between 1 and {capacity}"
        )

    ranked_df = with_running_total(
        staged_df.select("length", "draw", "serial"),
        "rank",
        ["draw", "serial"],
        group="length",
    )
    placements_df = _join_placements(ranked_df, histogram, capacity).selectExpr(
        "serial",
        "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
        "first_offset + (rank - first_rank) % copies * length AS offset",
    )
    # Use a shuffle hash join to avoid sorting the rows that hold the token ids.
    return staged_df.join(placements_df.hint("shuffle_hash"), "serial").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its pieces' concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    grouped_df = aggregate(
        packed_df,
        ["sequence_id"],
        pieces="sort_array(collect_list(struct(offset, doc_id, ids)))",
    )
    return grouped_df.selectExpr(
        "sequence_id",
        "aggregate(pieces.ids, X'', (head, tail) -> concat(head, tail)) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )
