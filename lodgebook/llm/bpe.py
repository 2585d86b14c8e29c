"""Byte-level BPE encoding and decoding.

The merge ranks of a piece's adjacent pairs are stored in the leaves of a min segment tree, whose root is the leftmost
pair with the lowest rank. Each merge updates three leaves, so even an unbroken ``n``-byte piece takes ``O(n log n)``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lodgebook.llm.batches import (
    BLOCK_SIZE,
    MemoisedEncoder,
    split_into_blocks,
    concat_lists,
    segments_to_lists,
    map_texts,
    steps,
)
from lodgebook.llm.frames import broadcast_object
from lodgebook.llm.splitter import Splitter
from lodgebook.llm.vocabulary import ByteLevelVocabulary


def _update_leaf(tree: list[int], node: int, value: int) -> None:
    """Set a leaf and propagate the minimum upward, stopping at the first unchanged node."""
    while node and tree[node] != value:
        tree[node] = value
        if tree[node ^ 1] < value:
            value = tree[node ^ 1]
        node >>= 1


def merge_piece(piece: bytes, vocabulary: ByteLevelVocabulary) -> list[int]:
    """Apply BPE merges to a piece until no adjacent pair can be merged, and return the token ids."""
    tokens: list[int | None] = [vocabulary.byte_ids[byte] for byte in piece]
    n = len(tokens)
    if n < 2:
        return tokens
    tokens.append(
        None
    )  # Sentinel for both ends: after the last token and, at index -1, before the first.
    prev_index = list(range(-1, n))
    next_index = list(range(1, n + 1))
    get_rank = vocabulary.ranks.get
    no_merge = len(vocabulary.merged)

    # Leaf n + i stores rank * n + i for the pair starting at i, so ties resolve to the leftmost pair.
    tree = [0] * n + [
        get_rank(pair, no_merge) * n + i
        for i, pair in enumerate(zip(tokens, tokens[1:]))
    ]
    for node in range(n - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    while tree[1] < no_merge * n:
        rank, left = divmod(tree[1], n)
        previous = prev_index[left]
        right = next_index[left]
        following = next_index[right]
        tokens[left], tokens[right] = vocabulary.merged[rank], None
        next_index[left], prev_index[following] = following, left
        _update_leaf(tree, n + right, no_merge * n)
        if previous >= 0:
            _update_leaf(
                tree,
                n + previous,
                get_rank((tokens[previous], tokens[left]), no_merge) * n + previous,
            )
        _update_leaf(
            tree,
            n + left,
            get_rank((tokens[left], tokens[following]), no_merge) * n + left,
        )
    return [token for token in tokens if token is not None]


class Encoder(MemoisedEncoder):
    """Encodes texts as token ids."""

    def __init__(self, vocabulary: ByteLevelVocabulary) -> None:
        super().__init__()
        self._vocabulary = vocabulary
        self._splitter = Splitter(vocabulary.specials)

    def encode_part(self, part: bytes) -> list[int]:
        special_id = self._vocabulary.specials.get(part)
        return (
            merge_piece(part, self._vocabulary) if special_id is None else [special_id]
        )

    def __call__(self, texts: pa.Array, block_size: int = BLOCK_SIZE) -> pa.ListArray:
        chunks, n_blocks = split_into_blocks(texts, block_size)
        return concat_lists(
            pa.concat_arrays(
                [self.encode(self._splitter.split(blocks)) for blocks in chunks]
            ),
            n_blocks,
        )


class Decoder:
    """Decodes token ids into texts."""

    def __init__(self, vocabulary: ByteLevelVocabulary) -> None:
        self._spellings = pa.array([*vocabulary.spellings, b""], pa.binary())

    def __call__(self, ids: pa.ListArray) -> pa.Array:
        unknown_id = len(self._spellings) - 1
        tokens = ids.flatten().fill_null(unknown_id).to_numpy()
        token_bytes = self._spellings.take(
            np.where((tokens < 0) | (tokens > unknown_id), unknown_id, tokens)
        )
        joined = pc.binary_join(
            segments_to_lists(token_bytes, ids.value_lengths().fill_null(0).to_numpy()),
            b"",
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


def encode(
    docs: DataFrame, tokenizer_path: str, decode_again: bool = False
) -> DataFrame:
    """Tokenize each row without a shuffle, returning ``doc_id`` and the token ``ids``.

    If ``decode_again`` is set, the ids are decoded into a ``decoded`` column in the same pass. Special tokens in the
    text are recognized, but none are added. Null and empty texts produce an empty list. Duplicate rows are encoded
    independently, extra columns are ignored, and empty input produces an empty result.
    """
    vocabulary = ByteLevelVocabulary.load(tokenizer_path)
    codec = broadcast_object(
        docs.sparkSession, (Encoder(vocabulary), Decoder(vocabulary))
    )

    def tokenize(texts: pa.Array) -> dict[str, pa.Array]:
        encoder, decoder = codec.value
        ids = encoder(texts)
        return {"ids": ids, "decoded": decoder(ids)} if decode_again else {"ids": ids}

    return map_texts(
        docs,
        tokenize,
        "ids array<int>, decoded string" if decode_again else "ids array<int>",
    )


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text``. Special tokens are included in the text.

    Null and unknown ids are skipped, a null list decodes to an empty string, and invalid UTF-8 is replaced with U+FFFD.
    """
    decoder = broadcast_object(
        encoded_df.sparkSession, Decoder(ByteLevelVocabulary.load(tokenizer_path))
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in steps(batches, "ids"):
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "text": decoder.value(chunk["ids"])}
            )

    return encoded_df.selectExpr("bigint(doc_id) AS doc_id", "ids").mapInArrow(
        decode_batches, "doc_id bigint, text string"
    )
