"""Utilities for processing Arrow batches in size-bounded chunks within a task."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from array import array
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

BATCH_SIZE_LIMIT = 2 << 20
BLOCK_SIZE = 1 << 20
MEMO_ENTRIES = 400_000
TOKEN_ID_DTYPE = np.dtype("<i4")
SANITIZED_TEXT_SQL = "make_valid_utf8(coalesce(text, '')) AS text"

_WORD_END_PATTERN = re.compile(r"\S(?=[ \t-\r])")


def iter_batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split the items into contiguous slices whose total size, excluding the first item, is below ``limit``."""
    starts = np.flatnonzero(
        np.diff(np.cumsum(sizes, dtype=np.int64) // limit, prepend=-1)
    )
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def steps(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks based on the value lengths of a string or list column. Rows are never split."""
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(batch[column].type)
            else pc.binary_length
        )
        for row_slice in iter_batch_slices(
            length_fn(batch[column]).fill_null(0).to_numpy(), BATCH_SIZE_LIMIT
        ):
            yield batch[row_slice]


def map_texts(
    docs: DataFrame, batch_fn: Callable[[pa.Array], Mapping[str, object]], schema: str
) -> DataFrame:
    """Apply ``batch_fn`` to batches of texts, returning ``doc_id`` and the ``schema`` columns for each document."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in steps(batches, "text"):
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], **batch_fn(chunk["text"])}
            )

    return docs.selectExpr("bigint(doc_id) AS doc_id", SANITIZED_TEXT_SQL).mapInArrow(
        map_batches, f"doc_id bigint, {schema}"
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def get_segment_positions(sizes: np.ndarray) -> np.ndarray:
    """Return the index of each element within its segment, given the sizes of contiguous segments."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def sum_segments(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum each contiguous segment of ``values``. Empty segments sum to 0."""
    sums = np.zeros(len(sizes), values.dtype)
    sums[sizes > 0] = np.add.reduceat(values, sizes_to_offsets(sizes)[:-1][sizes > 0])
    return sums


def segments_to_lists(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Build a list array with one list per contiguous segment of ``values``."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def concat_lists(lists: pa.ListArray, sizes: np.ndarray) -> pa.ListArray:
    """Concatenate each contiguous segment of ``lists`` into a single list."""
    return segments_to_lists(
        lists.flatten(), sum_segments(lists.value_lengths().to_numpy(), sizes)
    )


def _iter_text_blocks(text: str, size: int) -> Iterator[str]:
    start = 0
    while word_end := _WORD_END_PATTERN.search(text, start + size - 1):
        yield text[start : word_end.end()]
        start = word_end.end()
    yield text[start:]


def split_into_blocks(
    texts: pa.Array, size: int = BLOCK_SIZE
) -> tuple[list[pa.Array], np.ndarray]:
    """Split texts at the first word end after every ``size`` characters, keeping tokens and words intact.

    Returns the blocks in order, grouped into one or more size-bounded chunks, and the block count of each text.
    Processing one chunk at a time keeps memory usage for a very long text close to the size of the text itself.
    """
    blocks_by_text = pa.array(
        [list(_iter_text_blocks(text, size)) for text in texts.to_pylist()],
        pa.list_(pa.large_string()),
    )
    blocks = blocks_by_text.flatten()
    chunks = [
        blocks[span]
        for span in iter_batch_slices(
            pc.binary_length(blocks).to_numpy(), BATCH_SIZE_LIMIT + size
        )
    ]
    return chunks or [blocks], blocks_by_text.value_lengths().to_numpy()


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into words on ASCII whitespace, dropping empty strings."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(parts.flatten()).to_numpy() > 0
    n_words = sum_segments(is_word.astype(np.int32), parts.value_lengths().to_numpy())
    return segments_to_lists(parts.flatten().filter(is_word), n_words)


class MemoisedEncoder(ABC):
    """Base encoder that tokenizes texts part by part and caches the ids of about ``MEMO_ENTRIES`` short parts.

    When broadcast, the encoder lives as long as the Python worker, so the cache is reused across tasks.
    """

    _LONGEST_REMEMBERED = 64

    def __init__(self) -> None:
        self._memo: dict[str | bytes, bytes] = {}

    @abstractmethod
    def encode_part(self, part: str | bytes) -> list[int]:
        """Return the token ids of a single part."""

    def encode(self, parts: pa.ListArray) -> pa.ListArray:
        """Return the concatenated token ids for each list of parts."""
        dict_encoded = parts.flatten().dictionary_encode()
        packed_ids = self._look_up(
            dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        sizes = (
            np.fromiter(map(len, packed_ids), np.int64, len(packed_ids))
            // TOKEN_ID_DTYPE.itemsize
        )
        ids = segments_to_lists(
            np.frombuffer(b"".join(packed_ids), np.int32), sizes
        ).take(dict_encoded.indices)
        return concat_lists(ids, parts.value_lengths().to_numpy())

    def _look_up(self, distinct_parts: list) -> list[bytes]:
        # Evict the newer half of the cache, since frequent parts tend to be seen early.
        if len(self._memo) > MEMO_ENTRIES:
            self._memo = dict(islice(self._memo.items(), MEMO_ENTRIES // 2))
        packed_ids = list(map(self._memo.get, distinct_parts))
        for index in [index for index, ids in enumerate(packed_ids) if ids is None]:
            part = distinct_parts[index]
            packed_ids[index] = array("i", self.encode_part(part)).tobytes()
            if len(part) <= self._LONGEST_REMEMBERED:
                self._memo[part] = packed_ids[index]
        return packed_ids
