"""Exact token counts from a tokenizer compiled to finite-state transducers.

The splitter pre-tokenizes text into pieces. A second deterministic transducer reads their bytes, with each transition
storing the number of tokens it emits. No merges are applied and no token IDs are produced. For a proof that BPE is
finite-state, see Berglund, Martens and van der Merwe, "Constructing a BPE tokenization DFA", 2024.

Input is split into short chunks that are processed in lockstep. Each chunk yields a map from its possible entry states
to an exit state and a token count, and a prefix scan composes those maps.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lodgebook.llm.batches import (
    BLOCK_SIZE,
    split_into_blocks,
    map_texts,
    sizes_to_offsets,
    get_segment_positions,
    sum_segments,
)
from lodgebook.llm.frames import broadcast_object
from lodgebook.llm.splitter import Splitter, prefix_scan
from lodgebook.llm.vocabulary import ByteLevelVocabulary

CHUNK_BYTES = 32
TRANSITIONS_KEPT = 500_000
_START = 0
_END_OF_PIECE = 256
_SYMBOL_BITS = 9
_COUNT_BITS = 20


class TokenGrammar:
    """Token adjacency rules. A sequence is a valid BPE tokenization if and only if every adjacent pair is valid."""

    def __init__(self, vocabulary: ByteLevelVocabulary) -> None:
        self._ranks = vocabulary.ranks
        self._made_at = dict.fromkeys(vocabulary.byte_ids, -1)
        self._halves: dict[int, tuple[int, int]] = {}
        reachable_tokens = set(vocabulary.byte_ids)
        for pair, rank in vocabulary.ranks.items():
            token = vocabulary.merged[rank]
            if token in self._made_at or not all(
                part in self._made_at for part in pair
            ):
                raise ValueError(
                    "Each token must come from one merge, which ranks after the merges of its halves"
                )
            self._made_at[token], self._halves[token] = rank, pair
            if reachable_tokens.issuperset(pair) and self.stay_apart(*pair, until=rank):
                reachable_tokens.add(token)
        self.tokens = {vocabulary.spellings[token]: token for token in reachable_tokens}
        self.beginnings = {
            token_bytes[:length]
            for token_bytes in self.tokens
            for length in range(len(token_bytes))
        }

    def stay_apart(self, left: int, right: int, until: float = math.inf) -> bool:
        """Return True if no merge crosses the boundary between two tokens, checked by undoing merges in reverse."""
        while self._ranks.get((left, right), math.inf) >= until:
            if self._made_at[left] > self._made_at[right]:
                until = self._made_at[left]
                left = self._halves[left][1]
            elif right in self._halves:
                # Merges of equal rank apply left to right, so the one crossing the boundary takes precedence.
                until = self._made_at[right] + 1
                right = self._halves[right][0]
            else:
                return True
        return False


class CountingTransducer:
    """Lazily compiled transducer that counts BPE tokens.

    A state holds the bytes whose tokenization may still change, and a transition counts the tokens it finalizes.
    The full transition table is too large to precompute, so transitions are compiled on first use and cached. The
    cache is cleared once it exceeds ``TRANSITIONS_KEPT`` entries, which does not affect results.
    """

    def __init__(self, vocabulary: ByteLevelVocabulary) -> None:
        self._grammar = TokenGrammar(vocabulary)
        self._forget()

    def _forget(self) -> None:
        self._transitions: dict[int, int] = {}
        self._numbers = {b"": _START}
        # Indexed by state ID: the pending bytes, and the length of the last token of each of their prefixes.
        self._pending: list[bytes] = [b""]
        self._last_lengths: list[tuple[int, ...]] = [(0,)]

    def _compile(self, key: int) -> int:
        state, symbol = divmod(key, 1 << _SYMBOL_BITS)
        text, last_lengths = self._pending[state], self._last_lengths[state]
        if symbol == _END_OF_PIECE:
            boundaries = {len(text)}
        else:
            text += bytes([symbol])
            last_lengths += (self._last_token_length(text, last_lengths),)
            boundaries = {
                start
                for start in range(len(text) + 1)
                if text[start:] in self._grammar.beginnings
            }

        # For any later input, a token starts at one of these boundaries, so their common token prefix is final.
        while len(boundaries) > 1:
            boundaries.remove(last_boundary := max(boundaries))
            boundaries.add(last_boundary - last_lengths[last_boundary])
        finalized_length = boundary = boundaries.pop()
        n_tokens = 0
        while boundary:
            boundary = boundary - last_lengths[boundary]
            n_tokens = n_tokens + 1

        next_state = self._numbers.setdefault(
            pending := text[finalized_length:], len(self._pending)
        )
        if next_state == len(self._pending):
            self._pending.append(pending)
            self._last_lengths.append(last_lengths[finalized_length:])
        self._transitions[key] = next_state << _COUNT_BITS | n_tokens
        return self._transitions[key]

    def _last_token_length(self, text: bytes, last_lengths: tuple[int, ...]) -> int:
        tokens = self._grammar.tokens
        for start in range(len(text) - 1):
            token = tokens.get(text[start:])
            if token is None:
                continue
            if start == 0 or self._grammar.stay_apart(
                tokens[text[start - last_lengths[start] : start]], token
            ):
                return len(text) - start
        return 1

    def _run(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        states: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run chunks in lockstep from the given states and return their final states and token counts."""
        states, counts, get_cached = (
            states.copy(),
            np.zeros(len(states), np.int64),
            self._transitions.get,
        )
        for offset in range(lengths.max()):
            active = np.flatnonzero(lengths > offset)
            keys = pa.array(
                states[active] << _SYMBOL_BITS | symbols[starts[active] + offset]
            ).dictionary_encode()
            key_transitions = [
                get_cached(key) or self._compile(key)
                for key in keys.dictionary.to_numpy().tolist()
            ]
            transitions = np.array(key_transitions, np.int64)[keys.indices.to_numpy()]
            states[active] = transitions >> _COUNT_BITS
            counts[active] += transitions & (1 << _COUNT_BITS) - 1
        return states, counts

    def _state_maps(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Build state maps where ``maps[chunk, slot]`` holds the next chunk's entry slot and this chunk's token count.

        Each chunk has one slot for the start state and one for every other possible exit state of the previous chunk.
        """
        lengths = np.diff(starts, append=len(symbols))
        entry_states = np.full((len(starts) + 1, 1), _START)
        maps = []
        while len(chunks := np.flatnonzero(entry_states[:-1, -1] >= 0)):
            exit_states, counts = self._run(
                symbols, starts[chunks], lengths[chunks], entry_states[chunks, -1]
            )
            is_new = (entry_states[chunks + 1] != exit_states[:, None]).all(axis=1)
            entry_states = np.pad(entry_states, ((0, 0), (0, 1)), constant_values=-1)
            entry_states[chunks[is_new] + 1, -1] = exit_states[is_new]
            maps.append(np.zeros((len(starts), 2), np.int64))
            maps[-1][chunks] = np.column_stack(
                [
                    (entry_states[chunks + 1] == exit_states[:, None]).argmax(axis=1),
                    counts,
                ]
            )
        return np.stack(maps, axis=1)

    def count(self, pieces: list[bytes], chunk_bytes: int = CHUNK_BYTES) -> np.ndarray:
        """Return the number of tokens in each piece."""
        if not pieces:
            return np.zeros(0, np.int64)
        if len(self._transitions) > TRANSITIONS_KEPT:
            self._forget()
        sizes = np.fromiter(map(len, pieces), np.int64)
        symbols = np.frombuffer(b"".join(pieces), np.uint8).astype(np.int16)
        symbols = np.insert(symbols, np.cumsum(sizes), _END_OF_PIECE)
        n_chunks = sizes // chunk_bytes + 1
        starts = np.repeat(
            sizes_to_offsets(sizes + 1)[:-1], n_chunks
        ) + chunk_bytes * get_segment_positions(n_chunks)
        cumulative_counts = prefix_scan(self._state_maps(symbols, starts), _compose)[
            :, 0, 1
        ]
        return np.diff(cumulative_counts[np.cumsum(n_chunks) - 1], prepend=0)


def _compose(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    composed = second[np.arange(len(first))[:, None], first[:, :, 0]]
    composed[:, :, 1] += first[:, :, 1]
    return composed


class TokenCounter:
    """Counts tokens by combining a tokenizer's splitter and counting transducer."""

    def __init__(self, vocabulary: ByteLevelVocabulary) -> None:
        self._splitter = Splitter(vocabulary.specials)
        self._transducer = CountingTransducer(vocabulary)
        self._specials = pa.array(list(vocabulary.specials), pa.large_binary())

    def count(
        self,
        texts: pa.Array,
        chunk_bytes: int = CHUNK_BYTES,
        block_size: int = BLOCK_SIZE,
    ) -> np.ndarray:
        """Return the number of tokens in each text."""
        block_batches, n_blocks = split_into_blocks(texts, block_size)
        return sum_segments(
            np.concatenate(
                [self._count_step(blocks, chunk_bytes) for blocks in block_batches]
            ),
            n_blocks,
        )

    def _count_step(self, texts: pa.Array, chunk_bytes: int) -> np.ndarray:
        """Count tokens in a batch of texts, processing each distinct piece only once."""
        pieces = self._splitter.split(texts)
        encoded = pieces.flatten().dictionary_encode()
        counts = self._transducer.count(
            encoded.dictionary.to_numpy(zero_copy_only=False).tolist(), chunk_bytes
        )
        counts[
            pc.is_in(encoded.dictionary, self._specials).to_numpy(zero_copy_only=False)
        ] = 1
        return sum_segments(
            counts[encoded.indices.to_numpy()], pieces.value_lengths().to_numpy()
        )


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row using a byte-level BPE tokenizer, without a shuffle.

    A special token in the text counts as one token; no special tokens are added. Null and empty texts have 0 tokens.
    Duplicate rows are counted separately, other columns are ignored, and empty input produces an empty result.
    """
    counter = broadcast_object(
        docs.sparkSession, TokenCounter(ByteLevelVocabulary.load(tokenizer_path))
    )

    def compute_counts(texts: pa.Array) -> dict[str, object]:
        return {
            "n_bytes": pc.binary_length(texts).cast(pa.int64()),
            "n_tokens": counter.value.count(texts),
        }

    return map_texts(docs, compute_counts, "n_bytes bigint, n_tokens bigint")
