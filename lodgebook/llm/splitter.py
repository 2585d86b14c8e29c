"""A finite-state pre-tokenizer that splits text into pieces for byte-level BPE. Merges never cross pieces.

A piece is an English contraction such as ``'ll``; a run of letters, digits or other symbols, with an optional leading
space; or a run of whitespace, excluding its last character if more text follows.

Each chunk of text defines a state-to-state transition map. There are few distinct maps, so each gets an ID and
composition becomes a table lookup. A vectorized prefix scan then computes the state at every character (Ladner and
Fischer, "Parallel prefix computation", 1980).
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

from lodgebook.llm.batches import segments_to_lists, sizes_to_offsets

_CLASSES = _MARK, _QUOTE, _DIGIT, _BLANK, _SPACE, _LETTER, _STMD, _RV, _E, _L = range(
    10
)
_STATES = (
    _START,
    _IN_MARKS,
    _IN_DIGITS,
    _IN_LETTERS,
    _AT_BLANK,
    _AT_SPACE,
    _AT_QUOTE,
    _AT_QUOTE_RV,
    _AT_QUOTE_L,
) = range(9)
_CUT_HERE, _CUT_BEFORE = 1, 2
_START_STATE_BY_CLASS = {
    _MARK: _IN_MARKS,
    _QUOTE: _AT_QUOTE,
    _DIGIT: _IN_DIGITS,
    _BLANK: _AT_BLANK,
    _SPACE: _AT_SPACE,
}


def prefix_scan(
    maps: np.ndarray, compose: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the inclusive scan of ``maps`` under ``compose``, using O(log n) array operations and O(n) work."""
    if len(maps) < 2:
        return maps
    pair_prefixes = prefix_scan(compose(maps[:-1:2], maps[1::2]), compose)
    prefixes = maps.copy()
    prefixes[1::2] = pair_prefixes
    prefixes[2::2] = compose(pair_prefixes[: (len(maps) - 1) // 2], maps[2::2])
    return prefixes


def _transition(
    state: int, char_class: int, is_text_start: bool = False
) -> tuple[int, int]:
    """Return the next state and flags marking whether a piece starts at the current or previous character."""
    start_state = _START_STATE_BY_CLASS.get(char_class, _IN_LETTERS)
    run_state = _IN_MARKS if char_class == _QUOTE else start_state
    if state in (_AT_QUOTE_RV, _AT_QUOTE_L):
        if not is_text_start and (state, char_class) in (
            (_AT_QUOTE_RV, _E),
            (_AT_QUOTE_L, _L),
        ):
            return _START, 0
        next_state, cut_flags = _transition(_IN_LETTERS, char_class, is_text_start)
        return next_state, cut_flags | _CUT_BEFORE
    if is_text_start:
        return start_state, _CUT_HERE
    if state == _AT_QUOTE:
        contraction_states = {_STMD: _START, _RV: _AT_QUOTE_RV, _L: _AT_QUOTE_L}
        return (
            (contraction_states[char_class], 0)
            if char_class in contraction_states
            else _transition(_IN_MARKS, char_class)
        )
    if state in (_AT_BLANK, _AT_SPACE):
        if char_class in (_BLANK, _SPACE):
            return start_state, 0
        return (
            (run_state, _CUT_BEFORE)
            if state == _AT_BLANK
            else (start_state, _CUT_BEFORE | _CUT_HERE)
        )
    return (state, 0) if state == run_state else (start_state, _CUT_HERE)


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _build_character_classes() -> np.ndarray:
    """Classify every code point using ``tokenizers``, since its Unicode version may differ from Python's."""
    classes = np.full(sys.maxunicode + 1, _MARK, np.uint8)
    for plane in np.arange(sys.maxunicode + 1, dtype="<u4").reshape(-1, 1 << 16):
        characters = plane.tobytes().decode("utf-32-le", errors="ignore")
        for char_class, exclude_pattern in (
            (_LETTER, r"\P{L}+"),
            (_DIGIT, r"\P{N}+"),
            (_SPACE, r"\S+"),
        ):
            classes[
                _to_code_points(
                    normalizers.Replace(Regex(exclude_pattern), "").normalize_str(
                        characters
                    )
                )
            ] = char_class
    for char_class, characters in (
        (_QUOTE, "'"),
        (_BLANK, " "),
        (_STMD, "stmd"),
        (_RV, "rv"),
        (_E, "e"),
        (_L, "l"),
    ):
        classes[_to_code_points(characters)] = char_class
    return classes


class Splitter:
    """Compiled pre-tokenizer. Each token in ``specials`` forms its own piece and terminates the preceding text."""

    def __init__(self, specials: Iterable[bytes]) -> None:
        self._special = re.compile(
            b"|".join(map(re.escape, sorted(specials, key=len, reverse=True)))
            or b"(?!)"
        )
        self._classes = _build_character_classes()
        symbols = [
            (char_class, is_text_start)
            for is_text_start in (False, True)
            for char_class in _CLASSES
        ]
        transitions = np.array(
            [[_transition(state, *symbol) for state in _STATES] for symbol in symbols],
            np.uint8,
        )
        self._cuts = transitions[:, :, 1]

        maps = transitions[:, :, 0]
        while True:
            compositions = maps[:, maps].swapaxes(0, 1).reshape(-1, len(_STATES))
            closure, map_ids = np.unique(
                np.vstack([transitions[:, :, 0], compositions]),
                axis=0,
                return_inverse=True,
            )
            if np.array_equal(closure, maps):
                break
            maps = closure
        self._map_of_symbol, self._products = np.split(
            map_ids.ravel().astype(np.int32), [len(symbols)]
        )
        self._state_after = maps[:, _START]

    def _compose(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self._products.take(first * len(self._state_after) + second)

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into a list of UTF-8 encoded pieces."""
        encoded = texts.cast(pa.large_binary()).to_pylist()
        text_offsets = sizes_to_offsets(np.fromiter(map(len, encoded), np.int64))
        matches_by_text = zip(text_offsets, map(self._special.finditer, encoded))
        special_spans = [
            start + np.array(match.span())
            for start, matches in matches_by_text
            for match in matches
        ]
        data = b"".join(encoded) + b" "  # Append a sentinel to terminate the last text.
        char_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)

        symbols = self._classes.take(_to_code_points(data.decode()))
        symbols[
            np.searchsorted(
                char_offsets, np.concatenate([text_offsets, *special_spans])
            )
        ] += len(_CLASSES)
        states = self._state_after.take(
            prefix_scan(self._map_of_symbol.take(symbols), self._compose)
        )
        cut_flags = self._cuts[symbols, np.roll(states, 1)]
        is_piece_start = (cut_flags & _CUT_HERE) > 0
        is_piece_start[:-1] |= (cut_flags[1:] & _CUT_BEFORE) > 0
        for span in special_spans:
            span_start, span_end = np.searchsorted(char_offsets, span)
            is_piece_start[span_start + 1 : span_end] = False

        piece_offsets = char_offsets[is_piece_start]
        buffers = [None, pa.py_buffer(piece_offsets), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(
            pa.large_binary(), len(piece_offsets) - 1, buffers
        )
        return segments_to_lists(
            pieces, np.diff(np.searchsorted(piece_offsets, text_offsets))
        )
