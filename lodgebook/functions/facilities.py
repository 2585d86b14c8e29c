"""Expressions for building, naming and bit-packing facility flag columns."""

from __future__ import annotations

from collections.abc import Sequence

from lodgebook.config import Facility
from lodgebook.functions.text import literal, literal_array, quoted

_BITS_PER_WORD = 64
STATES_PER_WORD = _BITS_PER_WORD // 2


def flags(
    items: str, vocabulary: Sequence[Facility], absent: str = "false"
) -> list[str]:
    """Build one aliased flag per known facility: true if the ``items`` array contains it, otherwise ``absent``."""
    return [
        f"array_contains({items}, {literal(facility.name)}) OR {absent} AS {quoted(facility.column)}"
        for facility in vocabulary
    ]


def find_unknown_items(items: str, vocabulary: Sequence[Facility]) -> str:
    """Return the distinct items that are not in the vocabulary, in order of first appearance."""
    return f"array_except({items}, {literal_array(facility.name for facility in vocabulary)})"


def build_flag_name(facility: str) -> str:
    """Build a facility's flag column name, e.g. ``chefs_walk_in_pantry_bool`` for ``Chef's walk-in pantry``."""
    # The apostrophe has no corresponding replacement character, so translate removes it.
    separators = literal(" -/'")
    return f"concat(translate(lower({facility}), {separators}, '___'), '_bool')"


def pack_flags(columns: Sequence[str]) -> dict[str, str]:
    """Pack flag columns into bitmasks named ``flag_bits_0``, ``flag_bits_1``, etc., treating null as false.

    A boolean takes eight bytes in a sorted or shuffled row, so packing makes a record several times smaller.
    """
    bit_exprs = [
        f"IF({quoted(name)}, shiftleft(1L, {pos % _BITS_PER_WORD}), 0L)"
        for pos, name in enumerate(columns)
    ]
    return {
        f"flag_bits_{pos // _BITS_PER_WORD}": " | ".join(
            bit_exprs[pos : pos + _BITS_PER_WORD]
        )
        for pos in range(0, len(bit_exprs), _BITS_PER_WORD)
    }


def unpack_flags(columns: Sequence[str]) -> dict[str, str]:
    """Unpack the output of ``pack_flags(columns)`` into boolean columns."""
    return {
        name: f"getbit(flag_bits_{pos // _BITS_PER_WORD}, {pos % _BITS_PER_WORD}) = 1"
        for pos, name in enumerate(columns)
    }


def pack_nullable_flags(columns: Sequence[str]) -> dict[str, str]:
    """Pack flags like ``pack_flags``, but preserve nulls using two bits per flag: 0 is false, 1 is true and 2 is null."""
    n = STATES_PER_WORD
    state_exprs = [
        f"shiftleft(coalesce(BIGINT({quoted(name)}), 2L), {pos % n * 2})"
        for pos, name in enumerate(columns)
    ]
    return {
        f"flag_states_{pos // n}": " | ".join(state_exprs[pos : pos + n])
        for pos in range(0, len(state_exprs), n)
    }


def unpack_nullable_flags(columns: Sequence[str]) -> dict[str, str]:
    """Unpack the output of ``pack_nullable_flags(columns)`` into nullable boolean columns."""
    positions = {name: divmod(pos, STATES_PER_WORD) for pos, name in enumerate(columns)}
    return {
        name: f"get(array(false, true), INT(shiftright(flag_states_{word_index}, {2 * pos}) & 3))"
        for name, (word_index, pos) in positions.items()
    }
