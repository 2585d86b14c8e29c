"""Load vocabulary files in the JSON format of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def resolve_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path to a vocabulary file. The file is read on the driver, so executors do not need a copy."""
    return str(Path(folder or os.environ[TOKENIZER_DIR_ENV_VAR], filename))


def build_char_to_byte_map() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible Latin-1 bytes represent themselves; the rest use U+0100 onward."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + offset): byte for offset, byte in enumerate(remapped)
    }


def _require_plain_byte_level(spec: dict, path: str) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_unsupported = (
        model["type"] != "BPE"
        or spec["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in spec["added_tokens"]
        )
        or any(
            character.isspace()
            for token in spec["added_tokens"]
            for character in token["content"]
        )
    )
    if is_unsupported:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")


@dataclass(frozen=True)
class ByteLevelVocabulary:
    """The tokens and merge rules of a byte-level BPE tokenizer."""

    spellings: list[bytes]
    """The bytes of each token, indexed by token ID."""
    byte_ids: list[int]
    """The token ID of each single byte."""
    ranks: dict[tuple[int, int], int]
    """The rank of each mergeable token pair. Lower ranks merge first."""
    merged: list[int]
    """The token ID produced by each merge, indexed by rank."""
    specials: dict[bytes, int]
    """Special tokens and their IDs. Each is a single token wherever it appears in a text."""

    @classmethod
    def load(cls, path: str) -> ByteLevelVocabulary:
        """Load a tokenizer file. Raise ``ValueError`` if it requires features beyond plain byte-level BPE."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_level(spec, path)
        token_ids = spec["model"]["vocab"]
        char_to_byte = build_char_to_byte_map()
        merge_rules = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in spec["model"]["merges"]
        ]
        specials = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        id_to_bytes = {
            token_id: bytes(map(char_to_byte.__getitem__, text))
            for text, token_id in token_ids.items()
        }
        id_to_bytes |= {
            token_id: token_bytes for token_bytes, token_id in specials.items()
        }
        return cls(
            spellings=[
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            byte_ids=[
                token_ids[character]
                for character in sorted(char_to_byte, key=char_to_byte.get)
            ],
            ranks={
                (token_ids[left], token_ids[right]): rank
                for rank, (left, right) in enumerate(merge_rules)
            },
            merged=[token_ids[left + right] for left, right in merge_rules],
            specials=specials,
        )
