import random
import string
import zlib
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Regex, Tokenizer, pre_tokenizers

from lodgebook.llm import packing, queries
from lodgebook.llm.batches import split_words
from lodgebook.llm.vocabulary import resolve_tokenizer_path
from tests.llm.corpus import to_multiset, make_df, make_document


def validate_sequence_lengths(pieces) -> list[int]:
    """Assert that sequence IDs and offsets are contiguous, and return the length of each sequence."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert list(lengths) == list(range(len(lengths)))
    return list(lengths.values())


def assert_encoding_matches_reference(encoder, path: str, texts: list[str]) -> None:
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert encoder.encode(split_words(pa.array(texts))).to_pylist() == [
        encoding.ids for encoding in expected
    ]


@given(st.lists(st.integers(1, 40), min_size=1, max_size=10))
def test_each_bin_includes_longest_remaining_piece_and_maximizes_fill(lengths):
    remaining = Counter(lengths)
    for pattern, n_bins in packing.plan_bins(Counter(lengths), 40):
        for _ in range(n_bins):
            longest, *others = sorted(remaining.elements(), reverse=True)
            sums = {
                longest + sum(subset)
                for n in range(len(others) + 1)
                for subset in combinations(others, n)
            }
            assert pattern <= remaining and pattern[longest]
            assert sum(pattern.elements()) == max(
                total for total in sums if total <= 40
            )
            remaining -= pattern
    assert not remaining


def test_uses_two_bins_where_best_fit_decreasing_needs_three():
    assert list(packing.plan_bins({5: 1, 4: 1, 3: 3, 2: 1}, 10)) == [
        ({5: 1, 3: 1, 2: 1}, 1),
        ({4: 1, 3: 2}, 1),
    ]


def test_search_count_does_not_grow_with_piece_count():
    n = 10**12
    plan = list(packing.plan_bins({5: 2 * n, 4: 2 * n, 3: 6 * n, 2: 2 * n}, 10))
    assert plan == [({5: 2}, n), ({4: 1, 3: 2}, 2 * n), ({3: 2, 2: 2}, n)]


def test_pieces_match_reference_tokenizer_and_fill_sequences(spark, corpus):
    rows, corpus_dir = corpus
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_TOKENIZER))
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    expected = []
    for (doc_id, _), encoding in zip(rows, encodings):
        ids = np.array([*encoding.ids, 1], "<u4")
        for piece, start in enumerate(range(0, len(ids), 4096)):
            chunk = ids[start : start + 4096]
            expected.append(
                (doc_id, piece, start, len(chunk), zlib.crc32(chunk.tobytes()))
            )

    packed = queries.packed_sequences(spark, corpus_dir).collect()
    assert to_multiset(piece[:5] for piece in packed) == to_multiset(expected)
    lengths = validate_sequence_lengths(packed)
    assert all(length <= 4096 for length in lengths)
    assert len(lengths) <= -(-sum(lengths) // 4096) + 1


def test_per_word_encoding_matches_full_text_encoding(spark):
    rng = random.Random(0)
    path = resolve_tokenizer_path(queries.WORD_TOKENIZER)
    fragments = [
        *"aZéßÿÉİΣ1'.,!?-   \n\xa0\x85\x1c\u0301🙂",
        "'ll",
        "the",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    docs_df = make_df(
        spark,
        [(doc_id, "".join(rng.choices(fragments, k=30))) for doc_id in range(3000)],
    )
    per_word, full_text = (
        packing.tokenize_into_pieces(docs_df, path, 16, 1, by_word).collect()
        for by_word in (True, False)
    )
    assert sorted(per_word) == sorted(full_text)
    with pytest.raises(ValueError, match="word by word"):
        packing.tokenize_into_pieces(
            docs_df, resolve_tokenizer_path(queries.BYTE_TOKENIZER), 16, 1, by_word=True
        )


def test_word_is_encoded_once_regardless_of_case_and_punctuation(monkeypatch):
    path = resolve_tokenizer_path(queries.WORD_TOKENIZER)
    encoder = packing._WordEncoder(path)
    encoded_parts = []
    encode_part = encoder.encode_part
    monkeypatch.setattr(
        encoder,
        "encode_part",
        lambda part: encoded_parts.append(part) or encode_part(part),
    )
    assert_encoding_matches_reference(
        encoder, path, ["lodge Lodge LODGE, (lodge) école-lodge"]
    )
    assert_encoding_matches_reference(
        encoder, path, ["École, ÉCOLE (Lodge-École)", "lodge,"]
    )
    assert sorted(encoded_parts) == ["(", ")", ",", "-", "lodge", "école"]


def test_all_latin1_character_pairs_match_reference_tokenizer():
    path = resolve_tokenizer_path(queries.WORD_TOKENIZER)
    encoder = packing._WordEncoder(path)
    characters = list(map(chr, range(0x100)))
    assert_encoding_matches_reference(
        encoder, path, [f"{a}{b} x{a}{b}y" for a, b in product(characters, repeat=2)]
    )
    assert_encoding_matches_reference(encoder, path, ["", " \n"])


def test_does_not_split_punctuation_that_tokenizer_keeps_within_words(tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_TOKENIZER))
    path = str(tmp_path / "tokenizer.json")
    word_splitter = pre_tokenizers.Split(
        Regex(r"[\w-]+|[^\w\s-]+"), "removed", invert=True
    )
    byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([word_splitter, byte_level])
    tokenizer.add_special_tokens(["[SEP]"])
    tokenizer.save(path)
    texts = [
        f"{punct}Well{punct}known{punct}. a[SEP]b [sep]" for punct in string.punctuation
    ]
    assert_encoding_matches_reference(packing._WordEncoder(path), path, texts)


def test_packs_input_dominated_by_one_duplicate_piece(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rows = [(3, "x", "x")] * 900 + [(1, "y", "y")] * 300
    pieces_df = spark.createDataFrame(rows, "length int, rank string, offset string")
    assert (
        validate_sequence_lengths(packing.pack_pieces(pieces_df, 10).collect())
        == [10] * 300
    )


def test_frequent_length_fills_many_bin_patterns(spark):
    lengths = [*range(51, 100), *[1] * sum(range(50)), *[1] * 700]
    packed = packing.pack_pieces(
        spark.createDataFrame(enumerate(lengths), "serial int, length int"), 100
    ).collect()
    assert sorted(piece[:2] for piece in packed) == list(enumerate(lengths))
    assert validate_sequence_lengths(packed) == [100] * 56


@pytest.mark.parametrize("length", [None, 0, 11])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        packing.pack_pieces(spark.createDataFrame([(length,), (2,)], "length int"), 10)


def test_documents_round_trip_through_packed_sequences(spark):
    path = resolve_tokenizer_path(queries.BYTE_TOKENIZER)
    rows = [(seed, make_document(seed, 1)) for seed in range(12)]
    pieces_df = packing.tokenize_into_pieces(
        make_df(spark, rows), path, 128, end_id=50256
    )
    tokenizer, decoded = Tokenizer.from_file(path), {}
    for sequence in packing.assemble_sequences(
        packing.pack_pieces(pieces_df, 128)
    ).collect():
        chunks = np.split(np.frombuffer(sequence.ids, "<u4"), sequence.offsets[1:])
        decoded |= {
            doc_id: tokenizer.decode(chunk.tolist(), False)
            for doc_id, chunk in zip(sequence.doc_ids, chunks)
        }
    assert decoded == {doc_id: text + "<|endoftext|>" for doc_id, text in rows}
