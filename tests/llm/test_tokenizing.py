"""Test the pre-tokenizer, token counter and BPE codec against the ``tokenizers`` library."""

import hashlib
import random
import sys

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lodgebook.llm import batches, bpe, queries, token_counts
from lodgebook.llm.vocabulary import ByteLevelVocabulary, resolve_tokenizer_path
from tests.llm.corpus import to_multiset, make_df, make_document

TOKENIZER_PATH = resolve_tokenizer_path(queries.BYTE_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
VOCABULARY = ByteLevelVocabulary.load(TOKENIZER_PATH)
ENCODER = bpe.Encoder(VOCABULARY)
DECODER = bpe.Decoder(VOCABULARY)
COUNTER = token_counts.TokenCounter(VOCABULARY)

FRAGMENTS = [
    *"'''   \n\t\xa0\x85\x1csrvelltmdS1٣.é🙂",
    "<|endoftext|>",
    "<|",
    "ing",
    "the",
    "aa",
    "==",
    "00",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join) | st.text(),
    min_size=1,
    max_size=8,
)


def reference_token_ids(texts):
    return [
        encoded.ids
        for encoded in REFERENCE_TOKENIZER.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def assert_matches_reference(
    texts, chunk_bytes=token_counts.CHUNK_BYTES, block_size=batches.BLOCK_SIZE
):
    expected = reference_token_ids(texts)
    assert ENCODER(pa.array(texts), block_size).to_pylist() == expected
    assert COUNTER.count(pa.array(texts), chunk_bytes, block_size).tolist() == list(
        map(len, expected)
    )


@settings(max_examples=500, deadline=None)
@given(TEXTS, st.sampled_from([1, 2, 5, 32]))
def test_matches_reference_for_any_chunk_size(texts, chunk_bytes):
    assert_matches_reference(texts, chunk_bytes)


@settings(max_examples=500, deadline=None)
@given(TEXTS, st.integers(1, 9))
def test_matches_reference_for_any_block_size(texts, block_size):
    assert_matches_reference(texts, block_size=block_size)


def test_long_text_is_split_losslessly_into_bounded_batches():
    texts = ["", make_document(1, n_lines=100) * 1500, "end"]
    block_batches, n_blocks = batches.split_into_blocks(pa.array(texts))
    assert max(blocks.nbytes for blocks in block_batches) < len(texts[1]) / 2
    assert (
        list(
            map(
                "".join,
                batches.segments_to_lists(
                    pa.concat_arrays(block_batches), n_blocks
                ).to_pylist(),
            )
        )
        == texts
    )


def test_matches_reference_across_unicode_range():
    characters = [
        chr(code_point)
        for code_point in range(0, sys.maxunicode, 23)
        if not 0xD800 <= code_point < 0xE000
    ]
    assert_matches_reference(
        [f"a{character}1{character}  {character}'s" for character in characters]
    )


def test_matches_reference_for_randomly_concatenated_tokens():
    rng = random.Random(0)
    tokens = [
        token_bytes.decode(errors="ignore").strip()
        for token_bytes in VOCABULARY.spellings
    ]
    assert_matches_reference(["".join(rng.choices(tokens, k=6)) for _ in range(5000)])


@pytest.mark.parametrize("unit", ["a", "ab", "-", "=", " ", "\n", "0", "ÃÂ", "数据"])
def test_matches_reference_for_long_pretokens(unit):
    assert_matches_reference([unit * 30_001, "q" + unit * 257])


def test_cache_eviction_does_not_change_results(monkeypatch):
    monkeypatch.setattr(token_counts, "TRANSITIONS_KEPT", 10)
    monkeypatch.setattr(batches, "MEMO_ENTRIES", 10)
    for seed in range(3):
        assert_matches_reference([make_document(seed)])


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_250, 50_260), max_size=12))
def test_decoder_matches_reference_for_any_ids(ids):
    decoded = DECODER(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False)
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelVocabulary.load(resolve_tokenizer_path(queries.WORD_TOKENIZER))


def test_document_token_counts_match_reference(spark, corpus):
    rows, folder = corpus
    counts = map(len, reference_token_ids([text for _, text in rows]))
    expected = [
        (doc_id, len((text or "").encode()), n, n > 1024)
        for (doc_id, text), n in zip(rows, counts)
    ]
    assert to_multiset(
        queries.document_token_counts(spark, folder).collect()
    ) == to_multiset(expected)


def test_bpe_round_trips_match_reference(spark, corpus):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    rows, folder = corpus
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text or ""))
        for (doc_id, text), ids in zip(
            rows, reference_token_ids([text for _, text in rows])
        )
    ]
    assert to_multiset(queries.bpe_round_trips(spark, folder).collect()) == to_multiset(
        expected
    )


def test_decode_restores_text_and_skips_invalid_ids(spark):
    encoded_df = bpe.encode(
        make_df(spark, [(1, "naïve <|endoftext|>🙂"), (2, None)]), TOKENIZER_PATH
    )
    invalid_ids_df = spark.createDataFrame(
        [(3, None), (4, [None, -5, 64, 99_999])], "doc_id bigint, ids array<int>"
    )
    assert dict(
        bpe.decode(encoded_df.union(invalid_ids_df), TOKENIZER_PATH).collect()
    ) == {1: "naïve <|endoftext|>🙂", 2: "", 3: "", 4: "a"}
