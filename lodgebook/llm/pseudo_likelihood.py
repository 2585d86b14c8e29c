"""Score documents by masked pseudo-likelihood (Besag, 1975; Salazar et al., ACL 2020).

Each token is masked in turn and predicted from its left and right context, and the log-probabilities are summed.
Text is tokenized on ASCII whitespace, with A to Z lowercased. The prediction is factored by frequency class
(Goodman, 2001): a window network predicts the class, and corpus counts give the word's probability within it. This
keeps the softmax small while giving every corpus word its own probability. Counts of frequent words are broadcast;
the remaining counts stay in a DataFrame and are joined.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from lodgebook.llm.batches import (
    SANITIZED_TEXT_SQL,
    segments_to_lists,
    map_texts,
    split_words,
    steps,
    sum_segments,
)
from lodgebook.llm.frames import broadcast_object
from lodgebook.llm.window_network import Adagrad, WindowNetwork
from lodgebook.operators.grouping import aggregate
from lodgebook.sources.scratch import stage

MAX_FREQUENT_WORDS = 1 << 18
N_EMBEDDED_WORDS = 4096
N_CLASSES = 64
_MAX_FREQUENT_WORD_LENGTH = 64
_TOKENS_PER_BATCH = 2048


def _split_lowercase_words(texts: pa.Array) -> pa.ListArray:
    return split_words(pc.ascii_lower(texts))


class Lexicon:
    """Ranks and frequency classes of the frequent words. All rare words share one extra rank and the last class."""

    def __init__(self, words: Sequence[str], counts: np.ndarray, n_tokens: int) -> None:
        self._ranks = {word: rank for rank, word in enumerate(words)}
        self.rare = len(words)
        # Add a pseudocount to reserve probability mass for out-of-vocabulary words.
        self.rare_tokens = n_tokens - int(counts.sum()) + 1

        # Fill each class with words until it covers an equal share of the remaining tokens.
        self.classes = np.full(len(words) + 1, N_CLASSES - 1)
        start = 0
        for class_id in range(min(N_CLASSES - 1, len(words))):
            cumulative_counts = np.cumsum(counts[start:])
            stop = (
                start
                + np.searchsorted(
                    cumulative_counts,
                    cumulative_counts[-1] / (N_CLASSES - 1 - class_id),
                )
                + 1
            )
            self.classes[start:stop], start = class_id, stop

        token_counts = np.append(counts, self.rare_tokens)
        self.class_counts = np.bincount(self.classes, token_counts, N_CLASSES)
        self.log_shares = np.log(token_counts / self.class_counts[self.classes])
        # Context words without their own embedding are represented by their class. Input 0 pads text boundaries.
        ranks = np.arange(len(words) + 1)
        self.inputs = 1 + np.where(
            ranks < min(N_EMBEDDED_WORDS, self.rare), N_CLASSES + ranks, self.classes
        )

    def ranks(self, words: pa.Array) -> np.ndarray:
        """Return the frequency rank of each word."""
        encoded = words.dictionary_encode()
        get_rank = self._ranks.get
        rare_rank = self.rare
        dictionary_ranks = [
            get_rank(word, rare_rank)
            for word in encoded.dictionary.to_numpy(zero_copy_only=False)
        ]
        return np.array(dictionary_ranks, np.int64)[encoded.indices.to_numpy()]


class _MaskedTokens:
    """Tokens and their context windows for a batch of texts. Windows never cross text boundaries."""

    def __init__(self, texts: pa.Array, lexicon: Lexicon, radius: int) -> None:
        words = _split_lowercase_words(texts)
        self.words = words.flatten()
        self.sizes = words.value_lengths().to_numpy().astype(np.int64)
        self.ranks = lexicon.ranks(self.words)
        self._classes = lexicon.classes[self.ranks]
        self._places = np.arange(len(self.ranks)) + radius * np.repeat(
            np.arange(len(texts)) + 1, self.sizes
        )
        self._inputs = np.zeros(len(self.ranks) + radius * (len(texts) + 1), np.int64)
        self._inputs[self._places] = lexicon.inputs[self.ranks]
        self._around = np.r_[-radius:0, 1 : radius + 1][:, None]

    def batches(self) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield (token slice, windows, classes) mini-batches covering all tokens, each strided across all texts."""
        stride = -(-len(self.ranks) // _TOKENS_PER_BATCH)
        for offset in range(stride):
            token_slice = slice(offset, None, stride)
            yield token_slice, self._inputs[
                self._places[token_slice] + self._around
            ], self._classes[token_slice]


@dataclass(frozen=True)
class MaskedModel:
    """A trained masked language model. ``word_counts`` holds ``word`` and ``n`` for every word in the corpus."""

    word_counts: DataFrame
    lexicon: Broadcast[Lexicon]
    network: WindowNetwork
    weights: np.ndarray


def _count_words(texts: DataFrame) -> DataFrame:
    def count_per_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in steps(batches, "text"):
            yield pa.record_batch(
                _split_lowercase_words(chunk["text"])
                .flatten()
                .value_counts()
                .flatten(),
                names=["word", "n"],
            )

    return aggregate(
        texts.mapInArrow(count_per_chunk, "word string, n bigint"), ["word"], n="sum(n)"
    )


def _build_lexicon(word_counts: DataFrame, n_frequent: int) -> Lexicon:
    """Build a lexicon of up to ``n_frequent`` most frequent words, using a cutoff from the histogram of counts.

    A corpus of ``t`` tokens has fewer than ``sqrt(2 t)`` distinct counts, and only the top ``n_frequent`` are collected.
    """
    short_words = word_counts.filter(
        f"octet_length(word) <= {_MAX_FREQUENT_WORD_LENGTH}"
    )
    histogram = (
        short_words.groupBy("n")
        .count()
        .orderBy("n", ascending=False)
        .limit(n_frequent)
        .toArrow()
    )
    top_counts = histogram["n"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) <= n_frequent
    ]
    frequent_words = short_words.filter(
        f"n >= {top_counts[-1]}" if len(top_counts) else "false"
    ).toArrow()
    frequent_words = frequent_words.sort_by(
        [("n", "descending"), ("word", "ascending")]
    )
    n_tokens = word_counts.selectExpr("coalesce(sum(n), 0)").first()[0]
    return Lexicon(
        frequent_words["word"].to_pylist(), frequent_words["n"].to_numpy(), n_tokens
    )


def _run_parallel_sgd(
    texts: DataFrame,
    lexicon: Broadcast[Lexicon],
    network: WindowNetwork,
    weights: np.ndarray,
    learning_rate: float,
) -> np.ndarray:
    """Train on each partition and average the resulting models, weighted by token count (Zinkevich et al., 2010)."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        optimizer = Adagrad(weights, learning_rate)
        n_tokens = 0
        for chunk in steps(batches, "text"):
            for _, windows, classes in _MaskedTokens(
                chunk["text"], lexicon.value, network.reach
            ).batches():
                optimizer.step(network.gradient(optimizer.weights, windows, classes))
                n_tokens += len(classes)
        if n_tokens:
            yield pa.record_batch(
                {
                    "n": [n_tokens],
                    "weights": segments_to_lists(
                        optimizer.weights, np.array([len(weights)])
                    ),
                }
            )

    # Repartition first so that weights from several tasks are partially aggregated before the exploded rows are shuffled.
    partition_weights = texts.mapInArrow(
        train_partition, "n bigint, weights array<float>"
    )
    repartitioned = partition_weights.repartition(
        texts.sparkSession.sparkContext.defaultParallelism
    )
    exploded = repartitioned.selectExpr("n", "posexplode(weights) AS (place, weight)")
    averaged = aggregate(
        exploded, ["place"], weight="float(sum(n * double(weight)) / sum(n))"
    ).toArrow()
    return averaged.sort_by("place")["weight"].to_numpy() if len(averaged) else weights


def train(
    docs: DataFrame,
    epochs: int = 1,
    n_syncs: int = 3,
    learning_rate: float = 0.1,
    n_frequent: int = MAX_FREQUENT_WORDS,
    seed: int = 0,
) -> MaskedModel:
    """Count all words and train a masked language model on every token once per epoch.

    Each epoch processes the corpus in ``n_syncs`` splits and averages the tasks' weights after each, so the result
    depends slightly on input partitioning. Duplicate rows are counted separately. If the corpus has no words, the
    model keeps its initial weights.
    """
    texts = docs.selectExpr(SANITIZED_TEXT_SQL)
    word_counts = stage(_count_words(texts))
    lexicon = _build_lexicon(word_counts, n_frequent)
    broadcast_lexicon = broadcast_object(docs.sparkSession, lexicon)
    network = WindowNetwork(int(lexicon.inputs.max()) + 1, N_CLASSES)
    weights = network.initial_weights(lexicon.class_counts, seed)
    for round_idx in range(epochs * n_syncs):
        epoch, split = divmod(round_idx, n_syncs)
        subset = docs.filter(
            f"pmod(xxhash64({seed + epoch}, doc_id, text), {n_syncs}) = {split}"
        ).selectExpr(SANITIZED_TEXT_SQL)
        weights = _run_parallel_sgd(
            subset,
            broadcast_lexicon,
            network,
            weights,
            learning_rate / (round_idx + 1) ** 0.5,
        )
    return MaskedModel(word_counts, broadcast_lexicon, network, weights)


def score(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``pseudo_log_likelihood`` (natural log) and ``pseudo_perplexity`` for each row.

    Out-of-vocabulary words get the probability of a rare word seen once. Null or blank text has no tokens, a
    log-likelihood of 0 and a null perplexity. Rows with null or duplicate ids are scored separately, other columns are
    ignored, and empty input returns an empty result.
    """
    broadcast_lexicon = model.lexicon
    network = model.network
    weights = model.weights

    def predict(texts: pa.Array) -> dict[str, object]:
        lexicon = broadcast_lexicon.value
        masked = _MaskedTokens(texts, lexicon, network.reach)
        log_probabilities = lexicon.log_shares[masked.ranks]
        for token_slice, windows, classes in masked.batches():
            log_probabilities[token_slice] += network.log_probabilities(
                weights, windows, classes
            )
        is_rare = masked.ranks == lexicon.rare
        return {
            "n_tokens": masked.sizes,
            "partial": sum_segments(log_probabilities, masked.sizes),
            "rare": segments_to_lists(
                masked.words.filter(is_rare),
                sum_segments(is_rare.astype(np.int64), masked.sizes),
            ),
        }

    predictions = map_texts(
        docs, predict, "n_tokens bigint, partial double, rare array<string>"
    )
    partial_scores = stage(
        predictions.selectExpr("*", "monotonically_increasing_id() AS serial")
    )
    rare_words = partial_scores.selectExpr("serial", "explode(rare) AS word").join(
        model.word_counts, "word", "left"
    )
    rare_scores = aggregate(
        rare_words,
        ["serial"],
        rest=f"sum(ln(coalesce(n, 1) / {broadcast_lexicon.value.rare_tokens}))",
    )
    return (
        partial_scores.join(rare_scores, "serial", "left")
        .selectExpr(
            "doc_id", "n_tokens", "partial + coalesce(rest, 0) AS pseudo_log_likelihood"
        )
        .selectExpr(
            "*",
            "exp(try_divide(-pseudo_log_likelihood, n_tokens)) AS pseudo_perplexity",
        )
    )
