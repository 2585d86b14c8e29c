import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lodgebook.llm import pseudo_likelihood, queries
from lodgebook.llm.window_network import WindowNetwork
from tests.llm.corpus import to_multiset, make_df


def make_markov_text(rng: random.Random) -> str:
    """Generate text from a Markov chain with two successors per word, occasionally substituting a rare word."""
    words, state = [], rng.randrange(30)
    for _ in range(300):
        state = (3 * state + rng.choice([1, 2])) % 31
        words.append(
            f"w{state}" if rng.random() > 0.01 else f"rare{rng.randrange(400)}"
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = random.Random(0)
    return [make_markov_text(rng) for _ in range(3000)]


@pytest.fixture(scope="module")
def model(spark, texts) -> pseudo_likelihood.MaskedModel:
    return pseudo_likelihood.train(
        make_df(spark, list(enumerate(texts))), n_frequent=40
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = WindowNetwork(n_inputs=5, n_classes=3, width=2, n_hidden=4)
    weights = rng.normal(size=len(network.initial_weights(np.ones(3), 0)))
    windows = rng.integers(5, size=(4, 9))
    classes = rng.integers(3, size=9)

    def loss(params):
        return -network.log_probabilities(params, windows, classes).mean()

    numerical_grad = [
        (loss(weights + step) - loss(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(len(weights))
    ]
    assert network.gradient(weights, windows, classes) == pytest.approx(
        numerical_grad, abs=1e-7
    )


def test_held_out_text_has_lower_perplexity_than_shuffled_text(spark, model):
    rng = random.Random(1)
    text = make_markov_text(rng)
    shuffled = " ".join(rng.sample(text.split(), 300))
    scores_df = pseudo_likelihood.score(
        make_df(spark, [(0, text), (1, shuffled)]), model
    )
    original_perplexity, shuffled_perplexity = (
        row.pseudo_perplexity for row in sorted(scores_df.collect())
    )
    # A unigram model has a perplexity of about 33, and a model using only left context cannot go below 2.2.
    assert original_perplexity < 2 and shuffled_perplexity > 33


def test_scores_match_sum_of_token_log_probabilities(spark, model, texts):
    counts = Counter(" ".join(texts).split())
    lexicon = model.lexicon.value
    assert dict(model.word_counts.collect()) == counts

    def log_probability(word: str, window: list[int]) -> float:
        word_class = lexicon.classes[lexicon.ranks(pa.array([word]))]
        class_log_prob = model.network.log_probabilities(
            model.weights, np.array(window)[:, None], word_class
        )[0]
        return class_log_prob + math.log(
            counts.get(word, 1) / lexicon.class_counts[word_class[0]]
        )

    total = sum(
        math.exp(log_probability(word, [0, 70, 71, 0])) for word in [*counts, "unseen"]
    )
    assert total == pytest.approx(1, rel=1e-5)

    rows = [(0, texts[0]), (1, "W1 rare7 unseen\nrare7 w4"), (2, "w5"), (3, None)]
    for (_, text), actual in zip(
        rows,
        sorted(
            pseudo_likelihood.score(make_df(spark, rows).coalesce(1), model).collect()
        ),
    ):
        words = (text or "").lower().split()
        inputs = [
            0,
            0,
            *lexicon.inputs[lexicon.ranks(pa.array(words, pa.string()))],
            0,
            0,
        ]
        log_probs = [
            log_probability(word, inputs[i : i + 2] + inputs[i + 3 : i + 5])
            for i, word in enumerate(words)
        ]
        assert actual.pseudo_log_likelihood == pytest.approx(sum(log_probs), rel=1e-4)


def test_scores_every_row_without_truncation(spark, corpus):
    rows, corpus_dir = corpus
    scores = queries.pseudo_likelihood_scores(spark, corpus_dir).collect()
    assert to_multiset(row[:2] for row in scores) == to_multiset(
        (doc_id, len((text or "").encode().split())) for doc_id, text in rows
    )
    for row in scores:
        assert (
            1 < row.pseudo_perplexity < math.inf
            if row.n_tokens
            else row[2:] == (0, None)
        )
