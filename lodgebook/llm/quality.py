"""Quality filtering by weak supervision, in built-in expressions only.

Each rule votes for a document, against it, or abstains. How often a rule is right is unknown, and is estimated without
labels from how the rules agree, by expectation-maximisation (Dawid and Skene, 1979; Ratner et al., "Data programming",
2016). A document is kept on its posterior probability of being good, so one rule alone need not reject it.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lodgebook.operators.grouping import alias_expressions
from lodgebook.sources.scratch import stage

MIN_WORDS = 50
MAX_RULES = 12

# The commonest function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is that it for with as was on be by "
    "der die das und zu den von ist mit nicht ein für "
    "le la les de des et un une du que pour dans "
    "el los las y en del por con se"
).split()

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
# A word ends plainly in a letter or digit, or in one of those and a single punctuation mark.
_ODD_ENDING_PATTERN = r"[^\p{L}\s\p{M}\p{N}](?!\S)(?<![\p{L}\p{M}\p{N}]\p{P})"


@dataclass(frozen=True)
class Rule:
    """SQL conditions on the measures. The rule votes against if ``bad`` holds, else in favour if ``good`` holds."""

    name: str
    bad: str = "false"
    good: str = "false"

    @property
    def vote(self) -> str:
        """SQL for -1, 1, or 0 to abstain."""
        return f"CASE WHEN n_words = 0 THEN 0 WHEN {self.bad} THEN -1 WHEN {self.good} THEN 1 ELSE 0 END"


RULES = (
    Rule("symbols", bad="n_symbols > 0.1 * n_words"),
    Rule("capitals", bad="n_capitals > 0.4 * word_chars"),
    Rule("word_length", bad="word_chars < 2.5 * n_words OR word_chars > 12 * n_words"),
    Rule("repeated_lines", bad="n_dup_lines > 0.3 * n_lines"),
    Rule("repeated_phrases", bad="n_repeat_words > 0.3 * n_words"),
    Rule(
        "letters",
        bad="n_non_letters > 0.2 * word_chars",
        good="n_non_letters < 0.08 * word_chars",
    ),
    Rule(
        "plain_words",
        bad="n_odd_words > 0.3 * n_words",
        good="n_odd_words < 0.1 * n_words",
    ),
    Rule(
        "stop_words",
        bad="n_stop_words < 0.02 * n_words",
        good="n_stop_words / n_words BETWEEN 0.08 AND 0.6",
    ),
    Rule("line_endings", bad="n_ended_lines < 0.2 * n_lines"),
)


def _count_characters(others: str) -> str:
    """SQL for the number of characters outside a class. Removing whole runs is far cheaper than matching each."""
    return f"length(regexp_replace(text, r'[{others}]+', ''))"


def _filter_adjacent_duplicates(ordered: str, key: str) -> str:
    """SQL for the elements of a sorted array that share their ``key``, a template, with another."""
    own, previous, following = (
        key.format(item)
        for item in ("x", f"get({ordered}, i - 1)", f"get({ordered}, i + 1)")
    )
    return f"filter({ordered}, (x, i) -> {own} = {previous} OR {own} = {following})"


def _compute_text_metrics(rows: DataFrame) -> DataFrame:
    """The measures of ``text``, beside the column ``doc``.

    Repeated 3-word windows are found by sorting, so time is ``n log n`` in a text's words. The sort runs on plain
    integers, each half a hash and half a position; only windows that share a hash are then compared by their words.
    """
    hashed = "shiftleft(xxhash64(word, words[i + 1], words[i + 2]), 32) + i"
    position = f"int(x & {2**32 - 1})"
    spelled = f"struct(concat_ws(' ', slice(words, {position} + 1, 3)) AS phrase, {position} AS at)"
    derived = (
        {
            "words": f"array_remove(split(text, r'[{_WHITESPACE_CHARS}]'), '')",
            "lines": rf"filter(split(text, '\n'), line -> line RLIKE r'[^{_WHITESPACE_CHARS}]')",
        },
        {
            "hashes": f"sort_array(transform(slice(words, 1, greatest(size(words) - 2, 0)), (word, i) -> {hashed}))"
        },
        {
            "suspects": f"sort_array(transform({_filter_adjacent_duplicates('hashes', 'shiftright({}, 32)')}, x -> {spelled}))"
        },
        {"repeats": _filter_adjacent_duplicates("suspects", "{}.phrase")},
    )
    for columns in derived:
        rows = rows.selectExpr("*", *alias_expressions(columns))

    stop_words = ", ".join(f"'{word}'" for word in STOP_WORDS)
    measures = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": _count_characters("^#*$%&|<>"),
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": "size(array_distinct(flatten(transform(repeats, x -> array(x.at, x.at + 1, x.at + 2)))))",
        "n_lines": "size(lines)",
        "n_ended_lines": r"""size(filter(lines, line -> right(line, 3) RLIKE r'[.!?"”»。]\s*$'))""",
        "n_capitals": _count_characters(r"^\p{Lu}"),
        "n_non_letters": _count_characters(rf"\p{{L}}{_WHITESPACE_CHARS}\p{{M}}"),
        "n_odd_words": f"regexp_count(text, r'{_ODD_ENDING_PATTERN}')",
        "n_stop_words": f"size(filter(words, word -> word IN ({stop_words})))",
    }
    return rows.selectExpr(
        "doc", *(f"bigint({count}) AS {name}" for name, count in measures.items())
    )


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))


@dataclass(frozen=True)
class LabelModel:
    """The share of good documents, and for each rule the probability that a vote of it is right."""

    good_share: float
    accuracies: tuple[float, ...]

    def posterior(self, votes: Sequence[int]) -> float:
        """The probability that a document with these votes is good."""
        evidence = sum(
            vote * _log_odds(accuracy)
            for vote, accuracy in zip(votes, self.accuracies)
            if vote
        )
        return 1 / (1 + math.exp(-_log_odds(self.good_share) - evidence))

    def posterior_sql(self) -> str:
        """The same as SQL on the column ``votes``."""
        evidence = (
            f"votes[{rule}] * {_log_odds(accuracy)!r}D"
            for rule, accuracy in enumerate(self.accuracies)
        )
        return f"1 / (1 + exp(-({_log_odds(self.good_share)!r}D + {' + '.join(evidence)})))"


def fit_label_model(
    patterns: Mapping[tuple[int, ...], int],
    n_rules: int,
    prior: float = 0.8,
    prior_weight: float = 10,
    max_steps: int = 200,
) -> LabelModel:
    """Fit a model to the number of documents with each pattern of votes.

    Every estimate starts at ``prior``, which also counts as ``prior_weight`` documents. That settles which class is the
    good one, and keeps rules that seldom vote from becoming certain. No rule is taken to be worse than chance.
    """

    def estimate(right: float, total: float) -> float:
        return (right + prior * prior_weight) / (total + prior_weight)

    counted = sorted(patterns.items())
    n_votes = [
        sum(count for votes, count in counted if votes[rule]) for rule in range(n_rules)
    ]
    model = LabelModel(prior, (prior,) * n_rules)
    for _ in range(max_steps):
        n_good, n_right = 0.0, [0.0] * n_rules
        for votes, count in counted:
            good = count * model.posterior(votes)
            n_good += good
            for rule, vote in enumerate(votes):
                if vote:
                    n_right[rule] += good if vote > 0 else count - good
        accuracies = tuple(
            max(0.5, estimate(right, total)) for right, total in zip(n_right, n_votes)
        )
        before = model
        model = LabelModel(estimate(n_good, sum(patterns.values())), accuracies)
        if (
            math.dist(
                (before.good_share, *before.accuracies),
                (model.good_share, *model.accuracies),
            )
            < 1e-9
        ):
            break
    return model


@dataclass(frozen=True)
class Assessment:
    """A fitted ``model``, and its ``verdicts``: one row per document."""

    model: LabelModel
    verdicts: DataFrame


def assess_quality(
    docs: DataFrame,
    carry: Sequence[str] = ("doc_id",),
    rules: Sequence[Rule] = RULES,
    min_probability: float = 0.5,
) -> Assessment:
    """Measure every row, fit the rules' accuracies to all rows, and judge each. No text is shuffled.

    A verdict has the columns named in ``carry`` as the struct ``doc``, the measures, the rules' ``votes``,
    ``good_probability``, ``base_failed`` and ``kept``. A text fails at base, whatever its votes, if it has fewer than
    ``MIN_WORDS`` words or over half of them lie in repeated 3-word windows. Any other is kept from ``min_probability``
    on. Null and empty texts measure 0 throughout, get no votes and fail at base. Repeated rows count and are judged
    each. An empty table gives no verdicts and the prior as its model.

    Only the counts of vote patterns are collected, at most ``3 ** MAX_RULES`` of them.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"Give between 1 and {MAX_RULES} rules")
    texts = docs.selectExpr(
        f"struct({', '.join(carry)}) AS doc", "coalesce(text, '') AS text"
    )
    voted = stage(_compute_text_metrics(texts)).selectExpr(
        "*", f"array({', '.join(rule.vote for rule in rules)}) AS votes"
    )
    patterns = {
        tuple(votes): count for votes, count in voted.groupBy("votes").count().collect()
    }
    model = fit_label_model(patterns, len(rules))
    verdicts = voted.selectExpr(
        "*",
        f"{model.posterior_sql()} AS good_probability",
        f"n_words < {MIN_WORDS} OR 2 * n_repeat_words > n_words AS base_failed",
    ).selectExpr(
        "*", f"NOT base_failed AND good_probability >= {min_probability} AS kept"
    )
    return Assessment(model, verdicts)


def filter_by_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """The rows that ``assess`` keeps, with all their columns as they were."""
    return (
        assess_quality(docs, ["*"], rules, min_probability)
        .verdicts.filter("kept")
        .select("doc.*")
    )
