"""Synthetic test documents and pure-Python helpers for checking results."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc row size shard slot node label fingerprint component_id serial words lines votes kept n_words n_tokens ids "
    "length offset rank runs rest at id_order text_hash deleted_runs n_rows digest payload vector point"
).split()

_SYLLABLES = "ba de ki lo mu na pe ri so tu ve wa xi yo zu".split()
_STOP_WORDS = "the of and to in is".split()


def make_sentence(rng: random.Random, n_words: int = 12) -> str:
    words = [
        (
            rng.choice(_STOP_WORDS)
            if i % 4 == 1
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for i in range(n_words)
    ]
    return " ".join(words).capitalize() + "."


def make_document(seed: int, n_lines: int = 8) -> str:
    rng = random.Random(seed)
    return "\n".join(make_sentence(rng) for _ in range(n_lines))


EDGE_CASE_ROWS = [
    (1, make_document(1)),
    (2, None),
    (3, ""),
    (4, " \t\n\x0b\x0c\r "),
    (5, "One"),
    (6, "Two WORDS"),
    (7, make_document(1)),
    (8, make_document(2)),
    (8, make_document(2)),
    (8, make_document(3)),
    (None, make_document(4)),
    (None, None),
    (
        -(2**63),
        "ÉCOLE école İ ΣΑΣ 数据\xa0集\u2028x\x85y 🙂🙂 \x00 it's we'll 12,345.6 a<|endoftext|> b\r\n\r\n",
    ),
    (2**63 - 1, "a b c a b c a b c #$% <b> | \nsame\nsame\n\n\nsame\n"),
    (9, make_document(5, n_lines=4000)),
    (10, "x" * 20_001),
]


def make_df(
    spark: SparkSession,
    rows: Sequence[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns whose names conflict with internal ones or need quoting."""
    base_df = spark.createDataFrame(spark.sparkContext.parallelize(rows, 3), schema)
    return base_df.selectExpr(
        "*",
        *(f"'{name}' AS {name}" for name in CONFLICTING_COLUMNS),
        "'dotted' AS `a.b c`",
    )


def to_multiset(rows: Iterable[Sequence]) -> Counter:
    return Counter(map(tuple, rows))


def label_components(n_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Return the root of each node's connected component, using union-find."""
    parent = list(range(n_nodes))

    def find(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for src, dst in edges:
        parent[find(src)] = find(dst)
    return [find(node) for node in range(n_nodes)]


def min_component_ids(
    ids: Sequence[int | None], labels: Sequence[int]
) -> list[int | None]:
    """Return the minimum non-null ID in each row's component."""
    min_ids: dict[int, int] = {}
    for row_id, label in zip(ids, labels):
        if row_id is not None:
            min_ids[label] = min(row_id, min_ids.get(label, row_id))
    return [min_ids.get(label) for label in labels]
