import random
import re
from collections import Counter

import duckdb
import pytest

from lodgebook.llm import quality, quality_sql, queries
from tests.llm.corpus import to_multiset, make_df, make_document


def test_base_metrics_match_reference_sql(spark, corpus):
    _, corpus_dir = corpus
    verdicts = queries.quality_verdicts(spark, corpus_dir).collect()
    with duckdb.connect() as conn:
        conn.read_parquet(f"{corpus_dir}/documents.parquet/*.parquet").select(
            "doc_id, text"
        ).create_view("documents")
        assert to_multiset(row[:7] for row in verdicts) == to_multiset(
            conn.sql(quality_sql.BASE_METRICS_SQL).fetchall()
        )
    assert all(
        row.kept == (not row.base_failed and row.good_probability >= 0.5)
        for row in verdicts
    )


def test_metrics_match_hand_computed_values(spark):
    rows = [
        (1, "a b c d\na b c d\n \n \nx🙂 #<\x0ba b"),
        (2, "go go go go"),
        (3, "go go go"),
        (4, None),
    ]
    columns = [
        "doc.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    actual = (
        quality.assess_quality(make_df(spark, rows)).verdicts.select(*columns).collect()
    )
    assert sorted(actual) == [
        (1, 12, 14, 2, 1, 8),
        (2, 4, 8, 0, 0, 4),
        (3, 3, 6, 0, 0, 0),
        (4, 0, 0, 0, 0, 0),
    ]


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = random.Random(0)
    accuracies = (0.95, 0.85, 0.7, 0.6, 0.9)
    vote_counts = Counter()
    for _ in range(30_000):
        label = 1 if rng.random() < 0.7 else -1
        vote_counts[
            tuple(
                (rng.random() < 0.7) * (label if rng.random() < accuracy else -label)
                for accuracy in accuracies
            )
        ] += 1
    model = quality.fit_label_model(vote_counts, len(accuracies))
    assert (model.good_share, *model.accuracies) == pytest.approx(
        (0.7, *accuracies), abs=0.02
    )
    assert model.posterior((1, 0, -1, -1, 0)) > 0.5 > model.posterior((-1, 0, 1, 1, 0))


def test_verdicts_agree_with_held_out_labels(spark, sample_dir):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    labelled_df = queries.quality_verdicts(spark, sample_dir).join(labels_df, "doc_id")
    confusion_matrix = to_multiset(
        labelled_df.where("NOT base_failed").select("quality", "kept").collect()
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


def test_keeps_all_clean_documents_despite_one_negative_vote(spark):
    unpunctuated = make_document(99).replace(".", "")
    docs_df = make_df(
        spark,
        [
            *((seed, make_document(seed)) for seed in range(40)),
            (None, unpunctuated),
            (None, unpunctuated),
        ],
    )
    assert (
        quality.assess_quality(docs_df)
        .verdicts.where("array_contains(votes, -1)")
        .count()
        == 2
    )
    filtered_df = quality.filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert to_multiset(filtered_df.collect()) == to_multiset(docs_df.collect())


def test_plan_has_no_python_udfs_shuffles_or_explodes(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(quality, "stage", lambda df: df)
    plan = (
        queries.quality_verdicts(spark, sample_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|Arrow|Pandas|Exchange|Generate", plan)
