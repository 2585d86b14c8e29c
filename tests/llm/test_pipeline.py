import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from lodgebook.llm import queries
from lodgebook.llm.vocabulary import resolve_tokenizer_path
from lodgebook.sources.scratch import stage
from tests.llm.corpus import make_df, make_document


def test_each_stage_processes_previous_stage_output(spark):
    long_text = make_document(1, n_lines=300).replace("\n", " ")
    footer = make_document(2, n_lines=2)
    texts = {
        1: long_text,
        2: f"{make_document(3)}\n{footer}",
        3: f"{make_document(4)}\n{footer}",
        4: f"{make_document(3)}\n{footer}",
        5: long_text + " Appended.",
        # Synthetic low-quality documents.
        6: make_document(5).replace(" ", "### "),
        7: "Too short.",
        8: None,
    }
    rows = [(doc_id, text, len(text or "")) for doc_id, text in texts.items()]
    docs_df = make_df(
        spark, [*rows, rows[0]], "doc_id bigint, text string, n_chars bigint"
    )

    results = [docs_df]
    for _, transform in corpus_pipeline.STAGES:
        results.append(stage(transform(spark, results[-1], "")))
    assert all(df.dtypes == docs_df.dtypes for df in results[:-1])
    filtered, line_deduped, doc_deduped, packed = (
        sorted(df.collect()) for df in results[1:]
    )
    assert [row.doc_id for row in filtered] == [1, 1, 2, 3, 4, 5]
    assert [row.doc_id for row in line_deduped] == [1, 1, 2, 3, 5]
    assert [row[:3] for row in doc_deduped] == [
        *rows[:2],
        (3, make_document(4), len(make_document(4))),
    ]
    assert {row.doc_id for row in packed} == {1, 2, 3}

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_TOKENIZER))
    expected = [
        token
        for row in doc_deduped
        for token in (*tokenizer.encode(row.text, add_special_tokens=False).ids, 1)
    ]
    assert (
        np.frombuffer(b"".join(piece.ids for piece in packed), "<u4").tolist()
        == expected
    )


def test_end_to_end_run_packs_most_documents(spark, corpus):
    rows, corpus_dir = corpus
    packed_df = corpus_pipeline.run(spark, corpus_dir)
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    ]
    assert 0.6 * len(rows) <= packed_df.filter("piece = 0").count() <= 0.85 * len(rows)
