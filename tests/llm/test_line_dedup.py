import random
from collections import defaultdict
from os.path import commonprefix

import pytest

from lodgebook.llm import line_dedup, queries, suffix_array
from tests.llm.corpus import to_multiset, make_df


@pytest.fixture(scope="module")
def suffixes() -> list[str]:
    """Return all suffixes, in position order, of sequences that share many substrings."""
    rng = random.Random(0)
    words = ["".join(rng.choices("aab", k=rng.randint(1, 16))) for _ in range(60)]
    return [
        word[start:]
        for word in [*words, "a" * 16, "ab" * 8, words[3], "c"]
        for start in range(len(word))
    ]


def test_suffix_array_lcp_and_matches_equal_brute_force(spark, fragment, suffixes):
    rows, start_by_end = [], {}
    for pos, suffix in enumerate(suffixes):
        rows.append(
            (
                pos,
                suffix[0],
                start_by_end.setdefault(pos + len(suffix), pos),
                pos + len(suffix),
            )
        )
    symbols_df = spark.createDataFrame(
        rows, "at bigint, symbol string, begin bigint, end bigint"
    )

    ranked_df = suffix_array.sort_suffixes(symbols_df)
    sorted_suffixes = sorted(suffixes)
    assert dict(ranked_df.select("at", "rank").collect()) == {
        pos: sorted_suffixes.index(text) for pos, text in enumerate(suffixes)
    }

    lcp_df = suffix_array.build_lcp_array(ranked_df)
    distinct = sorted(set(suffixes))
    expected = {
        sorted_suffixes.index(text): len(commonprefix([text, prev]))
        for prev, text in zip(["", *distinct], distinct)
    }
    assert dict(lcp_df.select("rank", "lcp").collect()) == expected

    fragment()
    matches = suffix_array.find_longest_previous_matches(ranked_df, lcp_df).collect()
    assert sorted(match.at for match in matches) == list(range(len(suffixes)))
    for match in matches:
        lengths = [
            len(commonprefix([suffixes[match.at], earlier]))
            for earlier in suffixes[: match.at]
        ]
        assert match.length == max(lengths, default=0)
        assert match.length == 0 or lengths[match.source] == match.length


def reference_dedup(texts: list[str | None]) -> list[str | None]:
    """Deduplicate by brute force, comparing the run starting at each line with those at its earlier occurrences."""
    seen, results = defaultdict(list), []
    for text in texts:
        lines = (text or "").split("\n")
        line_numbers = [
            line_no for line_no, line in enumerate(lines) if line.encode().strip()
        ]
        content, deleted = [lines[line_no] for line_no in line_numbers], set()
        for pos, line in enumerate(content):
            runs = (
                commonprefix([content[pos:], prev_content[start:]])
                for prev_content, start in seen[line]
            )
            longest_run = max(runs, key=len, default=[])
            if longest_run:
                deleted.update(
                    range(
                        line_numbers[pos], line_numbers[pos + len(longest_run) - 1] + 1
                    )
                )
            seen[line].append((content, pos))
        results.append(
            text
            and "\n".join(
                line for line_no, line in enumerate(lines) if line_no not in deleted
            )
        )
    return results


def test_deduplicated_lines_match_brute_force(spark, corpus):
    rows, corpus_dir = corpus
    ordered_docs_sql = "SELECT DISTINCT doc_id, text FROM {docs} ORDER BY doc_id NULLS LAST, xxhash64(text)"
    documents = list(
        map(
            tuple,
            spark.sql(
                ordered_docs_sql, docs=queries.read_table(spark, corpus_dir)
            ).collect(),
        )
    )
    cleaned = dict(zip(documents, reference_dedup([text for _, text in documents])))
    expected = [
        (
            doc_id,
            cleaned[doc_id, text],
            len((text or "").encode()) - len((cleaned[doc_id, text] or "").encode()),
        )
        for doc_id, text in rows
    ]
    assert to_multiset(
        row[:3] for row in queries.deduplicated_lines(spark, corpus_dir).collect()
    ) == to_multiset(expected)


def test_deduplicates_short_line_between_unique_lines(spark):
    docs_df = make_df(
        spark,
        [(doc_id, f"before {doc_id}\nfooter\nafter {doc_id}") for doc_id in range(5)],
    )
    actual_df = line_dedup.delete_repeated_runs(docs_df).select(
        "doc_id", "text", "deleted_runs"
    )
    deduplicated_rows = [
        (doc_id, f"before {doc_id}\nafter {doc_id}", [(1, 1)]) for doc_id in range(1, 5)
    ]
    assert sorted(actual_df.collect()) == [
        (0, "before 0\nfooter\nafter 0", []),
        *deduplicated_rows,
    ]


@pytest.mark.parametrize(
    "options, lone_lines",
    [({}, ("z", [(0, 0), (2, 2)])), ({"min_lines": 2}, ("b\nz\na", []))],
    ids=["all", "long"],
)
def test_deleted_runs_match_hand_computed_values(spark, options, lone_lines):
    passage = "long " * 20
    cases = {
        1: (f"a\nb\nc\n{passage}", f"a\nb\nc\n{passage}", []),
        2: ("x\na\n\nb\nc\ny\n", "x\ny\n", [(1, 4)]),
        3: ("b\nz\na", *lone_lines),
        4: (f"w\n{passage}", "w", [(1, 1)]),
        5: ("r\nr\nr\nr", "r", [(1, 3)]),
        6: ("a\nb\nz", "", [(0, 1), (1, 2)]),
    }
    docs_df = make_df(spark, [(doc_id, case[0]) for doc_id, case in cases.items()])
    actual = line_dedup.delete_repeated_runs(docs_df, **options).collect()
    assert {row.doc_id: (row.text, row.deleted_runs) for row in actual} == {
        key: case[1:] for key, case in cases.items()
    }
    assert {(row.lines, row.runs, row.doc, row["a.b c"]) for row in actual} == {
        ("lines", "runs", "doc", "dotted")
    }


def test_repeated_run_references_earlier_occurrence(spark):
    docs_df = make_df(spark, [(1, "intro\na\nb\nc"), (2, "a\nb\nc"), (3, "b\nc")])
    runs_df = line_dedup.find_repeated_runs(docs_df, min_lines=3).drop(
        "id_order", "text_hash"
    )
    assert runs_df.collect() == [(2, 0, 2, 3, 3, 1, 1)]
