from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from lodgebook.llm import batches
from lodgebook.llm.frames import with_group_rank, with_running_total


def test_running_total_of_skewed_group_spans_batches_and_partitions(spark, fragment):
    fragment()
    rows = [
        (position, 5 if position % 3 else position % 7 - 2, position % 4)
        for position in range(600)
    ]
    expected, totals = {}, Counter()
    for position, group, weight in rows:
        expected[position] = totals[group]
        totals[group] += weight

    input_df = spark.createDataFrame(rows[::-1], "place int, grp int, weight int")
    totals_df = with_running_total(
        input_df, "total", ["place"], group="grp", weight="weight"
    )
    assert {row.place: row.total for row in totals_df.collect()} == expected
    assert len(totals_df.inputFiles()) == 8


def test_group_rank_distributes_hot_key_across_partitions(spark, fragment):
    fragment()
    tied_rows = [(1, "m", 0)] * 400
    other_rows = [(i % 3, "amz"[i % 7 % 3], i % 2) for i in range(200)]
    rows = [(position, *row) for position, row in enumerate(tied_rows + other_rows)]
    expected = {
        row[0]: sum(other[1] == row[1] and other[2:] < row[2:] for other in rows)
        for row in rows
    }

    input_df = spark.createDataFrame(rows, "place int, grp int, key string, part int")
    ranked_df = with_group_rank(
        input_df, "rank", group="grp", key="struct(key, part)", spread="place"
    )
    assert {row.place: row.rank for row in ranked_df.collect()} == expected
    assert (
        max(spark.read.parquet(file).count() for file in ranked_df.inputFiles()) < 150
    )


@given(st.lists(st.integers(0, 30)), st.integers(1, 20))
def test_batch_slices_cover_all_items_within_limit(sizes, limit):
    chunks = [
        sizes[batch_slice]
        for batch_slice in batches.iter_batch_slices(np.array(sizes, int), limit)
    ]
    assert sum(chunks, []) == sizes
    assert all(chunk and sum(chunk[1:]) < limit for chunk in chunks)


@given(st.lists(st.text("ab \t\n\x0b\x0c\r\x1c\x85\xa0")))
def test_splits_words_on_ascii_whitespace_only(texts):
    expected = [[word.decode() for word in text.encode().split()] for text in texts]
    assert batches.split_words(pa.array(texts, pa.string())).to_pylist() == expected
