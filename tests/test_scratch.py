"""Tests for the lifecycle and cleanup of staged intermediate tables."""

import pytest

from lodgebook.sources import files
from lodgebook.sources.scratch import stage, stage_result


def is_stored(rows) -> bool:
    return all(files.exists(rows.sparkSession, file) for file in rows.inputFiles())


def test_stage_result_deletes_only_its_own_intermediate_tables(spark):
    input_df, staged_dfs = stage(spark.range(3)), []

    def double_ids(rows):
        staged_dfs.append(stage(rows.selectExpr("2 * id AS id")))
        return staged_dfs[-1]

    def double_ids_twice(rows):
        staged_dfs.append(stage_result(double_ids, rows))
        assert list(map(is_stored, staged_dfs)) == [False, True]
        return double_ids(staged_dfs[-1])

    assert sorted(
        row.id for row in stage_result(double_ids_twice, input_df).collect()
    ) == [0, 4, 8]
    assert is_stored(input_df) and not any(map(is_stored, staged_dfs))


def test_tables_staged_after_failure_are_retained(spark):
    with pytest.raises(ZeroDivisionError):
        stage_result(lambda: spark.range(1 // 0))
    staged_df = stage(spark.range(3))
    stage_result(stage, staged_df)
    assert is_stored(staged_df)
