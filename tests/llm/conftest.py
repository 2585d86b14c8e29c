"""Fixtures for the corpus operators."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, make_df


@pytest.fixture
def fragment(settings):
    """Return a function that forces many partitions and tiny Arrow batches, to test results across their boundaries."""
    return lambda: settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 5,
        }
    )


@pytest.fixture(scope="session")
def sample_rows(sample_dir) -> list[tuple]:
    """Return the sample documents as ``(doc_id, text)`` tuples."""
    return list(
        zip(
            *pq.read_table(
                f"{sample_dir}/documents.parquet", columns=["doc_id", "text"]
            )
            .to_pydict()
            .values()
        )
    )


@pytest.fixture(scope="session", params=["full", "empty"])
def corpus(request, spark, sample_rows, tmp_path_factory) -> tuple[list[tuple], str]:
    """Write a ``documents`` table (sample plus edge-case rows, or empty) and return its rows and directory."""
    rows = [*sample_rows, *EDGE_CASE_ROWS] if request.param == "full" else []
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    make_df(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    return rows, corpus_dir
