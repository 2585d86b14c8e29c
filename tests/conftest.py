"""Shared fixtures. ``TEST_DATA_DIR`` points to the directory containing the sample tables."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from lodgebook.schemas import TABLE_SCHEMAS
from lodgebook.session import build_session
from lodgebook.sources.folder import DataFolder
from tests.support.awkward import make_edge_case_tables
from tests.support.compare import collect_rows
from tests.support.tables import SETTINGS, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # Use a zone with daylight saving to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, object]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def folder(spark, tmp_path) -> DataFolder:
    """Return a new, empty data folder."""
    return DataFolder(spark, str(tmp_path / "data"))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        **{name: [] for name in TABLE_SCHEMAS if name not in SETTINGS},
    )


@pytest.fixture(scope="session", params=["awkward", "sample", "empty"])
def tables_dir(request) -> str:
    """Return the input directory, parametrized over the edge-case, sample and empty tables."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def results(request, spark, tables_dir):
    """Map each ``job`` in the module's selected tests to a future of its rows. Small jobs are best run concurrently."""
    tests = [
        test
        for test in request.session.items
        if test.module is request.module and "job" in test.fixturenames
    ]
    jobs = dict.fromkeys(test.callspec.params["job"] for test in tests)
    with ThreadPoolExecutor(6) as pool:
        yield {
            job: pool.submit(lambda job: collect_rows(job(spark, tables_dir)), job)
            for job in jobs
        }
        pool.shutdown(cancel_futures=True)
