"""Materialize intermediate results on shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from lodgebook.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Staging directories created so far in the innermost ``stage_result`` or ``temporary_stages`` scope.
_STEPS: ContextVar[list[files.SessionFolder]] = ContextVar("staged_steps")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder on storage that all executors share"
            )
        folder = files.SessionFolder(spark, f"file:{tempfile.gettempdir()}").path
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory under the shared directory and return its path. It is deleted on application exit."""
    return files.SessionFolder(spark, get_shared_folder(spark)).path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage. Best when every consumer reads all columns."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a Parquet staging table.

    Unlike a checkpoint, this supports column pruning and gives the planner accurate size statistics for joins.
    """
    spark = rows.sparkSession
    folder = files.SessionFolder(spark, get_shared_folder(spark))
    _STEPS.get([]).append(folder)
    path = f"{folder.path}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_stages() -> Iterator[None]:
    """Delete the tables staged inside the block on exit. No DataFrame created in the block may be used afterwards."""
    staged_folders: list[files.SessionFolder] = []
    token = _STEPS.set(staged_folders)
    try:
        yield
    finally:
        _STEPS.reset(token)
        for folder in staged_folders:
            folder.release()


def stage_result(func: Callable[..., DataFrame], *args: object) -> DataFrame:
    """Stage the result of ``func``, then delete the intermediate tables it staged.

    A multi-step job then needs scratch space for only one step at a time. No other DataFrame may escape ``func``.
    """
    staged_folders: list[files.SessionFolder] = []
    token = _STEPS.set(staged_folders)
    try:
        result_df = func(*args)
    finally:
        _STEPS.reset(token)
    staged_df = stage(result_df)
    for folder in staged_folders:
        folder.release()
    return staged_df
