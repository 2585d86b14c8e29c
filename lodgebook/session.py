"""Spark session helpers and performance settings for the jobs. None of the settings affects correctness."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

RECOMMENDED_SETTINGS = {
    # Adaptive query execution splits partitions skewed by a hot place or listing in joins and writes.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Pages compress about 25x, so an input split takes far more work than its size on disk suggests.
    "spark.sql.files.maxPartitionBytes": "64m",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # The default batch of 4,096 rows reaches 2 GB with maximum-size pages.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # The JVM does not JIT-compile methods over 8,000 bytes, so keep generated methods within that limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A single ingestion job generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# This many history rows take about 75 MB in a sort, and somewhat less than the size below in a shuffle.
ROWS_PER_SORT = 250_000
_SHUFFLED_BYTES_PER_SORT = "16m"
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("lodgebook").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply session settings, without overriding any that the user has set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def limit_codegen_method_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply the recommended codegen limit, as methods for full records are too large to JIT-compile."""
    key = "spark.sql.codegen.hugeMethodLimit"
    return default_settings(spark, {key: RECOMMENDED_SETTINGS[key]})


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, assuming adaptive partition coalescing is enabled."""
    return int(
        spark.conf.get(_INITIAL_PARTITIONS_SETTING, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )


def scale_shuffle_partitions(df: DataFrame) -> AbstractContextManager[None]:
    """Temporarily scale shuffle partitions to ``df``, so that more rows produce more tasks rather than larger ones.

    Spark measures partitions by compressed size and never splits those of an aggregation or window. This triggers a
    row count, which reads no columns for a Parquet table.
    """
    spark = df.sparkSession
    settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": _SHUFFLED_BYTES_PER_SORT
    }
    n_partitions = df.count() // ROWS_PER_SORT
    if n_partitions > get_shuffle_partitions(spark):
        settings[_INITIAL_PARTITIONS_SETTING] = str(n_partitions)
    return default_settings(spark, settings)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimiser knows is empty, so that it can eliminate joins with it."""
    return spark.createDataFrame([], schema).limit(0)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to use task slots that would otherwise be idle."""
    with ThreadPoolExecutor(len(steps) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
