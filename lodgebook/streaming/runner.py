"""Helpers for running streaming queries against a data folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from lodgebook.session import default_settings
from lodgebook.sources.folder import DataFolder

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_stream(
    writer: DataStreamWriter,
    folder: DataFolder,
    stream_name: str,
    poll_seconds: int | None,
) -> None:
    """Run a stream from its checkpoint until it catches up or, if ``poll_seconds`` is set, until it is stopped."""
    trigger = (
        {"availableNow": True}
        if poll_seconds is None
        else {"processingTime": f"{poll_seconds} seconds"}
    )
    with default_settings(folder.spark, _ROCKSDB_STATE_SETTINGS):
        query = (
            writer.option("checkpointLocation", folder.stream_checkpoint(stream_name))
            .trigger(**trigger)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_stream_to_table(
    agg_df: DataFrame,
    folder: DataFolder,
    table_name: str,
    keys: Sequence[str],
    poll_seconds: int | None,
) -> DataFrame:
    """Upsert a streaming aggregation into the named table and return the table.

    Each micro-batch upserts only the groups that it changed. The values are totals rather than increments, so replaying
    a batch after a crash is idempotent.
    """
    table = folder.table(table_name, agg_df.schema)
    writer = agg_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df, keys)
    )
    run_stream(writer, folder, table_name, poll_seconds)
    return table.read()
