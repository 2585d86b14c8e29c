"""Executor-side reader and writer for place-partitioned Parquet files on a mounted disk.

There is one small file per place and segment. Spark's built-in reader would list them all on the driver, hold the
listing there, and launch a task for every few files. Here the listing is a regular DataFrame. Spark's built-in writer
would rename each directory on the driver and, without Hadoop's native library, spawn a process for each file.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, islice
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lodgebook.functions.facilities import STATES_PER_WORD, pack_nullable_flags
from lodgebook.functions.text import literal_array, quoted
from lodgebook.schemas import LONG, TEXT, build_schema
from lodgebook.session import create_empty_df
from lodgebook.sources import files
from lodgebook.sources.scratch import stage

# The characters Spark percent-encodes in partition directory names, and its placeholder for an empty partition value.
ENCODED_CHARACTERS = r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]"""
EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_FILE_LISTING_SCHEMA = build_schema({"path": TEXT, "size": LONG})
_BYTES_PER_TASK = 16 << 20
_ROWS_PER_BATCH = 10_000
_BATCHES_PER_ROW_GROUP = 16
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_UNLIMITED = str(2**31 - 1)


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Return whether the path resolves to the ``file:`` scheme, which tasks can access without Hadoop."""
    return files.qualify_path(spark, path).startswith("file:")


def read(spark: SparkSession, segments: Sequence[str], schema: StructType) -> DataFrame:
    """Read the files currently in the segments' place partitions. Columns missing from a file are read as null."""
    slots = spark.sparkContext.defaultParallelism
    roots = literal_array(
        files.resolve_arrow_path(files.qualify_path(spark, segment))[1]
        for segment in segments
    )
    dirs_df = spark.range(
        len(segments), numPartitions=min(len(segments), slots)
    ).selectExpr(f"{roots}[id] AS path")
    files_df = stage(
        dirs_df.mapInArrow(_list_entries, _FILE_LISTING_SCHEMA)
        .repartition("path")
        .mapInArrow(_list_entries, _FILE_LISTING_SCHEMA)
    )
    n_files, n_bytes = files_df.selectExpr("count(*)", "sum(size)").first()
    if not n_files:
        return create_empty_df(spark, schema)
    # Drop size statistics via an RDD, or Spark would estimate the records' size from the listing and broadcast them.
    no_stats_df = spark.createDataFrame(files_df.rdd, _FILE_LISTING_SCHEMA)
    n_tasks = min(n_files, max(slots, n_bytes // _BYTES_PER_TASK))
    return no_stats_df.repartition(n_tasks).mapInArrow(
        partial(_read_files, schema=to_arrow_schema(schema)), schema
    )


def write(df: DataFrame, segment: str) -> None:
    """Append rows to their place partitions, writing one file per place and task.

    Files are renamed into place once complete. A retried task reuses the same file names, so it adds no duplicates.
    """
    folder = files.qualify_path(df.sparkSession, segment)
    file_system, root = files.resolve_arrow_path(folder)
    file_system.create_dir(root)
    columns, write_id = df.columns, uuid.uuid4().hex
    flag_cols = [name for name, dtype in df.dtypes if dtype == "boolean"]

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _write_files(
            (_unpack_flags(batch, flag_cols).select(columns) for batch in batches),
            folder,
            write_id,
        )

    # Bit-pack the flags: sorting and Arrow conversion have a per-column cost, and most columns are flags.
    packed_exprs = (
        f"{expr} AS {name}" for name, expr in pack_nullable_flags(flag_cols).items()
    )
    packed_df = df.selectExpr(
        *(quoted(name) for name in columns if name not in flag_cols), *packed_exprs
    )
    # Records are small, so the row limit bounds a batch. Checking its byte size per row would take half the runtime.
    # Use a thread-local property because other threads may be reading full pages.
    sc = df.sparkSession.sparkContext
    previous_limit = sc.getLocalProperty(_BATCH_BYTES_SETTING)
    sc.setLocalProperty(_BATCH_BYTES_SETTING, _UNLIMITED)
    try:
        packed_df.sortWithinPartitions("place_alias").mapInArrow(
            write_partition, "n_files BIGINT"
        ).collect()
    finally:
        sc.setLocalProperty(_BATCH_BYTES_SETTING, previous_limit)


def _unpack_flags(batch: pa.RecordBatch, flag_cols: Sequence[str]) -> pa.RecordBatch:
    arrays = dict(zip(batch.schema.names, batch.columns))
    packed_words = [
        arrays.pop(name).to_numpy() for name in pack_nullable_flags(flag_cols)
    ]
    for pos, name in enumerate(flag_cols):
        states = (
            packed_words[pos // STATES_PER_WORD] >> (pos % STATES_PER_WORD * 2)
        ) & 3
        arrays[name] = pa.array(states == 1, mask=states == 2)
    return pa.record_batch(arrays)


def _runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str | None, pa.RecordBatch]]:
    """Yield the place alias and the remaining columns for each run of consecutive rows with the same place."""
    for batch in batches:
        runs = pc.run_end_encode(batch["place_alias"])
        data_batch = batch.select(
            [name for name in batch.schema.names if name != "place_alias"]
        )
        run_ends = runs.run_ends.to_pylist()
        for place_alias, start, end in zip(
            runs.values.to_pylist(), [0, *run_ends], run_ends
        ):
            yield place_alias, data_batch[start:end]


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str, write_id: str
) -> Iterator[pa.RecordBatch]:
    file_system, root = files.resolve_arrow_path(folder)
    partition_id = TaskContext.get().partitionId()
    n_files = 0
    for place_alias, runs in groupby(_runs(batches), key=lambda run: run[0]):
        encoded_alias = re.sub(
            ENCODED_CHARACTERS,
            lambda m: f"%{ord(m[0]):02X}",
            place_alias or EMPTY_PARTITION,
        )
        file_system.create_dir(place_dir := f"{root}/place_alias={encoded_alias}")
        temp_path = f"{place_dir}/_{uuid.uuid4().hex}"
        place_batches = (batch for _, batch in runs)
        row_group = list(islice(place_batches, _BATCHES_PER_ROW_GROUP))
        with file_system.open_output_stream(temp_path, buffer_size=1 << 16) as sink:
            with pq.ParquetWriter(
                sink, row_group[0].schema, store_schema=False
            ) as writer:
                while row_group:
                    writer.write_table(pa.Table.from_batches(row_group))
                    row_group = list(islice(place_batches, _BATCHES_PER_ROW_GROUP))
        file_system.move(
            temp_path,
            f"{place_dir}/part-{partition_id:05d}-{write_id}-{n_files}.parquet",
        )
        n_files += 1
    yield pa.record_batch({"n_files": [n_files]})


def _iter_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[str]:
    return (path for batch in batches for path in batch["path"].to_pylist())


def _list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """List each directory's entries, skipping the marker and temporary files that Spark also ignores."""
    file_system = fs.LocalFileSystem()
    for folder in _iter_paths(batches):
        if entries := [
            e
            for e in file_system.get_file_info(fs.FileSelector(folder))
            if e.base_name[0] not in "_."
        ]:
            yield pa.record_batch(
                {
                    "path": [e.path for e in entries],
                    "size": [e.size or 0 for e in entries],
                }
            )


def _read_files(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    dtypes = dict(zip(schema.names, schema.types))
    for path in _iter_paths(batches):
        encoded_alias = path.split("/")[-2].removeprefix("place_alias=")
        place_alias = pa.scalar(
            "" if encoded_alias == EMPTY_PARTITION else unquote(encoded_alias),
            pa.string(),
        )
        with pq.ParquetFile(path) as parquet_file:
            for batch in parquet_file.iter_batches(
                _ROWS_PER_BATCH, columns=list(dtypes), use_threads=False
            ):
                cols = dict(
                    zip(batch.schema.names, batch.columns),
                    place_alias=pa.repeat(place_alias, len(batch)),
                )
                arrays = [
                    cols[name] if name in cols else pa.nulls(len(batch), dtype)
                    for name, dtype in dtypes.items()
                ]
                yield pa.record_batch(arrays, schema=schema)
