"""Daily CSV snapshots: one ``{search alias}_{day}.csv`` file per search and day, with columns ``a`` to ``h``."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from datetime import date
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lodgebook.functions.csv_text import (
    split_csv_fields,
    format_csv_record,
    split_csv_records,
    unquote_csv_field,
)
from lodgebook.functions.names import build_snapshot_name
from lodgebook.functions.text import literal, percent_encode
from lodgebook.schemas import DAY, LETTER_COLUMNS, LONG, TEXT, build_schema
from lodgebook.session import create_empty_df
from lodgebook.sources import files
from lodgebook.sources.versioned import VersionedTable

SNAPSHOT_KEY = ["scrape_day", "search_alias"]
_INDEX_SCHEMA = build_schema(
    {"scrape_day": DAY, "search_alias": TEXT, "n_rows": LONG, "path": TEXT}
)
_FILES_SCHEMA = build_schema(
    {"scrape_day": DAY, "search_alias": TEXT, "file_name": TEXT, "body": TEXT}
)
_FILE_NAME_EXPR = build_snapshot_name("search_alias", "scrape_day")
_LINES_PER_TASK = 200_000
_BYTES_PER_BATCH = 4 << 20


def read_csv_files(
    spark: SparkSession, folder: str, day: date | None = None
) -> DataFrame:
    """Read a folder's ``.csv`` files, optionally for one day, as the (``file_name``, ``body``) rows loaders expect.

    The folder may contain the files directly or be managed by ``CsvSnapshots``.
    """
    if (store := CsvSnapshots(spark, folder)).index.exists():
        return store.files(scrape_day=day).select("file_name", "body")
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{day or ''}.csv")
        .load(folder)
    )
    return files_df.selectExpr(
        f"{files.FILE_NAME_EXPR} AS file_name", "CAST(content AS STRING) AS body"
    )


def _encode_file_name(file_name: str) -> str:
    """Percent-encode unsafe file name characters, and a leading ``_`` or ``.`` that would hide the file from Spark."""
    encoded = percent_encode(file_name, r"[\x00-\x1f%/:\\]")
    return f"regexp_replace(regexp_replace({encoded}, '^_', '%5F'), '^[.]', '%2E')"


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Write sorted lines to temporary files, rename each one when complete, and yield its index row."""
    file_system, root = files.resolve_arrow_path(folder)
    lines = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for (day, alias, path), rows in groupby(lines, key=lambda row: row[:3]):
        parent = f"{root}/{path.rpartition('/')[0]}"
        n_rows = -1
        file_system.create_dir(parent)
        with file_system.open_output_stream(
            temp_path := f"{parent}/_{uuid.uuid4().hex}", buffer_size=1 << 16
        ) as out:
            for *_, line in rows:
                out.write(line + b"\n")
                n_rows += 1
        file_system.move(temp_path, f"{root}/{path}")
        yield pa.record_batch(
            [[day], [alias], [n_rows], [path]], names=_INDEX_SCHEMA.names
        )


def _read_files(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Read each file, replacing the ``path`` column with its contents as ``body``."""
    file_system, root = files.resolve_arrow_path(folder)
    for batch in batches:
        bodies, n_bytes = [], 0
        for end, path in enumerate(batch["path"].to_pylist(), start=1):
            with file_system.open_input_file(f"{root}/{path}") as file:
                bodies.append(file.read())
            n_bytes += len(bodies[-1])
            if n_bytes >= _BYTES_PER_BATCH or end == len(batch):
                texts = pa.array(bodies, pa.binary()).view(pa.string())
                yield pa.record_batch(
                    [*batch[end - len(bodies) : end].columns[:-1], texts],
                    names=_FILES_SCHEMA.names,
                )
                bodies, n_bytes = [], 0


class CsvSnapshots:
    """Snapshots stored under ``files/{day}/{version_id}/``, with an ``index`` of current files and their row counts.

    Each save writes a new version and then points the index at it. This atomically replaces the snapshots being saved,
    even when the new ones are empty, and leaves all others unchanged.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self.index = VersionedTable(spark, f"{path}/index", _INDEX_SCHEMA)

    def save(self, snapshots_df: DataFrame, rows_df: DataFrame) -> DataFrame:
        """Write each snapshot's rows in ``row_no`` order, and return the new files in the same format as ``files``."""
        version_id = uuid.uuid4().hex
        # Emit the header as a separate row so that a search with no cards still gets a file.
        headers_df = snapshots_df.selectExpr(
            *SNAPSHOT_KEY, "-1 AS row_no", f"'{','.join(LETTER_COLUMNS)}' AS line"
        )
        lines_df = headers_df.union(
            rows_df.selectExpr(
                *SNAPSHOT_KEY, "row_no", format_csv_record(LETTER_COLUMNS)
            )
        )
        path_expr = f"concat_ws('/', scrape_day, {literal(version_id)}, {_encode_file_name(_FILE_NAME_EXPR)}) AS path"
        index_updates_df = (
            lines_df.repartition(*SNAPSHOT_KEY)
            .sortWithinPartitions(*SNAPSHOT_KEY, "row_no")
            .selectExpr(*SNAPSHOT_KEY, path_expr, "binary(line) AS line")
            .mapInArrow(
                partial(
                    _write_files,
                    folder=files.qualify_path(self.spark, f"{self.path}/files"),
                ),
                _INDEX_SCHEMA,
            )
        )
        self.index.upsert(index_updates_df, SNAPSHOT_KEY)
        return self._open(self.index.read().filter(f"contains(path, '/{version_id}/')"))

    def files(
        self, search_alias: str | None = None, scrape_day: date | None = None
    ) -> DataFrame:
        """Return the key, ``file_name`` and ``body`` of the current snapshots, optionally filtered by alias or day.

        Paths come from the index, which avoids a directory listing.
        """
        index_df = self.index.read()
        if search_alias is not None:
            index_df = index_df.filter(index_df.search_alias == search_alias)
        if scrape_day is not None:
            index_df = index_df.filter(index_df.scrape_day == scrape_day)
        return (
            self._open(index_df)
            if search_alias is None
            else self._open_search(index_df)
        )

    def read(
        self, search_alias: str | None = None, scrape_day: date | None = None
    ) -> DataFrame:
        """Return the parsed rows of the snapshots selected by ``files``."""
        return snapshot_rows(self.files(search_alias, scrape_day))

    def _open(self, index_df: DataFrame) -> DataFrame:
        """Repartition the index rows and read their files on the executors, without collecting paths to the driver."""
        n_lines = index_df.selectExpr("coalesce(sum(n_rows + 1), 0)").first()[0]
        n_tasks = max(
            self.spark.sparkContext.defaultParallelism, n_lines // _LINES_PER_TASK
        )
        paths_df = index_df.repartition(n_tasks, "path").selectExpr(
            *SNAPSHOT_KEY, f"{_FILE_NAME_EXPR} AS file_name", "path"
        )
        return paths_df.mapInArrow(
            partial(
                _read_files, folder=files.qualify_path(self.spark, f"{self.path}/files")
            ),
            _FILES_SCHEMA,
        )

    def _open_search(self, index_df: DataFrame) -> DataFrame:
        """Read the files of a single search. Only the paths, one per day, are collected to the driver."""
        path_rows = index_df.select("path").collect()
        files_df = create_empty_df(
            self.spark, build_schema({"path": TEXT, "body": TEXT})
        )
        if path_rows:
            paths = [
                f"{self.path}/files/{relative_path}" for (relative_path,) in path_rows
            ]
            files_df = files.load_partitioned(
                self.spark, self.spark.read.format("binaryFile"), paths
            ).selectExpr(
                "substring_index(path, '/', -3) AS path",
                "CAST(content AS STRING) AS body",
            )
        return files_df.join(index_df, "path").selectExpr(
            *SNAPSHOT_KEY, f"{_FILE_NAME_EXPR} AS file_name", "body"
        )


def snapshot_rows(files_df: DataFrame) -> DataFrame:
    """Parse files written by ``CsvSnapshots`` into rows, deriving ``row_no`` from line order."""
    value_exprs = [
        f"{unquote_csv_field(f'fields[{pos}]')} AS {name}"
        for pos, name in enumerate(LETTER_COLUMNS)
    ]
    return (
        files_df.selectExpr(
            *SNAPSHOT_KEY,
            f"posexplode({split_csv_records('body')}) AS (line_no, record)",
        )
        .filter("line_no > 0")
        .selectExpr(
            *SNAPSHOT_KEY,
            "line_no - 1 AS row_no",
            f"{split_csv_fields('record')} AS fields",
        )
        .selectExpr("search_alias", "scrape_day", "row_no", *value_exprs)
    )
