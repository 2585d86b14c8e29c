"""Listing datasets stored as plain Parquet, partitioned by place, with one record per captured card.

::

    00000002/                                 a generation; readers use the latest committed one
        records/segment=base/place_alias={alias}/   output of the rewrite that created this generation
        records/segment=crawl_{first day}_{last day}/place_alias={alias}/     records appended since the rewrite
        keys/capture=crawl_{day}/             source keys of all records seen by the rewrite, including dropped ones

Directory names encode origins and dates, so an append only reads the partitions that overlap its own dates.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Collection, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgebook.config import STANDARD_FACILITIES, Facility
from lodgebook.functions.text import literal, percent_encode, quoted
from lodgebook.functions.times import starts_with_iso_date
from lodgebook.schemas import (
    FLAG_COLUMNS,
    SOURCE_KEY_TYPES,
    ORIGINS,
    PROVENANCE_TYPES,
    TEXT,
    SchemaError,
    record_types,
    require_columns,
    build_schema,
)
from lodgebook.session import (
    create_empty_df,
    limit_codegen_method_size,
    run_concurrently,
)
from lodgebook.sources import files, place_files
from lodgebook.sources.place_files import EMPTY_PARTITION, ENCODED_CHARACTERS
from lodgebook.sources.scratch import temporary_stages

# An (origin, day) pair, with the day formatted as YYYY-MM-DD.
Capture = tuple[str, str]

_BASE_SEGMENT = "segment=base"
_UNDATED_DAY = "0000-00-00"
_CAPTURE_DAY_EXPR = f"IF({starts_with_iso_date('ds')}, left(ds, 10), '{_UNDATED_DAY}')"
_KEY_COLUMNS = [
    *SOURCE_KEY_TYPES,
    "ds",
    "run_id",
    "place_alias",
    "search_filter",
    "page_no",
]
# Places with more records than this are salted into buckets of roughly this size for writing.
ROWS_PER_PART = 200_000
_SALT_COLUMN = "lodgebook_part"


def read_place_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read single-file datasets named ``{alias}.parquet``, adding ``place_alias`` and ``row_no``."""
    df = (
        spark.read.schema(build_schema(record_types()))
        .option("pathGlobFilter", "*.parquet")
        .parquet(folder)
    )
    place_alias_expr = (
        f"regexp_replace({files.FILE_NAME_EXPR}, '[.]parquet$', '') AS place_alias"
    )
    return df.selectExpr(place_alias_expr, "_metadata.row_index AS row_no", "*")


def collect_captures(rows: DataFrame) -> set[Capture]:
    """Collect the distinct (origin, day) pairs from ``origin`` and ``ds``. The date range bounds the result size."""
    prefixes_df = rows.selectExpr("origin", "left(ds, 11) AS ds").distinct()
    return set(
        map(
            tuple,
            prefixes_df.selectExpr("origin", _CAPTURE_DAY_EXPR)
            .coalesce(1)
            .distinct()
            .collect(),
        )
    )


def join_on_source_key(left_df: DataFrame, right_df: DataFrame, how: str) -> DataFrame:
    """Null-safe join on the ``SOURCE_KEY_TYPES`` columns, which identify a card. ``right_df`` adds its other columns."""
    # Join on a struct because, unlike top-level columns, struct fields compare equal when both are null.
    key_expr = f"struct({', '.join(SOURCE_KEY_TYPES)}) AS identity"
    right_df = right_df.selectExpr("*", key_expr).drop(*SOURCE_KEY_TYPES)
    return (
        left_df.selectExpr("*", key_expr)
        .join(right_df, "identity", how)
        .drop("identity")
    )


class PlaceDatasets:
    """Reads and writes the datasets under ``path``, with a flag column for each facility in ``vocabulary``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        vocabulary: Sequence[Facility] = STANDARD_FACILITIES,
    ) -> None:
        self.spark = spark
        self.path = path
        self.vocabulary = vocabulary
        self.flags = [facility.column for facility in vocabulary]
        self.record = {"place_alias": TEXT, **record_types(self.flags)}
        self._columns = {**PROVENANCE_TYPES, **self.record}

    def read(
        self,
        captures: Collection[Capture] | None = None,
        place_alias: str | None = None,
    ) -> DataFrame:
        """Read records with their provenance, optionally pruning partitions by ``captures`` or ``place_alias``.

        Pruned partitions are never listed, but the remaining ones may include other captures. A flag added after a
        record was stored is backfilled as true if the card listed the facility and false otherwise. The file listing
        is held on the driver, so jobs that process all places should use ``scan``.
        """
        generation = self._generation()
        segments = self._record_folders(generation, captures)
        if place_alias is not None:
            place_dir = self.spark.sql(
                f"SELECT {_place_partition_dir(literal(place_alias))}"
            ).first()[0]
            segments = [
                path
                for segment in segments
                if files.exists(self.spark, path := f"{segment}/{place_dir}")
            ]
        return self._load(
            f"{generation}/records", segments, list(self._columns)
        ).withColumns(self._added_flags())

    def scan(
        self,
        captures: Collection[Capture] | None = None,
        columns: Sequence[str] | None = None,
    ) -> DataFrame:
        """Like ``read``, but scales to any number of places by listing and opening mounted files on the executors.

        Column pruning and predicate pushdown do not apply, so pass ``columns`` if only a subset is needed.
        """
        generation = self._generation()
        output_cols = list(columns or self._columns)
        added_flags = {
            name: flag
            for name, flag in self._added_flags().items()
            if name in output_cols
        }
        input_cols = (
            list(dict.fromkeys([*output_cols, "extra_items"]))
            if added_flags
            else output_cols
        )
        df = self._scan(
            generation, self._record_folders(generation, captures), input_cols
        )
        return df.withColumns(added_flags).selectExpr(*map(quoted, output_cols))

    def held(self, captures: Collection[Capture] | None = None) -> DataFrame:
        """Return the source key and page columns of every record ever stored, including those dropped by a rewrite."""
        generation = self._generation()
        base_keys_df = self._load(
            f"{generation}/keys", self._key_folders(generation, captures), _KEY_COLUMNS
        )
        return base_keys_df.union(
            self._scan(generation, self._segments(generation, captures), _KEY_COLUMNS)
        )

    def append(
        self, df: DataFrame, captures: Collection[Capture] | None = None
    ) -> Collection[Capture]:
        """Append records not yet in ``held`` and return the input's captures. Pass ``captures`` if already known.

        Each file is published atomically, so retrying an interrupted append writes only the missing records.
        """
        df = self._completed(df)
        captures = collect_captures(df) if captures is None else captures
        if unknown_origins := {origin for origin, _ in captures}.difference(ORIGINS):
            raise SchemaError(f"unknown origins: {unknown_origins}")
        with temporary_stages(), limit_codegen_method_size(self.spark):
            new_df = self._missing(df, captures)
            folder = f"{self._generation()}/records"
            writes = []
            for origin in ORIGINS:
                if days := [
                    day for capture_origin, day in captures if capture_origin == origin
                ]:
                    segment = f"{folder}/segment={origin}_{min(days)}_{max(days)}"
                    predicate = f"origin = '{origin}'"
                    segment_df = _repartition_by_place(
                        new_df.filter(predicate), df.filter(predicate)
                    ).drop(_SALT_COLUMN)
                    writes.append(partial(_write, segment_df, segment, "place_alias"))
            run_concurrently(self.spark, *writes)
        return captures

    def append_once(self, df: DataFrame, version: str) -> None:
        """Like ``append``, but skip the source if this ``version`` has already been fully appended."""
        marker_path = f"{self.path}/imported/{version}"
        if not files.exists(self.spark, marker_path):
            self.append(df)
            files.touch(self.spark, marker_path)

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        *incoming_dfs: DataFrame,
        prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        """Write the next generation by applying ``transform`` to the stored records plus any new incoming ones.

        Readers switch only once the generation is committed, so an interrupted rewrite has no effect. Keys of records
        dropped by ``transform`` stay in ``held``, so later appends skip them. Older generations are left for archiving.

        ``prepare`` runs first, on the stored records only. ``transform`` receives all records already partitioned for
        writing, along with the salt column. Including that column in a grouping key avoids another shuffle.
        """
        df, keys_df = prepare(self.scan()), self.held()
        for incoming_df in incoming_dfs:
            new_df = self._missing(self._completed(incoming_df), None)
            df = df.unionByName(new_df)
            keys_df = keys_df.unionByName(new_df.select(_KEY_COLUMNS))
        generation = (
            f"{self.path}/{max(map(int, self._generation_names()), default=0) + 1:08d}"
        )
        transformed_df = self._completed(
            transform(_repartition_by_place(df, keys_df)).drop(_SALT_COLUMN)
        )
        keys_df = keys_df.selectExpr(
            "*", f"concat(origin, '_', {_CAPTURE_DAY_EXPR}) AS capture"
        )
        with limit_codegen_method_size(self.spark):
            run_concurrently(
                self.spark,
                partial(
                    _write,
                    transformed_df,
                    f"{generation}/records/{_BASE_SEGMENT}",
                    "place_alias",
                ),
                partial(
                    _write,
                    keys_df.hint("rebalance", "capture"),
                    f"{generation}/keys",
                    "capture",
                ),
            )
        files.touch(self.spark, f"{generation}/_SUCCESS")

    def location(self, place_alias: str) -> str:
        """Build a SQL expression for a glob, with a single ``*``, that matches a place's partition directories."""
        return f"concat({literal(f'{self._generation()}/records/*/')}, {_place_partition_dir(place_alias)})"

    def _generation_names(self) -> list[str]:
        return [
            name for name in files.list_names(self.spark, self.path) if name.isdigit()
        ]

    def _generation(self) -> str:
        paths = (f"{self.path}/{name}" for name in reversed(self._generation_names()))
        return next(
            (path for path in paths if files.exists(self.spark, f"{path}/_SUCCESS")),
            f"{self.path}/{0:08d}",
        )

    def _segments(
        self, generation: str, captures: Collection[Capture] | None
    ) -> list[str]:
        """Return the paths of appended segments that may contain records for ``captures``."""

        def overlaps_captures(name: str) -> bool:
            segment_origin, start, end = name.removeprefix("segment=").split("_")
            return captures is None or any(
                origin == segment_origin and start <= day <= end
                for origin, day in captures
            )

        names = files.list_names(self.spark, f"{generation}/records")
        appended_segments = (
            name
            for name in names
            if name.startswith("segment=") and name != _BASE_SEGMENT
        )
        return [
            f"{generation}/records/{name}"
            for name in appended_segments
            if overlaps_captures(name)
        ]

    def _record_folders(
        self, generation: str, captures: Collection[Capture] | None
    ) -> list[str]:
        base_paths = (
            [f"{generation}/records/{_BASE_SEGMENT}"]
            if self._key_folders(generation, captures)
            else []
        )
        return [*self._segments(generation, captures), *base_paths]

    def _key_folders(
        self, generation: str, captures: Collection[Capture] | None
    ) -> list[str]:
        names = {
            name
            for name in files.list_names(self.spark, f"{generation}/keys")
            if name.startswith("capture=")
        }
        if captures is not None:
            names &= {f"capture={origin}_{day}" for origin, day in captures}
        return [f"{generation}/keys/{name}" for name in sorted(names)]

    def _load(
        self, base_path: str, folders: Sequence[str], names: Sequence[str]
    ) -> DataFrame:
        schema = build_schema({name: self._columns[name] for name in names})
        if not folders:
            return create_empty_df(self.spark, schema)
        reader = (
            self.spark.read.format("parquet")
            .schema(schema)
            .option("basePath", base_path)
        )
        select_exprs = (
            f"coalesce({name}, '') AS {name}" if name == "place_alias" else quoted(name)
            for name in names
        )
        return files.load_partitioned(self.spark, reader, folders).selectExpr(
            *select_exprs
        )

    def _scan(
        self, generation: str, segments: Sequence[str], names: Sequence[str]
    ) -> DataFrame:
        if segments and place_files.is_mounted(self.spark, generation):
            return place_files.read(
                self.spark,
                segments,
                build_schema({name: self._columns[name] for name in names}),
            )
        return self._load(f"{generation}/records", segments, names)

    def _added_flags(self) -> dict[str, Column]:
        return {
            f.column: _backfill_flag(f)
            for f in self.vocabulary
            if f.column not in FLAG_COLUMNS
        }

    def _missing(
        self, df: DataFrame, captures: Collection[Capture] | None
    ) -> DataFrame:
        return join_on_source_key(
            df, self.held(captures).select(*SOURCE_KEY_TYPES), "left_anti"
        )

    def _completed(self, df: DataFrame) -> DataFrame:
        """Validate ``df`` against the declared schema and add missing optional provenance columns as nulls."""
        input_cols = set(df.columns)
        missing_cols = PROVENANCE_TYPES.keys() - input_cols - {"origin", "source_id"}
        require_columns(
            df,
            {
                name: dtype
                for name, dtype in self._columns.items()
                if name not in missing_cols
            },
        )
        if undeclared_cols := sorted(input_cols - self._columns.keys()):
            raise SchemaError(f"undeclared columns: {', '.join(undeclared_cols)}")
        null_exprs = {
            name: f"CAST(NULL AS {PROVENANCE_TYPES[name].simpleString()}) AS {name}"
            for name in missing_cols
        }
        return df.selectExpr(
            *(null_exprs.get(name, quoted(name)) for name in self._columns)
        )


def _backfill_flag(facility: Facility) -> Column:
    return F.expr(
        f"coalesce(array_contains(extra_items, {literal(facility.name)}), {quoted(facility.column)}, false)"
    )


def _place_partition_dir(place_alias: str) -> str:
    encoded_alias = percent_encode(place_alias, ENCODED_CHARACTERS)
    return f"concat('place_alias=', IF({place_alias} = '', '{EMPTY_PARTITION}', {encoded_alias}))"


def _repartition_by_place(rows: DataFrame, sizing_df: DataFrame) -> DataFrame:
    """Repartition by place, salting skewed places based on their row counts in ``sizing_df``.

    Duplicates get the same salt. Only skewed places are collected to the driver: at most one per ``ROWS_PER_PART`` rows.
    """
    spark = rows.sparkSession
    counts_df = sizing_df.groupBy("place_alias").count()
    totals = dict(
        counts_df.groupBy(F.expr(f"IF(count > {ROWS_PER_PART}, place_alias, NULL)"))
        .sum("count")
        .collect()
    )
    n_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        sum(totals.values()) // ROWS_PER_PART,
    )
    salt_expr = "place_alias"
    if skewed := [
        f"({literal(alias)}, {n // ROWS_PER_PART + 1})"
        for alias, n in totals.items()
        if alias is not None
    ]:
        bucket_counts_df = spark.sql(
            f"VALUES {', '.join(skewed)} AS large(place_alias, {_SALT_COLUMN})"
        )
        rows = rows.join(F.broadcast(bucket_counts_df), "place_alias", "left")
        salt_expr = f"concat_ws('/', place_alias, pmod(xxhash64(ds, url, title), {_SALT_COLUMN}))"
    return rows.withColumn(_SALT_COLUMN, F.expr(salt_expr)).hint(
        "rebalance", n_tasks, _SALT_COLUMN
    )


def _write(rows: DataFrame, folder: str, partition: str) -> None:
    if partition == "place_alias" and place_files.is_mounted(rows.sparkSession, folder):
        place_files.write(rows, folder)
        return
    (
        rows.write.mode("append")
        .options(**files.NO_CHECKSUM_OPTIONS)
        # Use a random attempt ID so this commit does not also publish files left behind by a killed append.
        .option("mapreduce.job.application.attempt.id", secrets.randbits(31))
        .partitionBy(partition)
        .parquet(folder)
    )
