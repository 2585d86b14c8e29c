"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgebook.sources.scratch import stage

# Identifies and orders documents even when ids are null or duplicated. Rows with the same key count as one document.
DOCUMENT_KEY = ["id_order", "text_hash"]
DOCUMENT_KEY_SQL = [
    f"coalesce(bigint(doc_id), {2**63 - 1}) AS id_order",
    "xxhash64(text) AS text_hash",
]


def with_document_key(docs: DataFrame) -> DataFrame:
    """Add the ``DOCUMENT_KEY`` columns and nest the original columns in a ``doc`` struct to avoid name collisions."""
    return docs.selectExpr(*DOCUMENT_KEY_SQL, "struct(*) AS doc")


class _CloudpickleWrapper:
    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a size-bounded object with its class definition, so executors do not need the package installed."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


def create_lookup_table(
    spark: SparkSession, rows: Sequence[Sequence[int]], column_names: Sequence[str]
) -> DataFrame:
    """Create a broadcast lookup table from rows of integers. The caller must keep the row count bounded."""
    values = np.array(rows, np.int64).reshape(-1, len(column_names))
    return F.broadcast(
        spark.createDataFrame(pa.table(dict(zip(column_names, values.T))))
    )


def _compute_partition_totals(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add ``before``, each group's exclusive running total in a partition. Flag the partition's first and last rows."""
    current_group, current_total = 0, 0
    for batch_index, (batch, next_batch) in enumerate(
        pairwise(chain(filter(len, batches), [None]))
    ):
        group = batch["grp"].to_numpy()
        weight = batch["weight"].to_numpy()
        prefix_sums = np.cumsum(weight) - weight
        prefix_sums -= prefix_sums[np.searchsorted(group, group)]
        prefix_sums[group == current_group] += current_total
        current_group = group[-1]
        current_total = prefix_sums[-1] + weight[-1]
        is_boundary = np.zeros(len(batch), bool)
        is_boundary[0] = batch_index == 0
        is_boundary[-1] |= next_batch is None
        yield batch.append_column("before", pa.array(prefix_sums)).append_column(
            "is_end", pa.array(is_boundary)
        )


def with_running_total(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[str],
    group: str = "0",
    weight: str = "1",
) -> DataFrame:
    """Add ``output_col``, the exclusive running total of ``weight`` within each ``group``, sorted by ``order_by``.

    ``order_by``, ``group`` and ``weight`` are SQL expressions. Groups must be integers and weights non-negative
    integers. Unlike a window function, this distributes a large group across tasks: rows are range-partitioned, sorted
    and summed per partition. Two rows per partition are collected to the driver to carry totals across partitions.
    Rows that tie on ``order_by`` stay in the same partition.
    """
    sort_keys = [f"key_{i}" for i in range(len(order_by))]
    partitioned_df = (
        df.selectExpr(
            "struct(*) AS row",
            f"bigint({group}) AS grp",
            f"bigint({weight}) AS weight",
            *(f"{expression} AS {key}" for expression, key in zip(order_by, sort_keys)),
        )
        .repartitionByRange("grp", *sort_keys)
        .sortWithinPartitions("grp", *sort_keys)
        .selectExpr("row", "grp", "weight", "bigint(spark_partition_id()) AS part")
    )
    schema = partitioned_df.selectExpr("*", "weight AS before", "true AS is_end").schema
    local_totals_df = stage(
        partitioned_df.mapInArrow(_compute_partition_totals, schema)
    )

    boundary_rows = sorted(
        local_totals_df.filter("is_end")
        .selectExpr("part", "grp", "before + weight AS total")
        .collect()
    )
    offsets, group_totals = [], {}
    for partition_id, partition_boundaries in groupby(
        boundary_rows, key=lambda row: row.part
    ):
        first = next(partition_boundaries)
        last = next(partition_boundaries, first)
        offsets.append((partition_id, first.grp, group_totals.get(first.grp, 0)))
        group_totals[last.grp] = group_totals.get(last.grp, 0) + last.total
    offsets_df = create_lookup_table(df.sparkSession, offsets, ["part", "grp", "carry"])
    return local_totals_df.join(offsets_df, ["part", "grp"], "left").selectExpr(
        "row.*", f"before + coalesce(carry, 0) AS {output_col}"
    )


def _detect_key_changes(keys: pa.Table) -> np.ndarray:
    """Return a mask indicating whether each row after the first differs from the previous row."""
    return np.any(
        [
            pc.not_equal(column[1:], column[:-1]).to_numpy()
            for column in keys.flatten().columns
        ],
        axis=0,
    )


def _compute_partition_boundaries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add the partition-local start index of each row's group and of its run of tied keys.

    The running row count ``n_rows`` is set only on the partition's first and last rows.
    """
    prev_row = None
    n_rows = 0
    current_starts = {"group_start": 0, "tie_start": 0}
    for batch, next_batch in pairwise(chain(filter(len, batches), [None])):
        with_prev_row = pa.Table.from_batches(
            [batch[:1] if prev_row is None else prev_row, batch]
        )
        row_indices = np.arange(n_rows, n_rows + len(batch))
        prev_row, n_rows = batch[-1:], n_rows + len(batch)
        for name, keys in zip(current_starts, (["grp"], ["grp", "key"])):
            starts = np.maximum.accumulate(
                np.where(
                    _detect_key_changes(with_prev_row.select(keys)),
                    row_indices,
                    current_starts[name],
                )
            )
            batch, current_starts[name] = (
                batch.append_column(name, pa.array(starts)),
                starts[-1],
            )
        is_interior = row_indices > 0
        is_interior[-1] &= next_batch is not None
        yield batch.append_column("n_rows", pa.array(row_indices + 1, mask=is_interior))


def with_group_rank(
    df: DataFrame, output_col: str, group: str, key: str, spread: str
) -> DataFrame:
    """Add ``output_col``, a zero-based rank: the number of rows in the same ``group`` with a smaller ``key``.

    ``group``, ``key`` and ``spread`` are SQL expressions. Groups must be integers, keys must be scalars or structs of
    scalars, and neither may be null. This takes one shuffle, with ``spread`` salting the range partitioning so that
    even a heavily skewed key is distributed across tasks. Two rows per partition are collected to the driver to carry
    counts across partitions.
    """
    partitioned_df = (
        df.selectExpr(
            "struct(*) AS row",
            f"bigint({group}) AS grp",
            f"{key} AS key",
            f"{spread} AS spread",
        )
        .repartitionByRange("grp", "key", "spread")
        .sortWithinPartitions("grp", "key", "spread")
        .selectExpr("row", "grp", "key", "bigint(spark_partition_id()) AS part")
    )
    added_columns = (
        f"bigint(NULL) AS {column}" for column in ("group_start", "tie_start", "n_rows")
    )
    indexed_df = partitioned_df.mapInArrow(
        _compute_partition_boundaries,
        partitioned_df.selectExpr("*", *added_columns).schema,
    )
    boundary_sql = "IF(n_rows IS NULL, NULL, struct(n_rows, grp, key)) AS edge"
    staged_df = stage(
        indexed_df.selectExpr("row", "part", "group_start", "tie_start", boundary_sql)
    )

    boundary_rows = (
        staged_df.filter("edge IS NOT NULL")
        .select("part", "edge.*", "group_start", "tie_start")
        .collect()
    )
    offsets = []
    last = None
    group_count = 0
    tie_count = 0
    for partition_id, partition_boundaries in groupby(
        sorted(boundary_rows), key=lambda row: row.part
    ):
        first = next(partition_boundaries)
        if last is None or first.grp != last.grp:
            group_count = tie_count = 0
        elif first.key != last.key:
            tie_count = 0
        offsets.append((partition_id, group_count, tie_count))
        last = next(partition_boundaries, first)
        group_count = last.n_rows - (last.group_start or -group_count)
        tie_count = last.n_rows - (last.tie_start or -tie_count)
    offsets_df = create_lookup_table(
        df.sparkSession, offsets, ["part", "in_group", "in_tie"]
    )
    rank_sql = "IF(tie_start = 0, -in_tie, tie_start) - IF(group_start = 0, -in_group, group_start)"
    return staged_df.join(offsets_df, "part").selectExpr(
        "row.*", f"{rank_sql} AS {output_col}"
    )
