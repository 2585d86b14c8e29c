"""Skew-tolerant helpers for grouped aggregation, ranking and joins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgebook.functions.text import columns
from lodgebook.session import get_shuffle_partitions
from lodgebook.sources.scratch import stage

# Spark streams shuffle writes for up to this many partitions. Above that, a task first buffers its rows in memory.
_MAX_STREAMED_PARTITIONS = 200


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Convert a mapping of column names to SQL expressions into ``selectExpr`` arguments."""
    return [f"{expression} AS {name}" for name, expression in expressions.items()]


def aggregate(rows: DataFrame, keys: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by ``keys`` and compute the named SQL aggregates."""
    return rows.groupBy(*columns(*keys)).agg(*columns(*alias_expressions(aggregates)))


def last_by(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    values: Sequence[str],
    **aggregates: str,
) -> DataFrame:
    """Return the ``values`` of each group's last row by ``order_by`` (nulls first), plus any named SQL aggregates.

    This uses an aggregation rather than a window, so each task emits a single row per group. The aggregation is
    sort-based, and prefixing the keys with their hash avoids comparing URLs, which all share a prefix.

    An input split of highly compressed files can hold many millions of rows, so rows are first rebalanced to the
    advisory partition size. The rebalance column is not a grouping key, which lets Spark split a skewed group. It
    also splits any other large partition, so the partition count can stay low enough that scan tasks buffer no rows.
    """
    last_row = f"max_by(struct({', '.join(values)}), struct({', '.join(order_by)}))"
    n_partitions = min(
        get_shuffle_partitions(rows.sparkSession), _MAX_STREAMED_PARTITIONS
    )
    rebalanced = rows.selectExpr("*", f"hash({', '.join(keys)}) AS share").hint(
        "rebalance", n_partitions, "share"
    )
    hashed = rebalanced.selectExpr("*", f"xxhash64({', '.join(keys)}) AS key_hash")
    groups = aggregate(hashed, ["key_hash", *keys], **aggregates, last_row=last_row)
    return groups.selectExpr(*keys, *aggregates, "last_row.*")


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: str, n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows of each group by the SQL ``order_by``, numbered from 1 in ``rank_col``.

    Spark applies a rank limit in each task before the shuffle, up to ``spark.sql.optimizer.windowGroupLimitThreshold``
    (1,000), so the window receives at most ``n`` rows per group from each task.
    """
    row_number = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    )
    return rows.selectExpr("*", f"{row_number} AS {rank_col}").filter(
        f"{rank_col} <= {int(n)}"
    )


def join_groups(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows with an aggregate that has one row per join key.

    AQE broadcasts the aggregate if it is small at runtime, and otherwise splits skewed partitions. Skew join handling
    applies only if both sides come directly from a shuffle, hence the rebalance hint.
    """
    return rows.join(groups.hint("rebalance"), list(keys), how)


def with_median_markers(
    histogram: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Add ``middle`` to a histogram with one row per group and distinct value; ``avg(middle)`` is then the median.

    ``middle`` holds the value on the one or two rows at the group's median position, and is null elsewhere.
    Pre-aggregating means the window scans only distinct values, such as prices, regardless of the input row count.
    """
    partition_by = f"PARTITION BY {', '.join(keys)}" if keys else ""
    row_weight = f"IF({value_col} IS NULL, 0, {weight_col})"
    total = f"sum({row_weight}) OVER ({partition_by})"
    running_total = f"sum({row_weight}) OVER ({partition_by} ORDER BY {value_col} ROWS UNBOUNDED PRECEDING)"
    is_median_row = f"2 * {running_total} >= {total} AND 2 * ({running_total} - {row_weight}) <= {total}"
    return histogram.selectExpr(
        "*", f"IF({is_median_row}, {value_col}, NULL) AS middle"
    )


def with_global_row_number(
    rows: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Number all rows from 1 by ``order_by`` without moving them to a single partition.

    Rows are range-partitioned and numbered within each partition. Only the partition sizes, one row each, are summed
    in a single task and broadcast as offsets. The sorted rows are staged, so computing the sizes reads no data columns.
    """
    position_exprs = [
        "spark_partition_id() AS part",
        "monotonically_increasing_id() AS serial",
    ]
    sorted_rows = stage(
        rows.orderBy(*order_by).selectExpr("struct(*) AS row", *position_exprs)
    )
    preceding_count = "sum(size) OVER (ORDER BY part ROWS UNBOUNDED PRECEDING) - size"
    offsets = aggregate(
        sorted_rows, ["part"], size="count(*)", first="min(serial)"
    ).selectExpr("part", f"{preceding_count} - first + 1 AS shift")
    with_offsets = sorted_rows.join(F.broadcast(offsets), "part")
    return with_offsets.selectExpr("row.*", f"serial + shift AS {output_col}")
