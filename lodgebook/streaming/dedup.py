"""Streaming deduplication for keys with an unbounded number of duplicates."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key, regardless of how often or how late duplicates arrive.

    Streaming ``dropDuplicates`` does no partial aggregation before its shuffle, and another aggregation cannot precede
    it. Each task therefore deduplicates its Arrow batches first, so a hot key cannot overload one state partition.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "position", pa.array(np.arange(batch.num_rows))
            )
            first_positions = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("position", "min")]
            )
            yield batch.take(first_positions["position_min"].to_numpy())

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(keys)
