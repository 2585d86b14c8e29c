"""Fetch pages over HTTP from Spark tasks."""

from __future__ import annotations

import string
import time
from collections.abc import Callable, Iterator
from datetime import datetime
from http.client import HTTPException
from urllib.parse import quote
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from lodgebook.schemas import TEXT, TIME, build_schema

_TIMEOUT_SECONDS = 30
_FETCH_RESULT_TYPES = {"fetched_at": TIME, "stored_at": TIME, "html": TEXT}


def http_get(url: str) -> str | None:
    """Percent-encode and fetch ``url``, returning the response body or ``None`` if the request fails."""
    try:
        request = Request(
            quote(url, safe=string.punctuation), headers={"User-Agent": "lodgebook"}
        )
        with urlopen(request, timeout=_TIMEOUT_SECONDS) as response:
            return response.read().decode(
                response.headers.get_content_charset("utf-8"), errors="replace"
            )
    except (OSError, HTTPException, LookupError):
        return None


def fetch(
    requests_df: DataFrame,
    concurrency: int,
    delay_seconds: float,
    fetch_url: Callable[[str], str | None] = http_get,
) -> DataFrame:
    """Fetch each ``url``, adding its ``html`` (null on failure) and the request's start and end timestamps.

    At most ``concurrency`` tasks run at once, each sleeping ``delay_seconds`` after every request, which rate-limits
    the crawl regardless of cluster size. Every action on the result repeats the requests, so write it exactly once.
    """
    output_cols = [*requests_df.columns, *_FETCH_RESULT_TYPES]

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, url in enumerate(batch["url"].to_pylist()):
                started_at = datetime.now()
                html = fetch_url(url)
                finished_at = datetime.now()
                result_arrays = (
                    pa.array([started_at]),
                    pa.array([finished_at]),
                    pa.array([html], pa.string()),
                )
                yield pa.record_batch(
                    [*batch.slice(row_index, 1).columns, *result_arrays], output_cols
                )
                time.sleep(delay_seconds)

    schema = StructType([*requests_df.schema, *build_schema(_FETCH_RESULT_TYPES)])
    return requests_df.repartition(concurrency, "url").mapInArrow(fetch_batches, schema)
