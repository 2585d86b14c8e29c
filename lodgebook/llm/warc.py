"""Read and write WARC 1.1 web archives compressed with a Zstandard dictionary.

A ``.warc.zst`` file starts with the dictionary in a skippable frame, followed by one frame per record (IIPC,
"Zstandard compression for WARC files"). This allows random access to any record, while markup shared between pages
is stored once per file.
"""

from __future__ import annotations

import base64
import struct
import uuid
from collections.abc import Iterable, Iterator, Mapping
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from lodgebook.llm.batches import BATCH_SIZE_LIMIT, steps
from lodgebook.operators.grouping import aggregate, join_groups
from lodgebook.sources import files
from lodgebook.sources.scratch import stage

SUFFIX = ".warc.zst"
FILE_BYTES = 32 << 20
DICTIONARY_BYTES = 112_640
SAMPLE_RECORDS = 1000
SAMPLE_RECORD_BYTES = 32 << 10

# Constants defined by the format specification.
DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_FRAME_HEADER = "<II"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"

_IN_PROGRESS_SUFFIX = ".open"
_DEFAULT_URL = "about:blank"
_URI_SAFE_CHARACTERS = "%/:?#[]@!$&'()*+,;="
_RECORD_ARROW_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
_RECORD_SCHEMA_DDL = (
    "page_id bigint, url string, record_type string, record_id string, refers_to_record string, "
    "payload_digest string, payload binary"
)


def _encode_uri(url: str | None) -> str:
    return quote(url, safe=_URI_SAFE_CHARACTERS) if url else _DEFAULT_URL


def _make_record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts)).urn}>"


def render_record(page: Mapping, date: str) -> bytes:
    """Serialize a page as a response record, or as a revisit record if it references an ``original``."""
    digest = "sha1:" + base64.b32encode(page["digest"]).decode()
    original = page.get("original")
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % page["n_bytes"]
    )
    block += _BLANK_LINE + (b"" if original else page["payload"])
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(
            date, digest, page["page_id"], page.get("serial")
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": digest,
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(date, digest, original["page_id"], None),
            "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def parse_record(record: bytes) -> dict[str, object]:
    """Parse a record into the ``read_archives`` columns. Raise ``ValueError`` on a Content-Length mismatch."""
    header, _, body = record.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = int(fields.get("content-length", -1))
    if not version.startswith("WARC/") or body[length:] != _BLANK_LINE:
        raise ValueError(f"Damaged record {fields.get('warc-record-id')}")
    is_http = fields.get("content-type", "").startswith("application/http")
    return {
        "page_id": int(fields["warc-page-id"]) if "warc-page-id" in fields else None,
        "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_digest": fields.get("warc-payload-digest"),
        "payload": (
            body[:length].partition(_BLANK_LINE)[2] if is_http else body[:length]
        ),
    }


def _read_dictionary(archive: pa.NativeFile) -> tuple[zstandard.ZstdDecompressor, int]:
    """Return a decompressor and the offset of the first record. The archive must be positioned at its start."""
    magic, size = struct.unpack(
        _FRAME_HEADER, archive.read(struct.calcsize(_FRAME_HEADER))
    )
    if magic != DICTIONARY_FRAME_MAGIC:
        return zstandard.ZstdDecompressor(), 0
    dictionary = archive.read(size)
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = zstandard.decompress(dictionary)
    return (
        zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        ),
        archive.tell(),
    )


def unpack_records(archive: bytes | memoryview) -> Iterator[bytes]:
    """Yield the decompressed records of one file. Raise if a frame is truncated or fails its checksum."""
    decompressor, offset = _read_dictionary(pa.BufferReader(archive))
    while offset < len(archive):
        frame, chunks = decompressor.decompressobj(), []
        while not frame.eof:
            if not len(block := archive[offset : offset + 4096]):
                raise ValueError("The archive ends inside a record")
            chunks.append(frame.decompress(block))
            offset += len(block)
        offset -= len(frame.unused_data)
        yield b"".join(chunks)


def _train_dictionary(pages: DataFrame, n_pages: int, date: str) -> bytes:
    """Train a dictionary on up to ``SAMPLE_RECORDS`` random pages, truncating payloads to ``SAMPLE_RECORD_BYTES``."""
    sampled = pages.sample(min(1.0, 0.9 * SAMPLE_RECORDS / n_pages), seed=0).selectExpr(
        "page_id",
        "left(url, 2048) AS url",
        f"substring(payload, 1, {SAMPLE_RECORD_BYTES}) AS payload",
    )
    samples = [
        render_record(page.asDict(), date)
        for page in _with_payload_metadata(sampled).take(SAMPLE_RECORDS)
    ]
    # The trainer rejects very small sample sets but accepts duplicates, so pad by repeating the samples.
    samples *= -(-32 // len(samples))
    return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8).as_bytes()


def _write_files(
    pages: Iterator[Mapping],
    folder: str,
    dictionary: bytes,
    date: str,
    level: int,
    file_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Write uncommitted files with names unique to this task attempt, and yield the index of each."""
    file_system, path = files.resolve_arrow_path(folder)
    compressor = zstandard.ZstdCompressor(
        level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )
    for first_page in pages:
        name, index = uuid.uuid4().hex + SUFFIX, []
        file_system.create_dir(path)
        with file_system.open_output_stream(
            f"{path}/{name}{_IN_PROGRESS_SUFFIX}", None, buffer_size=1 << 20
        ) as out:
            offset = out.write(
                struct.pack(_FRAME_HEADER, DICTIONARY_FRAME_MAGIC, len(dictionary))
                + dictionary
            )
            for page in chain([first_page], pages):
                length = out.write(compressor.compress(render_record(page, date)))
                index.append((page["page_id"], offset, length))
                offset += length
                if offset >= file_bytes:
                    break
        columns = [pa.array(column, pa.int64()) for column in zip(*index)]
        yield pa.record_batch(
            [pa.repeat(name, len(index)), *columns],
            names=["file", "page_id", "offset", "length"],
        )


def _commit_files(names: Iterable[str], folder: str) -> None:
    file_system, path = files.resolve_arrow_path(folder)
    for name in names:
        if file_system.get_file_info(f"{path}/{name}").type == fs.FileType.NotFound:
            file_system.move(f"{path}/{name}{_IN_PROGRESS_SUFFIX}", f"{path}/{name}")


def _with_payload_metadata(pages: DataFrame) -> DataFrame:
    return pages.selectExpr(
        "*", "unhex(sha1(payload)) AS digest", "octet_length(payload) AS n_bytes"
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    level: int = 3,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Append one record per (``page_id``, ``url``, ``html``) row to a folder accessible to all executors.

    Return the index: ``file``, ``page_id``, and the frame's ``offset`` and ``length``. Payloads are deduplicated: the
    row with the lowest id becomes the response and the rest become revisits. Null ids sort last, the url breaks ties,
    and duplicate rows produce only one response. Null html becomes an empty payload, a missing url becomes
    ``about:blank``, and characters that are invalid in a URI are percent-encoded. Other columns are ignored. Empty
    input writes no files.

    Files keep an ``.open`` suffix until their task succeeds, so output from failed attempts is never read.
    """
    folder = files.qualify_path(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload_expr = "binary(coalesce(html, '')) AS payload"
    pages = pages.selectExpr(
        "bigint(page_id) AS page_id", "string(url) AS url", payload_expr
    )
    dedup_key = ["digest", "n_bytes", "second_hash"]
    order_by = "page_id IS NULL AS unnamed, page_id, url"
    # Add a second hash because SHA-1 collisions can be crafted.
    hashed = _with_payload_metadata(pages).selectExpr(
        "*", "xxhash64(payload) AS second_hash"
    )
    responses = aggregate(
        hashed, dedup_key, first=f"min(struct({order_by}, payload))"
    ).select("*", "first.*")

    metadata = stage(
        hashed.drop("payload").selectExpr(
            "*", "monotonically_increasing_id() AS serial"
        )
    )
    originals = aggregate(
        metadata, dedup_key, original=f"min(struct({order_by}, serial))", n="count(*)"
    )
    revisits = join_groups(metadata, originals.filter("n > 1"), dedup_key).filter(
        "serial != original.serial"
    )
    n_pages = metadata.count()
    dictionary = _train_dictionary(pages, n_pages, date) if n_pages else b""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            page for chunk in steps(batches, "payload") for page in chunk.to_pylist()
        )
        return _write_files(rows, folder, dictionary, date, level, file_bytes)

    records = responses.unionByName(revisits, allowMissingColumns=True)
    records = records.select(
        "page_id", "url", "digest", "n_bytes", "payload", "serial", "original"
    )
    index = stage(
        records.mapInArrow(
            write_partition, "file string, page_id bigint, offset bigint, length bigint"
        )
    )
    index.select("file").distinct().foreachPartition(
        lambda rows: _commit_files((row.file for row in rows), folder)
    )
    return index


def _parse_record_batches(records: Iterable[bytes]) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for record in records:
        buffer.append(parse_record(record))
        n_bytes += len(record)
        if n_bytes >= BATCH_SIZE_LIMIT:
            yield pa.RecordBatch.from_pylist(buffer, _RECORD_ARROW_SCHEMA)
            buffer, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _RECORD_ARROW_SCHEMA)


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    archives = (
        memoryview(content.as_buffer())
        for batch in batches
        for content in batch["content"]
    )
    return _parse_record_batches(chain.from_iterable(map(unpack_records, archives)))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the committed archives in a folder, one row per record. Each task loads whole files into memory.

    The columns are ``page_id``, ``url``, ``record_type``, ``record_id``, ``refers_to_record``, the declared
    ``payload_digest`` and the ``payload``, which is empty for revisits. A missing folder gives an empty DataFrame.
    """
    if not files.exists(spark, folder):
        return spark.createDataFrame([], _RECORD_SCHEMA_DDL)
    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(folder)
    )
    return archives.select("content").mapInArrow(_read_files, _RECORD_SCHEMA_DDL)


def _fetch_records(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[bytes]:
    file_system, path = files.resolve_arrow_path(folder)
    entries = (entry for batch in batches for entry in batch.to_pylist())
    for name, file_entries in groupby(entries, itemgetter("file")):
        with file_system.open_input_file(f"{path}/{name}") as archive:
            decompressor, _ = _read_dictionary(archive)
            for entry in file_entries:
                yield decompressor.decompress(
                    archive.read_at(entry["length"], entry["offset"])
                )


def read_indexed_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records referenced by rows of a ``write_archives`` index, using the ``read_archives`` schema.

    Only the referenced frames and their files' dictionaries are read. Duplicate index rows produce duplicate records,
    and rows with a null ``file``, ``offset`` or ``length`` are skipped. Other columns are ignored.
    """
    folder = files.qualify_path(index.sparkSession, folder)
    entries = (
        index.select("file", "offset", "length").dropna().hint("rebalance", "file")
    )
    sorted_entries = entries.sortWithinPartitions("file", "offset")
    return sorted_entries.mapInArrow(
        lambda batches: _parse_record_batches(_fetch_records(batches, folder)),
        _RECORD_SCHEMA_DDL,
    )


def resolve_revisits(records: DataFrame, **payload_exprs: str) -> DataFrame:
    """Return each record's ``page_id``, ``url`` and ``record_type``, plus named SQL expressions over its ``payload``.

    A revisit inherits the computed values from its response, whose ``page_id`` is returned as ``refers_to``. All of
    these are null if the response is missing. Only the computed values are shuffled, not the payloads.
    """
    fields = ", ".join(
        f"{expression} AS {name}" for name, expression in payload_exprs.items()
    )
    projected = stage(
        records.selectExpr("* EXCEPT (payload)", f"struct({fields}) AS values")
    )
    responses = projected.filter("record_type = 'response'")
    targets = responses.selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to", "values"
    )
    revisits = projected.filter("record_type = 'revisit'").drop("values")
    resolved = join_groups(
        revisits,
        targets.dropDuplicates(["refers_to_record"]),
        ["refers_to_record"],
        "left",
    )
    combined = responses.unionByName(resolved, allowMissingColumns=True)
    return combined.select("page_id", "url", "record_type", "refers_to", "values.*")
