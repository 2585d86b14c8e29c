import base64
import hashlib
import os
import struct
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
import zstandard

from lodgebook.llm import queries, warc
from tests.llm.corpus import to_multiset, make_df, make_document

SCHEMA = "page_id bigint, url string, html string"
# Synthetic pages, some of which mimic WARC record boundaries or attempt header injection.
EDGE_CASE_PAGES = [
    (9001, None, None),
    (9002, "", ""),
    (
        9003,
        "http://a.example/ü x\r\nWARC-Type: revisit",
        "<p>ü🙂</p>\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00",
    ),
    (9005, "http://a.example/copy", "<p>twice</p>"),
    (9004, "http://a.example/first", "<p>twice</p>"),
    (9004, "http://a.example/first", "<p>twice</p>"),
    (None, "http://a.example/unnamed", "<p>twice</p>"),
    (None, "http://a.example/alone", "<p>alone</p>"),
    (9006, "http://a.example/long", make_document(1, n_lines=40_000)),
]


@pytest.fixture(scope="module")
def pages(sample_dir) -> list[tuple]:
    return list(zip(*pq.read_table(f"{sample_dir}/pages.parquet").to_pydict().values()))


@pytest.mark.parametrize(
    "chosen", [slice(None), slice(1), slice(0)], ids=["all", "one_empty_page", "none"]
)
def test_pages_round_trip_through_archives(spark, pages, tmp_path, chosen):
    rows = [*EDGE_CASE_PAGES, *pages][chosen]
    make_df(spark, rows, SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    expected, response_ids = [], {}
    for page_id, _, html in sorted(rows, key=lambda page: (page[0] is None, page[0])):
        payload = (html or "").encode()
        type_and_ref = (
            ("revisit", response_ids[payload])
            if payload in response_ids
            else ("response", None)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
        response_ids.setdefault(payload, page_id)
    assert to_multiset(
        queries.archived_pages(spark, str(tmp_path)).collect()
    ) == to_multiset(expected)


@pytest.fixture(scope="module")
def archives(spark, pages, tmp_path_factory):
    folder = tmp_path_factory.mktemp("archives") / "with blank"
    warc_date = datetime(2024, 2, 1, tzinfo=UTC)
    return (
        folder,
        warc.write_archives(
            make_df(spark, pages, SCHEMA), str(folder), warc_date, file_bytes=150_000
        ).collect(),
    )


def test_each_record_decompresses_independently_with_file_dictionary(archives, pages):
    (folder, index), payloads = archives, {
        page_id: html.encode() for page_id, _, html in pages
    }
    assert (
        sorted(os.listdir(folder)) == sorted({entry.file for entry in index})
        and len(os.listdir(folder)) > 3
    )
    size_without_dict = 0
    for entry in index:
        data = (folder / entry.file).read_bytes()
        magic, dict_size = struct.unpack_from("<II", data)
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(data[8 : 8 + dict_size])
        )
        record = decompressor.decompress(
            data[entry.offset : entry.offset + entry.length], allow_extra_data=False
        )
        assert magic == 0x184D2A5D and record.startswith(
            b"WARC/1.1\r\nWARC-Type: response\r\n"
        )
        assert b"\r\nWARC-Date: 2024-02-01T00:00:00Z\r\n" in record
        assert record.endswith(b"\r\n\r\n" + payloads.pop(entry.page_id) + b"\r\n\r\n")
        size_without_dict += len(zstandard.compress(record))
    assert not payloads
    assert sum(entry.length for entry in index) < 0.8 * size_without_dict


def test_index_lookup_reads_only_requested_records(spark, archives, pages, tmp_path):
    (folder, index), payloads = archives, {
        page_id: html.encode() for page_id, _, html in pages
    }
    requested = index[::7]
    file_contents = {
        entry.file: bytearray((folder / entry.file).read_bytes()) for entry in index
    }
    for entry in set(index).difference(requested):
        # Zero out unrequested records so that decoding any of them would fail.
        file_contents[entry.file][entry.offset : entry.offset + entry.length] = bytes(
            entry.length
        )
    for name, data in file_contents.items():
        (tmp_path / name).write_bytes(data)

    schema = "file string, page_id bigint, offset bigint, length bigint"
    index_df = spark.createDataFrame(
        [*requested, requested[0], (None, 1, None, None)], schema
    )
    actual_df = warc.read_indexed_records(index_df, str(tmp_path)).select(
        "page_id", "payload"
    )
    assert to_multiset(actual_df.collect()) == to_multiset(
        (entry.page_id, payloads[entry.page_id]) for entry in [*requested, requested[0]]
    )
    assert warc.read_indexed_records(index_df.limit(0), str(tmp_path)).isEmpty()


def test_ignores_partial_files_from_failed_task_attempts(spark, archives, tmp_path):
    folder, index = archives
    data = (folder / index[0].file).read_bytes()
    (tmp_path / "kept.warc.zst").write_bytes(data)
    (tmp_path / "lost.warc.zst.open").write_bytes(data[:-9])
    assert warc.read_archives(spark, str(tmp_path)).count() == sum(
        entry.file == index[0].file for entry in index
    )


def test_truncated_or_corrupt_data_raises(archives):
    folder, index = archives
    # The file and the record are corrupted on purpose.
    data = (folder / index[0].file).read_bytes()
    with pytest.raises(ValueError, match="ends inside"):
        list(warc.unpack_records(data[:-9]))
    with pytest.raises(zstandard.ZstdError):
        list(warc.unpack_records(data[:-1] + bytes([data[-1] ^ 1])))
    with pytest.raises(ValueError, match="Damaged"):
        warc.parse_record(next(warc.unpack_records(data))[:-5])
