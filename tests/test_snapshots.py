"""Tests for saving, loading and sampling snapshots."""

import csv
import math
from collections import Counter
from datetime import date, timedelta
from pathlib import Path

from lodgebook.operators import comparison
from lodgebook.plans import snapshots
from lodgebook.sources.tables import Tables
from tests.support.compare import collect_rows, read_table_rows, values
from tests.support.plain_crawl import group_rows
from tests.support.tables import START, card, fetch, page_html, write_tables

PLACES = [
    {"place_alias": "velmar", "slug": "Velmar"},
    {"place_alias": "other", "slug": "Other"},
]
HEADER = "url,room_info,basic_facilities\n"


def test_snapshots_are_plain_csv_files_in_result_order(spark, tmp_path, folder):
    titles = [f' "{number}", \\ \r\n\r ü ' for number in range(25)]
    cards = [card(title_text=title) for title in titles]
    fetch_log = [
        fetch(1, "?items_offset=20", page_html(cards[20:])),
        fetch(2, "", page_html(cards[:20], "1 – 20 of 25 stays")),
        fetch(3, "?superhost=true", page_html([])),
    ]
    snapshots.daily_csv_snapshots(
        spark,
        write_tables(tmp_path, places=PLACES, search_pages=fetch_log),
        folder.path,
    )

    def read_csv_rows(alias):
        [file] = Path(folder.snapshots().path).glob(
            f"files/2024-03-10/*/{alias}_2024-03-10.csv"
        )
        with file.open(newline="", encoding="utf-8") as handle:
            return list(csv.reader(handle))

    header, *rows = read_csv_rows("velmar")
    assert [row[1] for row in rows] == titles
    assert read_csv_rows("velmar_super_hosts") == [header] == [list("abcdefgh")]


def test_rerun_overwrites_only_its_own_snapshots(spark, tmp_path, folder):
    def save_snapshots(name, *fetch_log):
        tables = write_tables(
            tmp_path / name, places=PLACES, search_pages=list(fetch_log)
        )
        return snapshots.daily_csv_snapshots(spark, tables, folder.path)

    old_html = page_html([card(title_text="old")] * 2)
    tomorrow = START + timedelta(days=1)
    save_snapshots(
        "first",
        fetch(1, "", old_html),
        fetch(2, "", old_html, slug="Other"),
        fetch(3, "", old_html, tomorrow, run_id=2),
    )
    save_snapshots(
        "second",
        fetch(4, "", page_html([card(title_text="new")])),
        fetch(5, "", page_html([]), slug="Other"),
    )
    assert save_snapshots("nothing").isEmpty()

    store = folder.snapshots()
    assert values(store.index.read(), "search_alias", "day(scrape_day)", "n_rows") == [
        ("other", 10, 0),
        ("velmar", 10, 1),
        ("velmar", 11, 2),
    ]
    assert values(store.read(), "day(scrape_day)", "b") == [
        (10, "new"),
        (11, "old"),
        (11, "old"),
    ]
    assert values(store.read("velmar", START.date()), "b") == ["new"]
    assert (
        sum(
            file.endswith(".csv")
            for file in store.read("velmar", START.date()).inputFiles()
        )
        == 1
    )


def test_snapshots_round_trip_and_can_be_compared(spark, tmp_path, folder):
    special_alias = "_a/b:[c]* %41ü"
    tomorrow = START + timedelta(days=1)
    fetch_log = [
        fetch(1, "", page_html([card(1), card(2)])),
        fetch(2, "", page_html([card(1), card(3), card(4)]), tomorrow, run_id=2),
        fetch(3, "", page_html([]), slug="Odd"),
        fetch(4, "", page_html([card(5)]), tomorrow, run_id=2, slug="Odd"),
    ]
    tables = write_tables(
        tmp_path,
        places=[PLACES[0], {"place_alias": special_alias, "slug": "Odd"}],
        search_pages=fetch_log,
    )
    comparison_df = snapshots.snapshot_round_trip(spark, tables, folder.path)
    assert values(
        comparison_df, "file_name", "n_rows", "prev_rows", "a_matches", "c_matches"
    ) == [
        (f"{special_alias}_2024-03-10.csv", 0, None, None, None),
        (f"{special_alias}_2024-03-11.csv", 1, 0, 0, 0),
        ("velmar_2024-03-10.csv", 2, None, None, None),
        ("velmar_2024-03-11.csv", 3, 2, 1, 2),
    ]

    csv_dir = folder.snapshots().path
    loaded_df = snapshots.csv_snapshot_load(spark, tables, folder.path, csv_dir=csv_dir)
    loaded_df.write.parquet(f"{tables}/letter_rows.parquet")
    assert values(folder.table("loaded_snapshots").read(), "status") == ["sound"] * 6
    assert values(
        snapshots.snapshot_match_counts(spark, tables), "search_alias", "a_matches"
    ) == [("velmar", 1)]
    scanned_df = snapshots.multi_snapshot_scan(
        spark, tables, day=tomorrow.date(), labels=[""], csv_dir=csv_dir
    )
    assert values(scanned_df, "place_alias") == [
        special_alias,
        "velmar",
        "velmar",
        "velmar",
    ]


def test_malformed_files_and_records_are_quarantined(spark, tmp_path, folder):
    bodies = {
        "empty": "",
        "headless": "u,r,b\n",
        "mixed": f'{HEADER}u,r\n\nu,"r\n",\nu,r,"b',
    }
    files = [{"file_name": name, "body": body} for name, body in bodies.items()]
    loaded_df = snapshots.csv_snapshot_load(
        spark, write_tables(tmp_path, csv_files=files), folder.path
    )

    assert values(loaded_df, "row_no", "room_info", "basic_facilities") == [
        (1, "r\n", None)
    ]
    quarantined_df = (
        folder.table("loaded_snapshots").read().filter("status = 'quarantined'")
    )
    assert values(quarantined_df, "file_name", "row_no", "fault", "record") == [
        ("empty", None, "empty_file", None),
        ("headless", None, "bad_header", "u,r,b"),
        ("mixed", 0, "wrong_field_count", "u,r"),
        ("mixed", 2, "unclosed_quote", 'u,r,"b'),
    ]


def test_load_filters_by_layout(spark, tmp_path):
    files = [
        {"file_name": "x", "body": f"{HEADER},,"},
        {"file_name": "y", "body": "a,b,c,d,e,f,g,h\n,,,,,,,"},
    ]
    tables = write_tables(tmp_path, csv_files=files)
    assert values(
        snapshots.csv_snapshot_load(spark, tables, layouts=["letter"]), "file_name"
    ) == ["y"]


def test_large_files_and_fields_load_without_truncation(spark, tmp_path):
    body = (
        HEADER
        + 'u,"'
        + 'x""\r\n' * 200_000
        + '",b\n'
        + "u,r,b\n" * 50_000
        + "\n" * 100_000
    )
    loaded_df = snapshots.csv_snapshot_load(
        spark, write_tables(tmp_path, csv_files=[{"file_name": "long", "body": body}])
    )
    assert values(loaded_df, "count(*)", "max(length(room_info))") == [
        (50_001, 800_000)
    ]


def test_scan_applies_filters_to_files_on_disk(spark, tmp_path, folder):
    (tmp_path / "csv").mkdir()
    for alias, body in {
        "a b+c": f"{HEADER}u,r,b",
        "a b+c_x": "?",
        "other": f"{HEADER},,",
    }.items():
        (tmp_path / "csv" / f"{alias}_2024-05-01.csv").write_text(body)
    tables = write_tables(
        tmp_path, places=[*PLACES, {"place_alias": "a b+c", "slug": "Abc"}]
    )
    scanned_df = snapshots.multi_snapshot_scan(
        spark,
        tables,
        folder.path,
        day=date(2024, 5, 1),
        labels=["", "x", "y"],
        place_aliases=["a b+c"],
        csv_dir=str(tmp_path / "csv"),
    )
    assert values(scanned_df, "place_alias", "search_filter", "url") == [
        ("a b+c", "", "u")
    ]
    quarantined_df = (
        folder.table("scanned_snapshots").read().filter("status = 'quarantined'")
    )
    assert values(quarantined_df, "search_filter", "fault") == [
        ("x", "bad_header"),
        ("y", "missing_file"),
    ]


def test_sample_has_expected_size_and_is_unbiased(spark, tables_dir):
    rows_by_file = group_rows(
        read_table_rows(tables_dir, "list_rows"), lambda row: row["file_name"]
    )
    sampled_rows = collect_rows(snapshots.sample_snapshot_rows(spark, tables_dir))

    assert Counter(row["file_name"] for row in sampled_rows) == {
        name: min(len(rows), 10) for name, rows in rows_by_file.items()
    }
    assert len({(row["file_name"], row["row_no"]) for row in sampled_rows}) == len(
        sampled_rows
    )
    assert all(row in rows_by_file[row["file_name"]] for row in sampled_rows)
    centered_ranks = [
        (sum(other["row_no"] <= row["row_no"] for other in rows) - 0.5) / len(rows)
        - 0.5
        for row in sampled_rows
        if len(rows := rows_by_file[row["file_name"]]) > 10
    ]
    assert abs(sum(centered_ranks)) <= 1.5 * math.sqrt(len(centered_ranks))


def test_sample_depends_on_seed_not_partitioning(spark, awkward_dir):
    input_df = Tables(spark, awkward_dir).read("list_rows")

    def sample_keys(df, seed):
        return values(comparison.sample_rows(df, 3, seed), "file_name", "row_no")

    assert (
        sample_keys(input_df, 5)
        == sample_keys(input_df.repartition(7), 5)
        != sample_keys(input_df, 6)
    )
