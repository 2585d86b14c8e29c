"""Tests for maintenance of the datasets, facility vocabulary and current listings."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lodgebook.plans import facilities, parsing, planning, upkeep
from lodgebook.schemas import SchemaError
from lodgebook.sources.datasets import PlaceDatasets
from lodgebook.sources.tables import MAX_SETTING_ROWS, Tables
from tests.support.compare import assert_same_rows, collect_rows, values
from tests.support.tables import START, captured, stored, write_tables


def answer(answer_id, facility, column_name, is_new="y"):
    return {
        "answer_id": answer_id,
        "facility": facility,
        "is_new": is_new,
        "column_name": column_name,
    }


@pytest.mark.parametrize(
    "job",
    [
        upkeep.append_to_datasets,
        upkeep.conform_datasets,
        upkeep.compact_datasets,
        upkeep.legacy_backfill,
        upkeep.listing_versions,
        facilities.extend_facility_schema,
    ],
)
def test_job_is_idempotent(spark, awkward_dir, folder, job):
    first_run_rows = collect_rows(job(spark, awkward_dir, folder.path))
    assert_same_rows(job(spark, awkward_dir, folder.path), first_run_rows)


def test_conform_rejects_missing_columns(spark, tmp_path):
    tables = write_tables(tmp_path, listing_history=[stored(1)])
    path = f"{tables}/listing_history.parquet"
    pq.write_table(pq.read_table(path).drop_columns("pool_bool"), path)
    with pytest.raises(SchemaError, match="pool_bool is missing"):
        upkeep.conform_datasets(spark, tables)


def test_current_listings_upsert_is_independent_of_batching(spark, tmp_path, folder):
    history = [
        stored(1, number=1, day=20),
        stored(2, number=2, day=None),
        stored(3, number=4, ds=str(START)),
    ]
    cards = [
        captured(1, number=3, price_text="$1"),
        captured(3, number=3, price_text="$3"),
        captured(2, number=3, price_text="$2"),
        captured(4, number=3, at=START - timedelta(days=1), price_text="$4"),
        captured(5, number=1, price_text="$5"),
        captured(6, number=2, price_text="free"),
        captured(7, number=4, price_text="$7"),
        captured(8, href=None),
    ]
    for batch_id, batch in enumerate([cards[:1], cards[1:2], cards[2:]]):
        tables = write_tables(
            tmp_path / str(batch_id), listing_history=history, card_texts=batch
        )
        upkeep.current_listings_upsert(spark, tables, folder.path)
    tables = write_tables(tmp_path / "all", listing_history=history, card_texts=cards)
    single_batch_df = upkeep.current_listings_upsert(spark, tables)
    rerun_df = upkeep.current_listings_upsert(spark, tables, folder.path)

    assert values(single_batch_df, "right(url, 1)", "price", "outcome") == [
        ("1", 85.0, "kept"),
        ("2", None, "updated"),
        ("3", 3.0, "inserted"),
        ("4", 85.0, "kept"),
    ]
    assert_same_rows(
        rerun_df, single_batch_df.selectExpr("* EXCEPT (outcome)", "'kept' AS outcome")
    )
    assert values(folder.report("cards_without_link").read(), "card_id") == [8]


def test_new_facilities_add_columns_to_existing_rows(spark, tmp_path, folder):
    def write_inputs(name, card, *answers):
        return write_tables(
            tmp_path / name,
            listing_history=[stored(1)],
            card_texts=[card],
            facility_answers=answers,
        )

    upkeep.append_to_datasets(
        spark, write_inputs("before", captured(1, facility_text="Wifi")), folder.path
    )
    answers = [
        answer(1, "Moat", None, is_new="n"),
        answer(2, "Moat", "exit"),
        answer(3, "Moat", "Wifi_Bool"),
        answer(4, "Moat", "moat & bridge"),
        answer(5, "Moat", "ditch_bool"),
        answer(6, "Wifi", "net_bool"),
        answer(7, "Keep", ""),
    ]
    facilities.extend_facility_schema(
        spark,
        write_inputs("change", captured(2, facility_text="Moat"), *answers),
        folder.path,
    )
    result_df = upkeep.append_to_datasets(
        spark, write_inputs("after", captured(3, facility_text="Moat")), folder.path
    )

    assert values(result_df, "origin", "source_id", "`moat & bridge`") == [
        ("new", 1, False),
        ("new", 2, True),
        ("new", 3, True),
        ("stored", 1, False),
    ]
    assert values(folder.report("refused_answers").read(), "answer_id", "refusal") == [
        (1, "not_accepted"),
        (2, "gave_up"),
        (3, "name_taken"),
        (5, "answered_before"),
        (6, "already_known"),
        (7, "no_name"),
    ]

    later_tables = write_inputs(
        "later",
        captured(4, facility_text="Keep · Moat"),
        answer(8, "Keep", "keep_bool"),
    )
    vocabulary_df = facilities.extend_facility_schema(
        spark, later_tables, folder.path
    ).filter("flag_pos > 36")
    assert values(vocabulary_df, "flag_pos", "facility", "n_cards") == [
        (37, "Moat", 3),
        (38, "Keep", 1),
    ]
    assert folder.vocabulary(Tables(spark, later_tables))[-1].column == "keep_bool"


def test_conform_and_compact_rewrite_existing_datasets(spark, tmp_path, folder):
    history = [
        stored(1, search_filter=None),
        stored(2, search_filter=None),
        stored(3, number=2),
    ]
    tables = write_tables(
        tmp_path, listing_history=history, card_texts=[captured(1), captured(2)]
    )
    upkeep.append_to_datasets(spark, tables, folder.path)

    conformed_df = upkeep.conform_datasets(spark, tables, folder.path)
    assert values(conformed_df, "row_id", "search_filter", "gym_bool") == [
        (row_id, "", False) for row_id in (1, 2, 3)
    ]
    assert values(
        upkeep.compact_datasets(spark, tables, folder.path), "row_id", "n_copies"
    ) == [(1, 2), (3, 1)]
    result_df = upkeep.append_to_datasets(spark, tables, folder.path)
    assert values(result_df, "origin", "source_id") == [
        ("new", 1),
        ("new", 2),
        ("stored", 1),
        ("stored", 3),
    ]


def test_history_is_reimported_only_when_changed(spark, tmp_path, folder, monkeypatch):
    tables = write_tables(tmp_path, listing_history=[stored(1)], card_texts=[])
    upkeep.append_to_datasets(spark, tables, folder.path)
    appended = []
    original_append = PlaceDatasets.append
    monkeypatch.setattr(
        PlaceDatasets, "append", lambda *args: appended.extend(original_append(*args))
    )
    upkeep.append_to_datasets(spark, tables, folder.path)
    assert not appended

    write_tables(tmp_path, listing_history=[stored(1), stored(2)])
    assert values(
        upkeep.append_to_datasets(spark, tables, folder.path), "source_id"
    ) == [1, 2]


def test_new_flags_are_backfilled_despite_column_name_collisions(
    spark, tmp_path, folder
):
    column_names = {
        "Sauna": "run_id",
        "Café": "café_bool",
        "Bar": "CAFÉ_bool",
        "Moat": "Origin",
        "Keep": "other_origin",
    }
    answers = [
        answer(answer_id, *pair) for answer_id, pair in enumerate(column_names.items())
    ]
    cards = [
        captured(1, facility_text="Sauna · Café"),
        captured(2, facility_text="Wifi · Sauna · Moat"),
    ]
    tables = write_tables(
        tmp_path,
        listing_history=[stored(1)],
        card_texts=cards,
        facility_answers=answers,
    )
    upkeep.append_to_datasets(spark, tables, folder.path)

    new_facilities_df = facilities.extend_facility_schema(
        spark, tables, folder.path
    ).filter("flag_pos > 36")
    expected = zip(range(37, 42), column_names.values(), [2, 1, 0, 1, 0])
    assert values(new_facilities_df, "flag_pos", "column_name", "n_cards") == list(
        expected
    )
    upkeep.compact_datasets(spark, tables, folder.path)
    result_df = upkeep.append_to_datasets(spark, tables, folder.path)
    flags = values(result_df, "run_id_37_bool", "`café_bool`", "`CAFÉ_39_bool`")
    assert flags == [(False, False, False), (True, False, False), (True, True, False)]


def test_append_succeeds_after_rejected_schema_extension(spark, tmp_path, folder):
    answers = [
        answer(answer_id, f"Thing {answer_id}", f"thing_{answer_id}")
        for answer_id in range(MAX_SETTING_ROWS + 1)
    ]
    tables = write_tables(
        tmp_path,
        listing_history=[stored(1)],
        card_texts=[captured(1)],
        facility_answers=answers,
    )
    with pytest.raises(ValueError, match="added facilities"):
        facilities.extend_facility_schema(spark, tables, folder.path)
    assert upkeep.append_to_datasets(spark, tables, folder.path).count() == 2


def test_each_card_is_either_valid_or_quarantined(spark, tmp_path, folder):
    cards = [
        captured(1),
        captured(2, rating_text="New", facility_text=None),
        captured(3, href=None, room_text="Loft"),
    ]
    tables = write_tables(tmp_path / "mixed", card_texts=cards)
    with pytest.raises(Exception, match="Unreadable card 3: no_link, bad_room_info"):
        parsing.validate_cards(spark, tables, folder.path, strict=True)
    validation_table = folder.table("checked_cards")
    assert not validation_table.exists()

    parsing.validate_cards(spark, tables, folder.path)
    assert values(validation_table.read(), "card_id", "status", "reasons") == [
        (1, "sound", []),
        (2, "sound", []),
        (3, "quarantined", ["no_link", "bad_room_info"]),
    ]
    assert {
        Path(file).parent.name for file in validation_table.read().inputFiles()
    } == {"status=sound", "status=quarantined"}
    assert parsing.validate_cards(
        spark, write_tables(tmp_path / "sound", card_texts=cards[:2]), strict=True
    ).isEmpty()


def test_invalid_place_lists_are_reported(spark, tmp_path, folder):
    lists = [(["A--B"], ["a"]), (None, []), (["A"], []), (["A"], [None]), ([], [])]
    rows = [
        {"list_id": list_id, "slugs": slugs, "aliases": aliases}
        for list_id, (slugs, aliases) in enumerate(lists)
    ]
    paired_df = planning.pair_place_lists(
        spark, write_tables(tmp_path, place_lists=rows, places=[]), folder.path
    )
    assert values(paired_df, "list_id", "city") == [(0, "A")]
    assert values(folder.report("invalid_place_lists").read(), "list_id", "reason") == [
        (1, "missing_list"),
        (2, "unequal_lengths"),
        (3, "null_entry"),
    ]
