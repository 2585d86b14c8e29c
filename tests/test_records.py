"""Check that parsing and validating cards in a single pass matches running each step separately."""

from lodgebook.config import STANDARD_FACILITIES, Facility
from lodgebook.operators import records
from lodgebook.schemas import CARD_TEXT_COLUMNS
from lodgebook.sources.scratch import stage
from lodgebook.sources.tables import Tables
from tests.support.compare import assert_same_rows, collect_rows


def test_validated_records_match_separate_passes_when_flag_names_collide(
    spark, tables_dir
):
    vocabulary = [
        *STANDARD_FACILITIES,
        Facility("Sauna", "href"),
        Facility("Boat dock", "reasons"),
    ]
    cards_df = Tables(spark, tables_dir).read("card_texts")
    validated_df = stage(
        records.build_validated_records(cards_df, vocabulary, ["card_id"], ["card_id"])
    )

    assert_same_rows(
        validated_df.drop("fault"),
        collect_rows(records.build_storage_records(cards_df, vocabulary, ["card_id"])),
    )
    invalid_df = records.with_validation_errors(
        cards_df.select("card_id", *CARD_TEXT_COLUMNS), vocabulary
    ).filter("size(reasons) > 0")
    assert_same_rows(
        validated_df.filter("fault IS NOT NULL").select("fault.*"),
        collect_rows(invalid_df),
    )
