"""Tests for selector repair, simulating a site redesign by renaming CSS classes."""

import re
from datetime import date

import pytest

from lodgebook.plans import extraction
from tests.support.compare import assert_same_rows, read_table_rows, values
from tests.support.tables import card, fetch, page_html, write_tables

REDESIGN_DAY = date(2024, 2, 6)
SELECTOR_CLASSES = [
    "stay-card",
    "top-row",
    "info-line",
    "price-box",
    "rating-box",
    "score",
    "sr-note",
    "result-count",
]
OTHER_CLASSES = ["foot", "muted", "badge", "promoted", "wide", "grid"]


@pytest.fixture(scope="module")
def log(sample_dir):
    return [
        page
        for page in read_table_rows(sample_dir, "search_pages")
        if page["fetched_at"].date() <= REDESIGN_DAY
    ]


def apply_redesign(pages, class_mapping):
    def rename_classes(attr_match):
        return re.sub(
            r"[\w-]+",
            lambda match: class_mapping.get(match[0], match[0]),
            attr_match[0],
        )

    return [
        (
            {
                **page,
                "html": re.sub(
                    r"""(?i)class=("[^"]*"|'[^']*'|[\w-]+)""",
                    rename_classes,
                    page["html"],
                ),
            }
            if page["html"] and page["fetched_at"].date() == REDESIGN_DAY
            else page
        )
        for page in pages
    ]


@pytest.mark.parametrize(
    "renamed",
    [["stay-card"], SELECTOR_CLASSES + OTHER_CLASSES],
    ids=["one class", "every class"],
)
def test_repair_detects_renamed_classes_and_extracts_same_cards(
    spark, log, tmp_path, folder, renamed
):
    class_mapping = {name: f"_x{index}" for index, name in enumerate(renamed)}
    tables = write_tables(
        tmp_path / "after", search_pages=apply_redesign(log, class_mapping)
    )
    repaired_df = extraction.repair_selectors(spark, tables, folder.path)

    detected_classes = set(
        values(folder.report("selector_replacements").read(), "class_name")
    )
    assert detected_classes == {
        class_mapping[name] for name in renamed if name in SELECTOR_CLASSES
    }
    original_pages = [page for page in log if page["fetched_at"].date() == REDESIGN_DAY]
    expected_df = extraction.extract_cards(
        spark, write_tables(tmp_path / "before", search_pages=original_pages)
    )
    assert_same_rows(repaired_df.drop("repaired_fields"), expected_df)


def test_repair_handles_failed_empty_and_duplicate_pages(spark, tmp_path):
    old_html = page_html([card(1), card(2, price_text=None, href=None)])
    new_page = fetch(5, "", old_html.replace("price-box", "cost"))
    pages = [
        fetch(1, "", old_html),
        fetch(2, "", None),
        fetch(3, "", ""),
        fetch(4, "", "<div class=error>503"),
        new_page,
        new_page,
    ]
    repaired_df = extraction.repair_selectors(
        spark, write_tables(tmp_path, search_pages=pages)
    )
    assert values(repaired_df, "page_id", "price_text", "repaired_fields") == [
        (5, "Price:$85 / night", "price_text"),
        (5, None, "price_text"),
    ]


def test_repair_ignores_renamed_non_selector_classes(spark, log, tmp_path, folder):
    tables = write_tables(
        tmp_path, search_pages=apply_redesign(log, {"badge": "ribbon", "foot": "base"})
    )
    assert extraction.repair_selectors(spark, tables, folder.path).isEmpty()
    assert folder.report("selector_replacements").read().isEmpty()
