"""Tests for the command-line interface."""

import json
from datetime import date

import pytest

from lodgebook import cli
from lodgebook.config import Selector
from tests.support.compare import values
from tests.support.tables import captured, write_tables


def test_parses_options_into_job_parameters():
    parse = cli.build_parser().parse_args
    args = parse(
        [
            "multi_snapshot_scan",
            "in",
            "--day",
            "2024-05-01",
            "--labels",
            "",
            "x",
            "--data-dir",
            "out",
        ]
    )
    assert (args.tables_dir, args.data_dir, args.day, args.labels) == (
        "in",
        "out",
        date(2024, 5, 1),
        ["", "x"],
    )
    assert (
        "strict" not in parse(["page_counts", "in"])
        and parse(["page_counts", "in", "--strict"]).strict
    )
    selector_args = parse(
        [
            "select_page_elements",
            "in",
            "--fields",
            '{"lead": {"tag": "p", "classes": ["lead"]}}',
        ]
    )
    assert selector_args.fields == {"lead": Selector("p", ("lead",))}


def test_jobs_that_write_data_require_data_dir(capsys):
    parse = cli.build_parser().parse_args
    assert "data_dir" not in parse(["price_index", "in"])
    with pytest.raises(SystemExit):
        parse(["crawl_all_places", "in"])
    assert "required: --data-dir" in capsys.readouterr().err


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.discover_jobs())


def test_job_uses_custom_site_config(spark, tmp_path):
    (tmp_path / "site.json").write_text(
        json.dumps({"host": "huts.example", "selectors": {"card": {"tag": "li"}}})
    )
    tables = write_tables(tmp_path, card_texts=[captured(1)])
    output = str(tmp_path / "result")
    cli.main(
        [
            "parse_card_identity",
            tables,
            "--site",
            str(tmp_path / "site.json"),
            "--output",
            output,
        ]
    )
    assert values(spark.read.parquet(output), "url") == ["http://huts.example/rooms/1"]
