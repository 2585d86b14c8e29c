"""Tests for the physical plan properties that jobs rely on for performance at scale."""

import re

import pytest

from lodgebook.operators import records
from lodgebook.operators.grouping import aggregate, join_groups
from lodgebook.plans import analysis, extraction, parsing, planning, snapshots
from lodgebook.schemas import record_types
from lodgebook.sources.tables import INPUT_TASKS_SETTING, Tables
from tests.support.compare import values


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def as_if_large(settings):
    """Disable automatic broadcast joins so that queries are planned as they would be for large tables."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 10_000,
        }
    )


@pytest.mark.parametrize(
    "job",
    [
        extraction.listings_from_pages,
        extraction.extract_cards,
        extraction.selector_health,
        extraction.markup_class_census,
        planning.next_page_urls,
        planning.search_completeness,
    ],
)
def test_html_is_parsed_once_and_never_shuffled(spark, sample_dir, as_if_large, job):
    downstream_plan, upstream_plan = get_physical_plan(job(spark, sample_dir)).split(
        "MapInArrow"
    )
    assert "html#" not in downstream_plan
    assert "Exchange" not in upstream_plan[: upstream_plan.index("FileScan")]


@pytest.mark.parametrize(
    "job",
    [
        planning.search_plan,
        parsing.parse_room_info,
        snapshots.clean_facilities,
        snapshots.stack_snapshot_layouts,
    ],
)
def test_row_level_jobs_avoid_python_udfs_and_shuffles(
    spark, sample_dir, as_if_large, job
):
    assert not re.search(
        "Exchange|Join|Cartesian|Python|Arrow",
        get_physical_plan(job(spark, sample_dir)),
    )


def test_input_is_repartitioned_when_configured(spark, sample_dir, settings):
    settings({INPUT_TASKS_SETTING: 5})
    assert Tables(spark, sample_dir).fetch_log().rdd.getNumPartitions() == 5


def test_history_scans_use_column_pruning_and_predicate_pushdown(
    spark, sample_dir, as_if_large
):
    plan = get_physical_plan(analysis.price_changes(spark, sample_dir))
    assert "ReadSchema: struct<row_id:bigint,ds:string,url:string,price:double>" in plan
    assert "GreaterThan(price,0.0)" in plan


@pytest.mark.parametrize(
    "job",
    [
        analysis.top_rated_listings,
        snapshots.sample_snapshot_rows,
        snapshots.snapshot_head_tail,
    ],
)
def test_window_group_limits_apply_before_shuffle(spark, sample_dir, job):
    plan = get_physical_plan(job(spark, sample_dir))
    assert (
        len(re.findall("WindowGroupLimit.*Partial", plan)) == plan.count("Window [") > 0
    )


def test_listing_record_codegen_stays_below_jit_method_size_limit(
    spark, sample_dir, capsys
):
    tables = Tables(spark, sample_dir)
    records.build_listing_records(
        tables.read("card_texts"), tables.vocabulary(), ["card_id"]
    ).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


SMALL_PARTITIONS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.shuffle.partitions": 32,
}


def test_join_groups_splits_skewed_partition(spark, as_if_large, settings):
    settings(SMALL_PARTITIONS)
    df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS x"
    )
    joined_df = join_groups(df, aggregate(df, ["key"], n="count(*)"), ["key"])
    assert len(joined_df.collect()) == 90_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_skewed_place_is_written_by_multiple_tasks(spark, folder, settings):
    settings(SMALL_PARTITIONS)
    null_cols = [
        f"CAST(NULL AS {dtype.simpleString()}) AS {name}"
        for name, dtype in record_types().items()
    ]
    place_col = "IF(id % 3 = 0, 'hot', string(id % 20)) AS place_alias"
    df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "'new' AS origin", "id AS source_id", place_col, *null_cols
    )
    folder.datasets().append(df)
    files_df = (
        folder.datasets()
        .read()
        .selectExpr("place_alias", "input_file_name()")
        .distinct()
    )
    counts_df = aggregate(files_df, ["place_alias"], n_files="count(*)")
    # Spark splits the entire skewed shuffle partition, so other places that hash to it are split too.
    skewed_df = counts_df.filter("pmod(hash(place_alias), 32) = pmod(hash('hot'), 32)")
    assert (
        values(counts_df.filter("n_files > 2"), "place_alias")
        == values(skewed_df, "place_alias")
        == ["13", "hot"]
    )
