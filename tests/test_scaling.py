"""Scalability tests for jobs that process many places and records. All test data is synthetic."""

import re
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest

from lodgebook import session
from lodgebook.operators import models
from lodgebook.operators.grouping import last_by, with_global_row_number
from lodgebook.operators.history import build_scd2_versions
from lodgebook.plans import analysis, modelling, recording, snapshots, upkeep
from lodgebook.sources import datasets as storage
from lodgebook.sources import files, place_files
from lodgebook.sources.tables import Tables
from tests.support.compare import assert_same_rows, collect_rows, values
from tests.support.tables import captured, card, fetch, page_html, stored, write_tables
from tests.test_plan_shapes import get_physical_plan
from tests.test_storage import history

EDGE_CASE_PLACES = ["", "007", "a/{b}* ü", "%41+=", "_hidden"]
UNMERGED_PARTITIONS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1,
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": 1,
}


@pytest.fixture
def tables(tmp_path):
    return write_tables(
        tmp_path / "tables",
        places=[{"place_alias": "velmar", "slug": "Velmar"}],
        listing_history=[
            stored(1),
            stored(2),
            stored(3, number=2, search_filter="super_hosts"),
        ],
        card_texts=[captured(1)],
        search_pages=[fetch(1, "", page_html([card(3), card(4)]))],
        letter_rows=[{"file_name": "velmar_2024-01-02.csv", "row_no": 0}],
        facility_answers=[],
    )


@pytest.fixture
def listed_on_driver(monkeypatch):
    """Capture the place and snapshot directories whose files are listed on the driver."""
    listed_paths = []
    original_load = files.load_partitioned

    def load_spy(spark, reader, paths):
        listed_paths.extend(path for path in paths if "/keys/" not in path)
        return original_load(spark, reader, paths)

    monkeypatch.setattr(files, "load_partitioned", load_spy)
    return listed_paths


@pytest.fixture
def record_plans(monkeypatch, settings):
    """Capture the physical plans of record writes, with auto-broadcast disabled to simulate large tables."""
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    plans, original_write = [], storage._write

    def write_spy(df, folder, partition):
        if partition == "place_alias":
            plans.append(get_physical_plan(df))
        original_write(df, folder, partition)

    monkeypatch.setattr(storage, "_write", write_spy)
    return plans


@pytest.fixture
def listing_plans(monkeypatch):
    """Capture the physical plans the models use to select the latest row per listing."""
    plans, checkpoint = [], models.checkpoint
    monkeypatch.setattr(
        models,
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or checkpoint(df),
    )
    return plans


def has_sort_before_shuffle(plan):
    return "Sort" in plan.rpartition("Exchange")[2]


def test_scan_is_point_in_time_and_not_broadcast(spark, folder, capsys):
    datasets = folder.datasets()
    datasets.append(
        history(
            spark,
            *(stored(n, place_alias=alias) for n, alias in enumerate(EDGE_CASE_PLACES)),
        )
    )
    scanned_df = datasets.scan()
    expected = collect_rows(datasets.read())
    datasets.append(history(spark, stored(9, place_alias="007")))

    assert_same_rows(scanned_df, expected)
    assert values(scanned_df, "place_alias") == sorted(EDGE_CASE_PLACES)
    spark.range(10**9).toDF("row_id").join(scanned_df, "row_id", "left_anti").explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_compaction_shuffles_each_record_once(spark, tables, record_plans, monkeypatch):
    monkeypatch.setattr(storage, "ROWS_PER_PART", 1, raising=False)
    assert values(upkeep.compact_datasets(spark, tables), "row_id", "n_copies") == [
        (1, 2),
        (3, 1),
    ]
    [plan] = record_plans
    # Expect one shuffle for the history rows and one for all other rows.
    assert plan.count("Exchange hashpartitioning") == 2 and "SortMergeJoin" not in plan


def test_global_row_number_prunes_data_columns_when_sizing_ranges(spark):
    assert "ReadSchema: struct<part:int,serial:bigint>" in get_physical_plan(
        with_global_row_number(spark.range(9), ["id"], "position")
    )


def test_conform_avoids_history_self_join(spark, tables, record_plans):
    assert values(upkeep.conform_datasets(spark, tables), "row_id", "gym_bool") == [
        (1, False),
        (2, False),
        (3, False),
    ]
    [plan] = record_plans
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_snapshot_lookup_uses_index_instead_of_file_listing(
    spark, tables, listed_on_driver
):
    assert values(
        snapshots.snapshot_round_trip(spark, tables), "file_name", "n_rows"
    ) == [("velmar_2024-03-10.csv", 2)]
    assert not listed_on_driver


def test_record_searches_avoids_driver_file_listing(
    spark, tables, folder, listed_on_driver
):
    assert values(
        recording.record_searches(spark, tables, folder.path), "page_id", "n_records"
    ) == [(1, 2)]
    assert values(folder.datasets().read(place_alias="velmar"), "card_pos") == [0, 1]
    assert [Path(path).name for path in listed_on_driver] == ["place_alias=velmar"]


def test_write_task_retry_does_not_duplicate_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        place_files,
        "TaskContext",
        SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 3)),
    )
    aliases = [None, "", *["large"] * 40, "small"]
    batches = [
        pa.record_batch({"place_alias": pa.array([a], pa.string()), "n": [n]})
        for n, a in enumerate(aliases)
    ]

    def yield_then_fail():
        yield from batches[:30]
        raise OSError("disk on fire")

    with pytest.raises(OSError):
        list(place_files._write_files(yield_then_fail(), f"file:{tmp_path}", "one"))
    assert values(spark.read.parquet(str(tmp_path)), "n") == [0, 1]
    list(place_files._write_files(iter(batches), f"file:{tmp_path}", "one"))
    assert values(spark.read.parquet(str(tmp_path)), "n") == list(range(len(aliases)))


def test_daily_job_reads_back_records_without_sorting(
    spark, tables, settings, listed_on_driver
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    appended_df = recording.crawl_all_places(spark, tables)
    assert "Sort [page_id" not in get_physical_plan(appended_df)
    assert values(appended_df, "page_id", "card_pos") == [(1, 0), (1, 1)]
    assert not listed_on_driver


def test_price_model_avoids_sort_before_shuffle(spark, tables, listing_plans):
    assert values(modelling.price_model(spark, tables), "price") == [85.0, 85.0]
    assert [has_sort_before_shuffle(plan) for plan in listing_plans] == [False]


def test_last_by_splits_skewed_key_across_tasks(spark, settings):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"})
    skewed_df = spark.range(0, 40_000, numPartitions=8).selectExpr(
        "IF(id < 9, id, 9) AS key", "id", "md5(string(id)) AS x"
    )
    latest_df = last_by(skewed_df, ["key"], ["id"], ["id", "x"], n="count(*)")
    assert sorted((row.id, row.n) for row in latest_df.collect()) == [
        *((n, 1) for n in range(9)),
        (39_999, 39_991),
    ]
    assert "skewed" in get_physical_plan(latest_df)


def test_daily_listings_aggregate_once_after_repartitioning(spark, tmp_path):
    rows = [
        stored(n, search_filter=label)
        for n, label in enumerate([None, "", "super_hosts", "super_hosts"])
    ]
    listings_df = analysis.daily_listings(
        spark, write_tables(tmp_path, listing_history=rows)
    )
    assert (
        get_physical_plan(listings_df).count("Exchange") == 2
        and "Aggregate" not in get_physical_plan(listings_df).rpartition("Exchange")[2]
    )
    assert values(
        listings_df, "n_rows", "n_filters", "typeof(n_filters)", "row_id"
    ) == [(4, 2, "bigint", 3)]


def test_append_splits_large_place_from_single_partition_across_tasks(
    spark, folder, settings, monkeypatch
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    monkeypatch.setattr(storage, "ROWS_PER_PART", 50, raising=False)
    datasets = folder.datasets()
    datasets.append(
        history(
            spark,
            *(
                stored(n, n, place_alias="large" if n < 400 else "small")
                for n in range(420)
            ),
        )
    )
    assert len(datasets.read(place_alias="large").inputFiles()) > 2
    assert len(datasets.read(place_alias="small").inputFiles()) == 1
    assert values(datasets.scan(), "row_id") == list(range(420))


def test_scd2_versions_avoid_sort_before_shuffle(spark, tables):
    versions_df = build_scd2_versions(Tables(spark, tables).read("listing_history"))
    assert not has_sort_before_shuffle(get_physical_plan(versions_df))
    assert values(versions_df, "version_no", "n_days") == [(1, 1), (1, 1)]


def test_superhost_model_avoids_sort_before_shuffle(spark, tables, listing_plans):
    assert values(modelling.superhost_model(spark, tables), "is_superhost") == [
        False,
        True,
    ]
    assert [has_sort_before_shuffle(plan) for plan in listing_plans] == [False]


@pytest.mark.parametrize(
    "setting",
    [
        "spark.sql.shuffle.partitions",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
    ],
)
def test_scan_stage_caps_shuffle_partitions_to_avoid_buffering_rows(
    spark, tables, settings, setting
):
    settings({setting: 400})
    versions_df = build_scd2_versions(Tables(spark, tables).read("listing_history"))
    assert re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\)", get_physical_plan(versions_df)
    ) == ["400", "400", "200"]
    assert values(versions_df, "version_no", "n_days") == [(1, 1), (1, 1)]


@pytest.mark.parametrize("n_tasks", [10, 30])
def test_listing_versions_parallelism_scales_with_history_size(
    spark, tmp_path, settings, monkeypatch, n_tasks
):
    settings(UNMERGED_PARTITIONS)
    monkeypatch.setattr(session, "ROWS_PER_SORT", 60, raising=False)
    rows = [
        stored(n, n // 3, day=n % 3 + 1, price=[85.0, 85.0, 90.0][n % 3])
        for n in range(60 * n_tasks)
    ]
    original_conf = spark.conf.getAll
    versions_df = upkeep.listing_versions(
        spark, write_tables(tmp_path, listing_history=rows)
    )

    assert len(versions_df.inputFiles()) == n_tasks
    assert values(versions_df, "version_no", "price", "n_days") == sorted(
        [(1, 85.0, 2), (2, 90.0, 1)] * 20 * n_tasks
    )
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("job", [modelling.superhost_model, modelling.price_model])
def test_model_parallelism_scales_with_history_without_changing_results(
    spark, tmp_path, settings, monkeypatch, job
):
    rows = [
        stored(
            n, n // 3, price=50.0 + n % 7, search_filter="" if n % 7 else "super_hosts"
        )
        for n in range(1200)
    ]
    tables = write_tables(tmp_path, listing_history=rows)
    expected = collect_rows(job(spark, tables))
    checkpointed_dfs = []
    checkpoint = models.checkpoint
    settings(UNMERGED_PARTITIONS)
    monkeypatch.setattr(session, "ROWS_PER_SORT", 100, raising=False)
    monkeypatch.setattr(
        models,
        "checkpoint",
        lambda df: checkpointed_dfs.append(checkpoint(df)) or checkpointed_dfs[-1],
    )

    assert_same_rows(job(spark, tables), expected)
    assert [df.rdd.getNumPartitions() for df in checkpointed_dfs] == [12]


@pytest.mark.parametrize(("chosen", "used"), [(None, "16m"), ("40m", "40m")])
def test_superhost_model_defaults_to_small_advisory_partition_size(
    spark, tables, settings, monkeypatch, chosen, used
):
    conf_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    sizes = []
    checkpoint = models.checkpoint
    settings({conf_key: chosen} if chosen else {})
    monkeypatch.setattr(
        models,
        "checkpoint",
        lambda df: sizes.append(spark.conf.get(conf_key)) or checkpoint(df),
    )
    assert values(modelling.superhost_model(spark, tables), "is_superhost") == [
        False,
        True,
    ]
    assert sizes == [used] and spark.conf.get(conf_key, None) == chosen
