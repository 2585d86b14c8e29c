"""Durability and atomicity tests for datasets, versioned tables and scratch storage."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest

from lodgebook.schemas import TABLE_SCHEMAS, SchemaError, build_schema
from lodgebook.sources import scratch
from lodgebook.sources.tables import MAX_SETTING_ROWS, collect_settings
from tests.support.compare import values
from tests.support.tables import stored


def history(spark, *rows, origin="stored"):
    history_df = spark.createDataFrame(
        rows, build_schema(TABLE_SCHEMAS["listing_history"])
    ).coalesce(1)
    return history_df.selectExpr("*", f"'{origin}' AS origin", "row_id AS source_id")


def inject_row_failure(df, row_id):
    return df.selectExpr(
        "* EXCEPT (price)",
        f"IF(row_id = {row_id}, raise_error('disk on fire'), price) AS price",
    )


def corrupt(files):
    """Overwrite files with invalid Parquet data so that any job that opens one fails."""
    assert sum(file.write_bytes(b"not parquet") for file in files)


def test_append_inserts_only_new_records(spark, folder):
    datasets = folder.datasets()
    assert datasets.read().isEmpty()
    datasets.append(history(spark, stored(1), stored(3, day=None)))
    datasets.append(
        history(
            spark, stored(2), stored(3, day=None, price=1.0), stored(4, place_alias="")
        )
    )
    assert values(datasets.read(), "row_id", "place_alias", "price") == [
        (1, "velmar", 85.0),
        (2, "velmar", 85.0),
        (3, "velmar", 85.0),
        (4, "", 85.0),
    ]


def test_failed_append_preserves_existing_rows(spark, folder):
    datasets = folder.datasets()
    datasets.append(history(spark, stored(1)))
    with pytest.raises(Exception, match="disk on fire"):
        datasets.append(
            inject_row_failure(history(spark, stored(2), stored(3, day=2)), 3)
        )
    assert values(datasets.read(), "row_id") == [1]


def test_orphan_files_from_killed_append_are_never_published(spark, folder):
    datasets = folder.datasets()
    datasets.append(history(spark, stored(1)))
    [root] = Path(datasets.path).glob("*/records/segment=*")
    shutil.copytree(
        root / "place_alias=velmar",
        root / "_temporary/0/task_202403100000_0001_m_000000/place_alias=left",
    )
    datasets.append(history(spark, stored(2)))
    assert values(datasets.read(), "row_id") == [1, 2]


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        (["* EXCEPT (gym_bool)"], "gym_bool is missing"),
        (["* EXCEPT (source_id)"], "source_id is missing"),
        (["* EXCEPT (price)", "'85' AS price"], "price is string, not double"),
        (["*", "1 AS extra"], "undeclared columns: extra"),
        (["* EXCEPT (origin)", "'rumour' AS origin"], "unknown origins"),
    ],
)
def test_append_rejects_schema_mismatch(spark, folder, columns, complaint):
    with pytest.raises(SchemaError, match=complaint):
        folder.datasets().append(history(spark, stored(1)).selectExpr(*columns))


def test_reading_one_place_prunes_other_partitions(spark, folder):
    datasets = folder.datasets()
    special_alias = "a/{b}* ü"
    datasets.append(
        history(
            spark,
            stored(1),
            stored(2, place_alias="other"),
            stored(3, place_alias=special_alias),
        )
    )
    corrupt(Path(datasets.path).glob("*/records/*/place_alias=other/*.parquet"))
    assert values(datasets.read().filter("place_alias = 'velmar'"), "row_id") == [1]
    assert values(
        datasets.read(place_alias=special_alias), "row_id", "place_alias"
    ) == [(3, special_alias)]
    assert len(datasets.read(place_alias=special_alias).inputFiles()) == 1
    assert datasets.read(place_alias="nowhere").isEmpty()


def test_append_reads_only_files_for_affected_days(spark, folder):
    def make_daily_records(origin, *days):
        return history(spark, *(stored(day, day=day) for day in days), origin=origin)

    datasets = folder.datasets()
    datasets.rewrite(
        lambda df: df,
        make_daily_records("crawl", *range(1, 28)),
        make_daily_records("new", *range(1, 28)),
    )
    for batch_df in (
        make_daily_records("crawl", 28),
        make_daily_records("crawl", 29, 30),
        make_daily_records("new", 28, 29, 30, 31),
    ):
        datasets.append(batch_df)

    file_contents = {
        file: file.read_bytes() for file in Path(datasets.path).rglob("*.parquet")
    }
    required_files = [
        file
        for file in file_contents
        if "crawl_2024-03-05" in str(file) or "crawl_2024-03-28" in str(file)
    ]
    assert len(required_files) == 2 and len(file_contents) > 50
    corrupt(file_contents.keys() - required_files)
    late_df = history(spark, stored(99, day=5), origin="crawl")
    datasets.append(make_daily_records("crawl", 5, 28, 31).union(late_df))

    for file, content in file_contents.items():
        file.write_bytes(content)
    assert values(datasets.read().filter("origin = 'crawl'"), "source_id") == [
        *range(1, 32),
        99,
    ]


def test_rewrite_is_atomic_and_deleted_rows_are_not_reinserted(spark, folder):
    datasets = folder.datasets()
    datasets.append(history(spark, stored(1), stored(2)))
    with pytest.raises(Exception, match="disk on fire"):
        datasets.rewrite(
            lambda df: inject_row_failure(df, 2), history(spark, stored(3))
        )
    datasets.append(history(spark, stored(3)))
    before_df = datasets.read()

    datasets.rewrite(lambda df: df.filter("row_id != 2"))
    datasets.rewrite(lambda df: df.filter("row_id != 3"))
    datasets.append(history(spark, stored(2), stored(3), stored(4)))
    assert values(datasets.read(), "row_id") == [1, 4]
    assert values(before_df, "row_id") == [1, 2, 3]


def test_publish_replaces_table_and_upsert_merges_by_key(spark, folder):
    table = folder.table("prices")
    table.publish(spark.sql("VALUES (1, 'old'), (2, 'old') AS t(id, state)"))
    before_df = table.read()
    table.upsert(spark.sql("VALUES (2, 'newer'), (3, 'newer') AS t(id, state)"), ["id"])
    table.upsert(spark.sql("VALUES (3, 'newest') AS t(id, state)"), ["id"])

    assert values(folder.table("prices").read(), "id", "state") == [
        (1, "old"),
        (2, "newer"),
        (3, "newest"),
    ]
    assert values(before_df, "state") == ["old", "old"]
    table.publish(spark.sql("VALUES (9, 'only') AS t(id, state)"))
    assert values(table.read(), "id") == [9]


def test_uncommitted_versions_are_ignored(spark, folder):
    table = folder.table("prices")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.upsert(spark.range(1), ["id"])
    table.upsert(spark.range(1, 2), ["id"])
    Path(table.path, "00000002-changes", "_SUCCESS").unlink()
    assert values(table.read(), "id") == [0]
    table.upsert(spark.range(2, 3), ["id"])
    assert values(table.read(), "id") == [0, 2]


def test_change_sets_are_compacted_periodically(spark, folder):
    table = folder.table("prices")
    for i in range(18):
        table.upsert(spark.sql(f"SELECT {i % 3} AS id, {i} AS turn"), ["id"])
    assert values(table.read(), "turn") == [15, 16, 17]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_scratch_storage_uses_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in scratch.stage(spark.range(3)).inputFiles()
    )
    assert scratch.checkpoint(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_explicit_checkpoint_dir():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(session)


def test_collect_settings_raises_instead_of_truncating(spark):
    assert (
        len(collect_settings(spark.range(MAX_SETTING_ROWS), "things"))
        == MAX_SETTING_ROWS
    )
    with pytest.raises(ValueError, match="things"):
        collect_settings(spark.range(MAX_SETTING_ROWS + 1), "things")
