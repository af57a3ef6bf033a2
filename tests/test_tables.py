"""Tests for catalog table appends, replacements, upserts and compaction, including crash recovery."""

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, expr, lit, raise_error

from quayside.plans.compaction import compact, get_file_statistics
from quayside.sources import own_folders
from quayside.sources.partitioning import Partitioning
from quayside.sources.storage import Storage
from quayside.sources.tables import Table, create_database
from quayside.sources.upsert import upsert
from quayside.sources.versioned import VersionedTable
from tests.support import (
    Crash,
    assert_same_rows,
    crashing,
    make_dataframe,
    collect_rows,
)

SCHEMA = {"id": "bigint", "day": "date", "value": "string"}
MONDAY = date(2025, 3, 31)
TUESDAY = date(2025, 4, 1)
ROWS = [(1, MONDAY, "a"), (2, TUESDAY, "b"), (None, None, "c")]


@pytest.fixture(params=["flat", "partitioned"])
def table(request, spark, database) -> Table:
    by_day = Partitioning("folder", "date", col("day"))
    partitioning = by_day if request.param == "partitioned" else None
    return Table(spark, f"{database}.t", SCHEMA, partitioning)


def make_table_df(table: Table, rows: list[tuple]):
    return make_dataframe(table.spark, rows, SCHEMA)


def test_creating_existing_table_preserves_rows(table):
    table.append(make_table_df(table, ROWS))
    reopened_table = Table(table.spark, table.name, SCHEMA, table.partitioning)
    reopened_table.append(make_table_df(table, ROWS))
    assert_same_rows(table.read(), ROWS * 2)


def test_schema_mismatch_is_rejected(table):
    with pytest.raises(ValueError, match="has columns"):
        Table(table.spark, table.name, SCHEMA | {"id": "string"}, table.partitioning)


def test_replace_can_read_from_target_table(table):
    table.append(make_table_df(table, ROWS))
    assert table.replace(table.read().filter("id = 1")) == 1
    table.append(make_table_df(table, ROWS))
    assert_same_rows(table.read(), [ROWS[0], *ROWS])


def test_failed_replace_leaves_table_unchanged(table):
    table.replace(make_table_df(table, ROWS))
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(table.read().withColumn("value", raise_error("made-up failure")))
    assert_same_rows(table.read(), ROWS)


def test_truncate_preserves_schema_and_data_files(table):
    table.append(make_table_df(table, ROWS))
    files = [Path(urlparse(uri).path) for uri in table.read().inputFiles()]
    table.truncate()
    assert (table.read().columns, table.read().count()) == (list(SCHEMA), 0)
    (superseded,) = table.superseded_folders()
    assert all(
        file.exists() and file.is_relative_to(urlparse(superseded).path)
        for file in files
    )


def test_append_once_is_idempotent_after_partial_commit(table):
    batch_df = make_table_df(table, ROWS).repartition(3)
    with crashing(Storage, "move", after=1), pytest.raises(Crash):
        table.append_once(batch_df, "first")
    table.append_once(batch_df, "first")
    table.append_once(batch_df, "first")
    assert_same_rows(table.read(), ROWS)
    table.append_once(batch_df, "second")
    assert_same_rows(table.read(), ROWS * 2)


def test_missing_catalog_entry_is_rebuilt_from_storage(table):
    table.append(make_table_df(table, [(9, MONDAY, "replaced")]))
    table.replace(make_table_df(table, ROWS))
    upsert(table, make_table_df(table, [(1, MONDAY, "new")]), ["id"])
    table.append_once(
        make_table_df(table, [(3, MONDAY, "d"), (4, date(2025, 4, 2), "e")]), "batch"
    )
    expected = collect_rows(table.read())
    table.spark.sql(f"DROP TABLE {table.name}")
    assert_same_rows(
        Table(table.spark, table.name, SCHEMA, table.partitioning).read(), expected
    )


def test_upsert_inserts_updates_and_deletes(table):
    table.append(make_table_df(table, ROWS))
    changes_df = make_table_df(
        table, [(2, TUESDAY, "gone"), (None, None, "b"), (5, MONDAY, "e")]
    )
    for _ in range(2):
        upsert(table, changes_df, ["id"], keep=col("value") != "gone")
        assert_same_rows(table.read(), [ROWS[0], (None, None, "b"), (5, MONDAY, "e")])


def test_merge_writes_only_incoming_rows_and_keeps_latest_version(spark, database):
    other_rows = [(10 + i, MONDAY, "other") for i in range(50)]
    table = VersionedTable(
        spark, f"{database}.t", SCHEMA, ["id", "day"], version=["value"]
    )
    table.replace(make_table_df(table, ROWS[1:] + other_rows))
    base_files = table.base.read().inputFiles()
    for value in ("2", "3", "1"):
        batch = [
            (1, MONDAY, value),
            (1, MONDAY, "0"),
            (2, TUESDAY, "a"),
            (None, None, f"d{value}"),
        ]
        table.merge(make_table_df(table, batch))
    expected = [(1, MONDAY, "3"), ROWS[1], (None, None, "d3"), *other_rows]
    assert_same_rows(table.read(), expected)
    assert (table.base.read().inputFiles(), table.changes.read().count()) == (
        base_files,
        9,
    )

    with crashing(Table, "truncate"), pytest.raises(Crash):
        table.compact()
    assert_same_rows(table.read(), expected)
    table.compact()
    assert_same_rows(table.base.read(), expected)
    assert table.changes.read().isEmpty()


@pytest.mark.parametrize("table", ["flat"], indirect=True)
def test_append_allows_only_lossless_casts(table):
    def append(id_sql: str) -> None:
        table.append(
            table.spark.sql(f"SELECT {id_sql} AS id, NULL AS day, 1.5D AS value")
        )

    for lossless in ("2.0D", "'2'"):
        append(lossless)
    for lossy in ("2.7D", "double('NaN')", "'two'"):
        with pytest.raises(Exception, match="id cannot be stored as bigint"):
            append(lossy)
    assert_same_rows(table.read(), [(2, None, "1.5")] * 2)


@pytest.mark.parametrize("table", ["flat"], indirect=True)
def test_streaming_appends_clean_up_old_staging_folders_and_writer_claims(table):
    for batch_id in range(4):
        table.append_once(make_table_df(table, ROWS[:1]), f"stream/{batch_id}")
    table_dir = Path(urlparse(table.home).path)
    assert [
        folder.name for folder in (table_dir / "_batches" / "stream").iterdir()
    ] == ["3"]
    assert len(list((table_dir / "_writers").iterdir())) == 2
    assert table.read().count() == 4


def test_job_deletes_only_folders_it_wrote_and_superseded(table, monkeypatch):
    monkeypatch.setattr(own_folders, "READER_GRACE_SEC", 0)
    previous_writer = Table(table.spark, table.name, SCHEMA, table.partitioning)
    upsert(previous_writer, make_table_df(table, ROWS), ["id"])
    table_dir = Path(urlparse(table.home).path)
    existing_paths = set(table_dir.iterdir())
    for change in [
        (2, TUESDAY, "new"),
        (1, MONDAY, "1"),
        (1, MONDAY, "2"),
        (1, MONDAY, "3"),
    ]:
        upsert(table, make_table_df(table, [change]), ["id"])
    assert_same_rows(table.read(), [(1, MONDAY, "3"), (2, TUESDAY, "new"), ROWS[2]])
    assert existing_paths < set(table_dir.iterdir())
    assert len(set(table_dir.iterdir()) - existing_paths) == (
        2 if table.partitioning else 1
    )


def test_superseded_files_stay_readable_during_grace_period(table):
    table.replace(make_table_df(table, ROWS))
    files = table.read().inputFiles()
    for _ in range(2):
        table.replace(make_table_df(table, ROWS[:1]))
    assert table.spark.read.parquet(*files).count() == len(ROWS)


def test_storage_refuses_to_delete_folder_it_does_not_own(spark, tmp_path):
    with pytest.raises(PermissionError):
        Storage(spark).remove_own(str(tmp_path))
    assert tmp_path.exists()


@pytest.mark.parametrize("table", ["partitioned"], indirect=True)
def test_upsert_leaves_other_partitions_untouched(table):
    table.append(make_table_df(table, ROWS))
    files_before = set(table.read().inputFiles())
    upsert(table, make_table_df(table, [(1, MONDAY, "new")]), ["id"])
    assert [
        str(MONDAY) in file for file in files_before - set(table.read().inputFiles())
    ] == [True]


def test_locations_support_special_characters(spark, database, tmp_path):
    create_database(spark, f"{database}_odd", str(tmp_path / "it's 100% ü"))
    by_value = Partitioning("folder", "string", col("value"))
    for name, partitioning in [("flat", None), ("partitioned", by_value)]:
        table = Table(spark, f"{database}_odd.{name}", SCHEMA, partitioning)
        rows = [(1, MONDAY, "a/b: 5%'s")]
        table.replace(make_table_df(table, rows))
        table.append_once(make_table_df(table, rows), "batch")
        assert_same_rows(table.read(), rows * 2)


def test_interrupted_compaction_preserves_rows(table):
    for _ in range(3):
        table.append(make_table_df(table, ROWS))
    calls_before_crash = 1 if table.partitioning else 0
    with crashing(Table, "_alter", after=calls_before_crash), pytest.raises(Crash):
        compact(table.spark, table.name)
    assert_same_rows(table.read(), ROWS * 3)
    compact(table.spark, table.name)
    assert_same_rows(table.read(), ROWS * 3)
    assert {row.files for row in get_file_statistics(table).collect()} == {1}


def test_compaction_splits_large_partition_into_multiple_files_and_is_idempotent(table):
    df = table.spark.range(0, 20_000, numPartitions=40)
    table.append(
        df.select("id", lit(MONDAY).alias("day"), expr("md5(string(id)) AS value"))
    )
    compact(table.spark, table.name, target_bytes=100_000)
    (statistics,) = get_file_statistics(table).collect()
    assert 1 < statistics.files <= statistics.bytes // 100_000
    files = sorted(table.read().inputFiles())
    compact(table.spark, table.name, target_bytes=100_000)
    assert sorted(table.read().inputFiles()) == files
    assert_same_rows(table.read().select("id"), zip(range(20_000)))


def test_compaction_writes_one_file_per_task(spark, database):
    table = Table(
        spark, f"{database}.t", SCHEMA, Partitioning("folder", "date", col("day"))
    )
    rows = [(day, date(2025, 3, day), "a") for day in range(1, 12)] + [
        (None, None, "b")
    ]
    for _ in range(2):
        table.append(make_table_df(table, rows))
    compact(spark, table.name)
    task_ids = [
        int(Path(file).name.split("-")[1]) for file in table.read().inputFiles()
    ]
    assert sorted(task_ids) == [*range(len(rows))]
    assert_same_rows(table.read(), rows * 2)
