"""Tests for the marker-triggered landing load. All extracts and corrupt files are synthetic."""

import os
import re
import time
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from quayside.conventions import BATCH_FILES, LANDING_MARKER, MARKER_FILE
from quayside.errors import (
    BatchBlockedError,
    LeaseLost,
    LoadFailedError,
    UploadFailedError,
)
from quayside.plans.batch_gate import check_deletions
from quayside.plans.drop_to_warehouse import ship_and_load_batch
from quayside.plans.landing_archive import LandingArchive
from quayside.plans.landing_load import LandingLoader, ObjectEvent, LoadOutcome
from quayside.plans.restore import restore
from quayside.plans.warehouse import AtomicWarehouse, Warehouse, open_warehouse
from quayside.reports.load_runs import failed_runs
from quayside.schemas import (
    BUCKET_EVENT_SCHEMA,
    LOAD_LOG_SCHEMA,
    WAREHOUSE_TABLES,
    to_ddl,
)
from quayside.session import run_concurrently
from quayside.sources.lease import Lease
from quayside.sources.storage import Storage
from quayside.sources.tables import Table
from quayside.streaming.landing import Site, read_landing_audits, start_landing_loads
from tests.samples import write_batch
from tests.support import (
    Crash,
    make_arrow_table,
    assert_same_rows,
    at,
    crashing,
    get_final_plan,
)


def handle_object_event(
    warehouse: Warehouse, bucket: Path, name: str = LANDING_MARKER, **options
) -> LoadOutcome:
    return LandingLoader(warehouse, **options).handle(ObjectEvent(str(bucket), name))


def counts(warehouse: Warehouse) -> dict[str, int]:
    return dict(warehouse.row_counts().collect())


def archived(bucket: Path) -> list[str]:
    return sorted(path.name for path in bucket.glob("archive/????-??-??/*"))


@pytest.fixture
def warehouse(spark, database) -> Warehouse:
    return Warehouse(spark, database)


def test_load_overwrites_tables_writes_audit_log_and_archives_files(
    warehouse, tmp_path
):
    for row_count in (5, 2):
        write_batch(tmp_path / "landing", row_count)
        assert handle_object_event(warehouse, tmp_path) == LoadOutcome.LOADED
    assert counts(warehouse) == dict.fromkeys(WAREHOUSE_TABLES, 2)
    assert_same_rows(warehouse.read("products"), [(1, None, None, None, None)] * 2)
    assert not any((tmp_path / "landing").iterdir())
    original_names = [re.sub(r"_\d{6}\.", ".", name) for name in archived(tmp_path)]
    assert sorted(original_names) == sorted(BATCH_FILES * 2)

    audit_df = warehouse.load_log.read()
    assert audit_df.dtypes == list(LOAD_LOG_SCHEMA.items())
    assert_same_rows(
        audit_df.groupBy("run_id").sum("rows_loaded").drop("run_id"), [(20,), (8,)]
    )
    for row in audit_df.collect():
        assert row.duration_sec == round(
            (row.completed_at - row.started_at).total_seconds(), 2
        )
        assert row.gcs_uri == f"{tmp_path}/landing/{row.table_name}.parquet"


def test_load_requires_exact_marker_path_and_existing_marker(warehouse, tmp_path):
    assert handle_object_event(warehouse, tmp_path) == LoadOutcome.SKIPPED
    assert not any(tmp_path.iterdir())
    write_batch(tmp_path / "landing", 1)
    for name in (
        "landing/orders.parquet",
        "landing/Complete.txt",
        "x/landing/complete.txt",
    ):
        assert handle_object_event(warehouse, tmp_path, name) == LoadOutcome.IGNORED
    assert warehouse.load_log.read().isEmpty()


def test_concurrent_events_trigger_single_load(spark, warehouse, tmp_path):
    write_batch(tmp_path / "landing", 1)
    outcomes = run_concurrently(
        spark, lambda _: handle_object_event(warehouse, tmp_path), range(4)
    )
    assert sorted(outcomes) == [LoadOutcome.LOADED, *[LoadOutcome.SKIPPED] * 3]
    assert warehouse.load_log.read().count() == 4


def test_failed_loads_are_audited_and_leave_tables_and_files_unchanged(
    warehouse, tmp_path
):
    landing_dir = tmp_path / "landing"
    write_batch(landing_dir, 1)
    handle_object_event(warehouse, tmp_path)
    write_batch(landing_dir, 3, ["customers"])
    (landing_dir / "orders.parquet").write_text("not Parquet")
    pq.write_table(
        make_arrow_table([(1,)], {"item_id": "bigint"}),
        landing_dir / "order_items.parquet",
    )
    with pytest.raises(LoadFailedError, match="order_items, orders, products"):
        handle_object_event(warehouse, tmp_path)
    assert counts(warehouse) == {
        "customers": 3,
        "products": 1,
        "orders": 1,
        "order_items": 1,
    }
    assert (len(list(landing_dir.iterdir())), len(archived(tmp_path))) == (4, 5)
    failures = warehouse.load_log.read().filter("status = 'FAILED'").collect()
    assert [(row.rows_loaded, bool(row.error_message)) for row in failures] == [
        (0, True)
    ] * 3


def test_audit_write_failure_is_logged_but_not_fatal(warehouse, tmp_path, caplog):
    write_batch(tmp_path / "landing", 1)
    with crashing(Table, "append"):
        assert handle_object_event(warehouse, tmp_path) == LoadOutcome.LOADED
    assert "audit rows were not stored" in caplog.text


@pytest.mark.parametrize("moved", [0, 2, 4])
def test_interrupted_archiving_resumes_without_reloading(warehouse, tmp_path, moved):
    write_batch(tmp_path / "landing", 1)
    with crashing(LandingArchive, "_make", after=moved), pytest.raises(Crash):
        handle_object_event(warehouse, tmp_path)
    assert len(archived(tmp_path)) == moved and MARKER_FILE not in archived(tmp_path)
    (tmp_path / LANDING_MARKER).write_text("dropped again to restart the job")
    assert handle_object_event(warehouse, tmp_path) == LoadOutcome.RESUMED
    assert archived(tmp_path) == sorted(BATCH_FILES)
    assert warehouse.load_log.read().count() == 4


def test_new_batch_is_loaded_after_interrupted_archiving(warehouse, tmp_path):
    write_batch(tmp_path / "landing", 1)
    with crashing(LandingArchive, "_make", after=2), pytest.raises(Crash):
        handle_object_event(warehouse, tmp_path)
    write_batch(tmp_path / "landing", 7)
    assert handle_object_event(warehouse, tmp_path) == LoadOutcome.LOADED
    assert set(counts(warehouse).values()) == {7}


def write_multipart_batch(bucket: Path, key: int) -> None:
    """Write a batch of Parquet directories whose sizes are the same for any single-digit `key`."""
    for table, schema in WAREHOUSE_TABLES.items():
        table_dir = bucket / "landing" / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        arrow_table = make_arrow_table([(key, *[None] * (len(schema) - 1))], schema)
        pq.write_table(arrow_table, table_dir / "part-0.parquet", compression="none")
    (bucket / LANDING_MARKER).touch()


@pytest.mark.parametrize("stops", [False, True], ids=["during the run", "after a stop"])
def test_corrected_batch_of_same_size_is_loaded(warehouse, tmp_path, stops):
    write_multipart_batch(tmp_path, 1)
    if stops:
        with crashing(LandingArchive, "_make"), pytest.raises(Crash):
            handle_object_event(warehouse, tmp_path)
        write_multipart_batch(tmp_path, 2)
    else:
        with patch.object(
            Warehouse, "publish", lambda *_: write_multipart_batch(tmp_path, 2)
        ):
            handle_object_event(warehouse, tmp_path)
    assert handle_object_event(warehouse, tmp_path) == LoadOutcome.LOADED
    assert_same_rows(warehouse.read("orders").select("order_id"), [(2,)])


def test_load_fails_on_lossy_cast(warehouse, tmp_path):
    write_batch(tmp_path / "landing", 1)
    schema = WAREHOUSE_TABLES["order_items"] | {"quantity": "double"}
    arrow_table = make_arrow_table([(1, 1, 1, 2.7, 1.0, 2.7)], schema)
    pq.write_table(arrow_table, tmp_path / "landing" / "order_items.parquet")
    with pytest.raises(LoadFailedError, match="order_items"):
        handle_object_event(warehouse, tmp_path)
    (failure,) = warehouse.load_log.read().filter("status = 'FAILED'").collect()
    assert "quantity cannot be stored as bigint: 2.7" in failure.error_message


def test_batch_exceeding_deletion_threshold_is_blocked(spark, warehouse, tmp_path):
    for row_count in (10, 9):
        write_batch(tmp_path / "landing", row_count)
        assert (
            handle_object_event(warehouse, tmp_path, gate=check_deletions)
            == LoadOutcome.LOADED
        )
    write_batch(tmp_path / "landing", 9)
    write_batch(tmp_path / "landing", 8, ["orders"])
    with pytest.raises(BatchBlockedError, match="rows of: orders$"):
        handle_object_event(warehouse, tmp_path, gate=check_deletions)
    assert set(counts(warehouse).values()) == {9}
    assert sorted(os.listdir(tmp_path / "landing")) == sorted(BATCH_FILES)
    blocking_diffs_df = spark.table(f"{warehouse.database}.batch_diffs").filter(
        "blocks_batch"
    )
    assert_same_rows(
        blocking_diffs_df.drop("run_id"), [("orders", 9, 8, 8, 0, 0, 1, True)]
    )


def test_restore_uses_latest_complete_batch_as_of_date(warehouse, tmp_path):
    write_batch(tmp_path / "2025-04-01", 2)
    for extract in list((tmp_path / "2025-04-01").glob("*.parquet")):
        extract.rename(extract.with_stem(f"{extract.stem}_120000"))
    write_batch(tmp_path / "2025-04-01", 1)
    write_batch(tmp_path / "2025-04-02", 3, ["orders"])
    write_batch(tmp_path / "2025-04-03", 4)
    (tmp_path / "notes").mkdir()
    assert restore(warehouse, str(tmp_path), date(2025, 4, 2)) == date(2025, 4, 1)
    assert restore(warehouse, str(tmp_path), date(2025, 3, 31)) is None
    assert (set(counts(warehouse).values()), warehouse.load_log.read().count()) == (
        {2},
        4,
    )


def test_stale_lease_blocks_loads_only_until_it_expires(spark, warehouse, tmp_path):
    write_batch(tmp_path / "landing", 1)
    stale_lease = Lease(Storage(spark), f"{tmp_path}/_leases", timeout_sec=1)
    assert stale_lease.acquire()
    assert (
        handle_object_event(warehouse, tmp_path, lease_timeout_sec=1)
        == LoadOutcome.LOADED
    )
    with pytest.raises(LeaseLost):
        stale_lease.confirm()


def test_held_lease_is_renewed_beyond_its_timeout(spark, tmp_path):
    holder, contender = (
        Lease(Storage(spark), str(tmp_path), timeout_sec=2) for _ in range(2)
    )
    assert holder.acquire()
    with holder.held():
        time.sleep(2.5)
        assert not contender.acquire()
    assert contender.acquire()


def test_atomic_warehouse_publishes_all_tables_or_none(spark, database, tmp_path):
    warehouse = AtomicWarehouse(spark, database)
    write_batch(tmp_path / "landing", 1)
    handle_object_event(warehouse, tmp_path)
    write_batch(tmp_path / "landing", 2, ["customers", "orders", "order_items"])
    with pytest.raises(LoadFailedError):
        handle_object_event(warehouse, tmp_path)
    assert set(counts(warehouse).values()) == {1}
    assert_same_rows(
        failed_runs(warehouse.load_log.read()).select("tables_replaced"), [(0,)]
    )

    write_batch(tmp_path / "landing", 2)
    with crashing(AtomicWarehouse, "publish"), pytest.raises(Crash):
        handle_object_event(warehouse, tmp_path)
    assert set(counts(warehouse).values()) == {1}
    handle_object_event(AtomicWarehouse(spark, database), tmp_path)
    assert set(counts(warehouse).values()) == {2}
    status_counts_df = warehouse.load_log.read().groupBy("status").count()
    assert_same_rows(
        status_counts_df, [("SUCCESS", 8), ("UNPUBLISHED", 7), ("FAILED", 1)]
    )

    warehouse.reset()
    assert (set(counts(warehouse).values()), warehouse.load_log.read().count()) == (
        {0},
        16,
    )


def test_atomic_and_non_atomic_warehouses_cannot_share_database(spark, warehouse):
    with pytest.raises(ValueError, match="not atomic"):
        AtomicWarehouse(spark, warehouse.database)


def test_atomic_warehouse_is_detected_without_catalog_entries(
    spark, database, tmp_path
):
    write_batch(tmp_path / "landing", 2)
    handle_object_event(AtomicWarehouse(spark, database), tmp_path)
    for entry in spark.catalog.listTables(database):
        object_type = "VIEW" if entry.tableType == "VIEW" else "TABLE"
        spark.sql(f"DROP {object_type} {database}.{entry.name}")
    with pytest.raises(ValueError, match="holds an atomic warehouse"):
        Warehouse(spark, database)
    assert set(counts(open_warehouse(spark, database)).values()) == {2}


def test_ship_and_load_does_not_load_until_all_files_are_uploaded(warehouse, tmp_path):
    drop_dir = tmp_path / "drop"
    bucket = tmp_path / "bucket"
    write_batch(drop_dir, 3)
    conflicting_dir = bucket / "landing" / "orders.parquet"
    (conflicting_dir / "in the way").mkdir(parents=True)
    with pytest.raises(UploadFailedError, match="orders.parquet"):
        ship_and_load_batch(warehouse, str(drop_dir), str(bucket))
    assert not (bucket / LANDING_MARKER).exists()

    conflicting_dir.rename(tmp_path / "obstacle")
    assert (
        ship_and_load_batch(warehouse, str(drop_dir), str(bucket)) == LoadOutcome.LOADED
    )
    assert set(counts(warehouse).values()) == {3}
    assert (os.listdir(drop_dir), os.listdir(bucket / "landing")) == (["archive"], [])
    assert (
        ship_and_load_batch(warehouse, str(drop_dir), str(bucket))
        == LoadOutcome.SKIPPED
    )


def test_ship_and_load_supports_multipart_extracts(warehouse, tmp_path):
    drop_dir = tmp_path / "drop"
    bucket = tmp_path / "bucket"
    for part_count in (3, 2):
        write_batch(drop_dir, 1, ["customers", "products", "orders"])
        (drop_dir / "order_items.parquet").mkdir()
        for part in range(part_count):
            arrow_table = make_arrow_table(
                [(part, *[None] * 5)], WAREHOUSE_TABLES["order_items"]
            )
            pq.write_table(
                arrow_table, drop_dir / "order_items.parquet" / f"part-{part}.parquet"
            )
        assert (
            ship_and_load_batch(warehouse, str(drop_dir), str(bucket))
            == LoadOutcome.LOADED
        )
        assert_same_rows(
            warehouse.read("order_items").select("item_id"), zip(range(part_count))
        )


def test_notifications_load_each_site_once_and_isolate_failures(
    spark, database, tmp_path
):
    sites = {
        name: Site(str(tmp_path / name), Warehouse(spark, f"{database}_{name}"))
        for name in ("sound", "broken")
    }
    for dir_name in (*sites, "events"):
        (tmp_path / dir_name).mkdir()

    def process_marker_events(*buckets: str) -> None:
        events = [
            (0, bucket, LANDING_MARKER, "finalized", 0, at(0), at(0))
            for bucket in buckets
        ]
        pq.write_table(
            make_arrow_table(events, BUCKET_EVENT_SCHEMA),
            tmp_path / "events" / "".join(buckets),
        )
        stream_df = spark.readStream.schema(to_ddl(BUCKET_EVENT_SCHEMA)).parquet(
            str(tmp_path / "events")
        )
        start_landing_loads(stream_df, sites, f"{database}.handled").awaitTermination()

    write_batch(tmp_path / "sound" / "landing", 2)
    write_batch(
        tmp_path / "broken" / "landing", 3, ["customers", "orders", "order_items"]
    )
    process_marker_events("sound", "sound", "broken", "unknown")
    write_batch(tmp_path / "broken" / "landing", 3, ["products"])
    process_marker_events("sound", "broken")
    assert_same_rows(
        spark.table(f"{database}.handled").select(
            "bucket_name", "notifications", "outcome"
        ),
        [("sound", 2, "LOADED"), ("broken", 1, "FAILED")]
        + [("sound", 1, "SKIPPED"), ("broken", 1, "LOADED")],
    )
    assert [set(counts(site.warehouse).values()) for site in sites.values()] == [
        {2},
        {3},
    ]


def test_audit_logs_for_all_sites_are_read_in_one_scan(
    spark, warehouse, database, tmp_path
):
    warehouses = {
        "a": warehouse,
        "b": warehouse,
        "c": Warehouse(spark, f"{database}_c"),
    }
    sites = {
        name: Site(str(tmp_path / name), target) for name, target in warehouses.items()
    }
    expected = []
    for row_count, name in enumerate(sites):
        (tmp_path / name).mkdir()
        write_batch(tmp_path / name / "landing", row_count)
        handle_object_event(warehouses[name], tmp_path / name)
        expected += [(name, table, row_count) for table in WAREHOUSE_TABLES]

    audit_df = read_landing_audits(spark, sites).select(
        "bucket_name", "table_name", "rows_loaded"
    )

    assert_same_rows(audit_df, expected)
    assert get_final_plan(audit_df).count("Scan parquet") == 1
    assert read_landing_audits(spark, {}).collect() == []
