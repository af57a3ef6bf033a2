"""Test multi-site loads into a shared warehouse. All extracts and corrupt files are synthetic."""

import os
import subprocess
import sys
import time
from datetime import UTC, date, datetime
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyarrow import fs
from pyspark import cloudpickle

from quayside.cli import main
from quayside.conventions import BATCH_FILES, LANDING_MARKER
from quayside.plans import shared_load, shared_warehouse
from quayside.plans.bucket_runs import begin_run, end_run
from quayside.plans.landing_archive import LandingArchive
from quayside.plans.shared_load import SharedLoader
from quayside.plans.shared_warehouse import SharedWarehouse
from quayside.plans.warehouse import AtomicWarehouse, Warehouse
from quayside.schemas import (
    BUCKET_EVENT_SCHEMA,
    LOAD_LOG_SCHEMA,
    WAREHOUSE_TABLES,
    to_ddl,
)
from quayside.sources import own_folders
from quayside.sources.bucket_storage import BucketStorage
from quayside.sources.lease import Lease
from quayside.sources.storage import Storage
from quayside.sources.tables import Table
from quayside.streaming.landing import Site, read_landing_audits, start_landing_loads
from tests.samples import write_batch
from tests.support import Crash, make_arrow_table, assert_same_rows, at, crashing

LOADED = ("LOADED", None)


@pytest.fixture
def warehouse(spark, database) -> SharedWarehouse:
    return SharedWarehouse(spark, database)


def land(root: Path, row_counts: dict[str, int]) -> dict[str, str]:
    for name, row_count in row_counts.items():
        (root / name).mkdir(exist_ok=True)
        write_batch(root / name / "landing", row_count)
    return {name: str(root / name) for name in row_counts}


def write_bucket_events(events_dir: Path, bucket_names: list[str]) -> None:
    events_dir.mkdir(exist_ok=True)
    events = [
        (0, name, LANDING_MARKER, "finalized", 0, at(0), at(0)) for name in bucket_names
    ]
    pq.write_table(
        make_arrow_table(events, BUCKET_EVENT_SCHEMA),
        events_dir / f"{len(os.listdir(events_dir))}.parquet",
    )


def counts(warehouse: SharedWarehouse, table: str) -> dict[str, int]:
    return dict(warehouse.read(table).groupBy("bucket_name").count().collect())


def archived(bucket: Path) -> list[str]:
    return sorted(path.name for path in bucket.glob("archive/????-??-??/*"))


def spy_on(target_cls: type, method_name: str):
    return patch.object(
        target_cls,
        method_name,
        autospec=True,
        side_effect=getattr(target_cls, method_name),
    )


def test_loads_each_site_once_with_one_write_per_table(spark, warehouse, tmp_path):
    row_counts = {f"site-{n}": n for n in range(1, 41)}
    sites = {
        name: Site(bucket, warehouse)
        for name, bucket in land(tmp_path, row_counts).items()
    }
    outcomes_table = f"{warehouse.database}.handled"
    with spy_on(Table, "replace_partitions") as write_spy:
        for delivery_count in (2, 1):
            write_bucket_events(
                tmp_path / "events", [*sites, "unknown"] * delivery_count
            )
            events_df = spark.readStream.schema(to_ddl(BUCKET_EVENT_SCHEMA)).parquet(
                str(tmp_path / "events")
            )
            start_landing_loads(events_df, sites, outcomes_table).awaitTermination()

    assert write_spy.call_count == len(WAREHOUSE_TABLES)
    assert [counts(warehouse, table) for table in WAREHOUSE_TABLES] == [row_counts] * 4
    assert_same_rows(
        spark.table(outcomes_table).drop("handled_at"),
        [
            (name, *outcome, None)
            for name in sites
            for outcome in ((2, "LOADED"), (1, "SKIPPED"))
        ],
    )
    audit_df = read_landing_audits(spark, sites)
    assert_same_rows(
        audit_df.select("bucket_name", "table_name", "status", "rows_loaded"),
        [
            (name, table, "SUCCESS", n)
            for name, n in row_counts.items()
            for table in WAREHOUSE_TABLES
        ],
    )
    assert audit_df.select("run_id").distinct().count() == len(sites)
    assert warehouse.load_log.read().dtypes == list(LOAD_LOG_SCHEMA.items())
    for name in sites:
        assert archived(tmp_path / name) == sorted(BATCH_FILES)
        assert os.listdir(tmp_path / name / "landing") == []


def test_batch_overwrites_only_its_own_site_even_when_empty(
    warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(shared_load, "SITES_PER_PASS", 2)
    for row_counts in ({"a": 1, "b": 2, "c": 3}, {"a": 5, "b": 0}):
        assert SharedLoader(warehouse).handle(
            land(tmp_path, row_counts)
        ) == dict.fromkeys(row_counts, LOADED)
    assert counts(warehouse, "orders") == {"a": 5, "c": 3}
    assert_same_rows(
        warehouse.tables("c")["products"], [(1, None, None, None, None)] * 3
    )


def test_buckets_with_special_characters_share_scan_and_preserve_values(
    warehouse, tmp_path
):
    buckets = land(tmp_path, dict.fromkeys(["a b+c", "a%20b", "é=1", "_x"], 1))
    orders = {
        name: (n, None, date(2025, 1, 2), name, "", 2.5)
        for n, name in enumerate(buckets)
    }
    for name, order in orders.items():
        extract_path = tmp_path / name / "landing" / "orders.parquet"
        pq.write_table(
            make_arrow_table([order], WAREHOUSE_TABLES["orders"]), extract_path
        )
    buckets["_x"] = f"file://{buckets['_x']}"
    with spy_on(SharedWarehouse, "load") as load_spy:
        assert SharedLoader(warehouse).handle(buckets) == dict.fromkeys(buckets, LOADED)
    assert load_spy.call_count == len(WAREHOUSE_TABLES)
    assert_same_rows(
        warehouse.read("orders"), [(name, *order) for name, order in orders.items()]
    )


def test_invalid_extract_fails_only_its_own_site_and_table(warehouse, tmp_path):
    invalid_sites = [
        "missing",
        "unreadable",
        "damaged",
        "narrow",
        "narrow_too",
        "lossy",
    ]
    site_names = ["sound", "whole", *invalid_sites]
    schema = WAREHOUSE_TABLES["order_items"]
    SharedLoader(warehouse).handle(land(tmp_path, dict.fromkeys(site_names, 1)))
    buckets = land(tmp_path, dict.fromkeys(site_names, 2))
    extract_paths = {
        name: tmp_path / name / "landing" / "order_items.parquet" for name in site_names
    }
    extract_paths["missing"].unlink()
    extract_paths["unreadable"].write_text("not Parquet")
    extract_paths["damaged"].write_bytes(
        b"PAR1" + b"\xff" * 20 + extract_paths["sound"].read_bytes()[24:]
    )
    for name in ("narrow", "narrow_too"):
        pq.write_table(
            make_arrow_table([(1,)], {"item_id": "bigint"}), extract_paths[name]
        )
    for name, quantity in (("whole", 2.0), ("lossy", 2.7)):
        rows = [(1, 1, 1, quantity, 1.0, quantity)] * 2
        pq.write_table(
            make_arrow_table(rows, schema | {"quantity": "double"}), extract_paths[name]
        )

    outcomes = SharedLoader(warehouse).handle(buckets)

    assert (outcomes["sound"], outcomes["whole"]) == (LOADED, LOADED)
    for name in invalid_sites:
        assert outcomes[name][0] == "FAILED" and outcomes[name][1].endswith(
            "not load: order_items"
        )
        assert (tmp_path / name / LANDING_MARKER).exists() and len(
            archived(tmp_path / name)
        ) == 5
    assert counts(warehouse, "order_items") == {"sound": 2, "whole": 2} | dict.fromkeys(
        invalid_sites, 1
    )
    assert counts(warehouse, "orders") == dict.fromkeys(site_names, 2)
    failures_df = warehouse.load_log.read().filter(
        "status = 'FAILED' AND rows_loaded = 0"
    )
    errors_by_uri = dict(failures_df.select("gcs_uri", "error_message").collect())
    assert set(errors_by_uri) == {str(extract_paths[name]) for name in invalid_sites}
    assert (
        "quantity cannot be stored as bigint: 2.7"
        in errors_by_uri[str(extract_paths["lossy"])]
    )


def test_interrupted_archive_resumes_without_loading(spark, warehouse, tmp_path):
    buckets = land(tmp_path, {"a": 1})
    archive = LandingArchive(Storage(spark), buckets["a"])
    with crashing(LandingArchive, "_make", after=2), pytest.raises(Crash):
        archive.carry_out("stopped", archive.plan("stopped", datetime.now(UTC)))
    assert SharedLoader(warehouse).handle(buckets) == {"a": ("RESUMED", None)}
    assert archived(tmp_path / "a") == sorted(BATCH_FILES)
    assert warehouse.load_log.read().isEmpty()


def test_interrupted_load_releases_lease_without_publishing_or_archiving(
    warehouse, tmp_path
):
    buckets = land(tmp_path, {"a": 1})
    with crashing(SharedWarehouse, "publish"), pytest.raises(Crash):
        SharedLoader(warehouse).handle(buckets)
    assert (counts(warehouse, "orders"), archived(tmp_path / "a")) == ({}, [])
    assert (tmp_path / "a" / "_leases" / "00000001.released").exists()
    assert SharedLoader(warehouse).handle(buckets) == {"a": LOADED}
    assert counts(warehouse, "orders") == {"a": 1}


def test_loader_waits_for_bucket_lease_and_keeps_it_renewed(spark, warehouse, tmp_path):
    buckets = land(tmp_path, {"a": 1})
    original_publish = warehouse.publish
    competing_lease = Lease(Storage(spark), f"{buckets['a']}/_leases", timeout_sec=4)

    def publish_after_delay(loads) -> None:
        time.sleep(4.5)
        assert not competing_lease.acquire()
        original_publish(loads)

    assert competing_lease.acquire()
    with patch.object(warehouse, "publish", publish_after_delay):
        assert SharedLoader(warehouse, lease_timeout_sec=4).handle(buckets) == {
            "a": LOADED
        }
    claimed_at = (tmp_path / "a" / "_leases" / "00000001.claim").stat().st_mtime
    assert warehouse.load_log.read().first().started_at.timestamp() >= claimed_at + 4


@pytest.mark.parametrize("loses_lease", [False, True])
def test_end_run_is_idempotent_and_requires_lease(spark, tmp_path, loses_lease):
    write_batch(tmp_path / "landing", 1)
    (run,) = begin_run(
        60, {"bucket_name": "a", "bucket": str(tmp_path), "uri": tmp_path.as_uri()}
    )
    if loses_lease:
        assert Lease(Storage(spark), f"{tmp_path}/_leases", timeout_sec=0).acquire()
    for _ in range(2):
        (result,) = end_run(60, run)
        assert bool(result["error"]) == loses_lease
        assert archived(tmp_path) == ([] if loses_lease else sorted(BATCH_FILES))


def test_bucket_storage_listing_and_moves_are_hadoop_compatible(spark, tmp_path):
    hadoop_storage = Storage(spark)
    bucket_storage = BucketStorage(str(tmp_path), tmp_path.as_uri())
    spark.range(3).write.parquet(f"{tmp_path}/landing/parts")
    hadoop_storage.write_text(f"{tmp_path}/landing/file", "text")
    assert bucket_storage.stamp(f"{tmp_path}/landing") == hadoop_storage.stamp(
        f"{tmp_path}/landing"
    )
    for name in bucket_storage.names(f"{tmp_path}/landing"):
        bucket_storage.move(f"{tmp_path}/landing/{name}", f"{tmp_path}/moved/{name}")
    assert os.listdir(tmp_path / "landing") == []
    assert hadoop_storage.read_text(f"{tmp_path}/moved/file") == "text"


def test_moves_files_individually_when_directory_rename_is_unsupported(tmp_path):
    write_batch(tmp_path / "parts", 1)
    storage = BucketStorage("bucket", tmp_path.as_uri())
    storage.tree.system = fs.SubTreeFileSystem(
        str(tmp_path.parent), fs.LocalFileSystem()
    )
    storage.tree.root = tmp_path.name
    with spy_on(type(storage.tree), "move") as move_spy:
        storage.move("bucket/parts", "bucket/archive/parts")
    assert move_spy.call_count == len(BATCH_FILES)
    assert storage.names("bucket/archive/parts") == sorted(BATCH_FILES)
    assert [storage.create_exclusively("bucket/claim") for _ in range(2)] == [
        True,
        False,
    ]


def test_pickled_bucket_steps_run_without_quayside_installed(tmp_path):
    write_batch(tmp_path / "landing", 1)
    site = {"bucket_name": "a", "bucket": str(tmp_path), "uri": tmp_path.as_uri()}
    script = (
        "import pickle, sys; sys.modules['quayside'] = None;"
        "begin, end = pickle.load(sys.stdin.buffer); next(end(next(begin())))"
    )
    pickled_steps = cloudpickle.dumps(
        (partial(begin_run, 60, site), partial(end_run, 60))
    )
    subprocess.run([sys.executable, "-c", script], input=pickled_steps, check=True)
    assert archived(tmp_path) == sorted(BATCH_FILES)


def test_load_is_deleted_once_no_site_references_it(warehouse, tmp_path, monkeypatch):
    for module in (shared_warehouse, own_folders):
        monkeypatch.setattr(module, "READER_GRACE_SEC", 0)
    loads_dir = Path(warehouse.load_log.home.removeprefix("file:")).with_name(
        "orders_loads"
    )
    for row_counts, expected_load_count in (
        ({"a": 1, "b": 1}, 1),
        ({"a": 2}, 2),
        ({"b": 3}, 2),
    ):
        SharedLoader(warehouse).handle(land(tmp_path, row_counts))
        assert (
            len({file.parent for file in loads_dir.rglob("*.parquet")})
            == expected_load_count
        )
    assert counts(warehouse, "orders") == {"a": 2, "b": 3}


def test_shared_warehouse_requires_dedicated_database(spark, warehouse, database):
    for warehouse_cls in (Warehouse, AtomicWarehouse):
        with pytest.raises(ValueError, match="holds a shared warehouse"):
            warehouse_cls(spark, database)
    with pytest.raises(ValueError, match="not shared"):
        SharedWarehouse(spark, Warehouse(spark, f"{database}_plain").database)


def test_follow_command_loads_shared_database_that_survives_catalog_loss(
    spark, database, tmp_path
):
    site_args = [
        f"{database}={bucket}" for bucket in land(tmp_path, {"a": 1, "b": 2}).values()
    ]
    write_bucket_events(tmp_path / "events", ["a", "b"])
    options = ["--shared", f"--table={database}.seen"]
    assert main(["follow", str(tmp_path / "events"), *site_args, *options]) == 0
    for table in spark.catalog.listTables(database):
        object_type = "VIEW" if table.tableType == "VIEW" else "TABLE"
        spark.sql(f"DROP {object_type} {database}.{table.name}")
    assert counts(SharedWarehouse(spark, database), "orders") == {"a": 1, "b": 2}
