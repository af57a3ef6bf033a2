"""Per-bucket steps that run in Spark tasks before and after a landing load."""

import json
import sys
import uuid
from collections.abc import Iterator
from contextlib import suppress
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle

from quayside import errors
from quayside.conventions import LANDING, LANDING_MARKER, extract_name
from quayside.errors import LeaseLost
from quayside.plans.landing_archive import LandingArchive, Move
from quayside.schemas import WAREHOUSE_TABLES, Schema
from quayside.sources.bucket_storage import BucketStorage
from quayside.sources.file_trees import FileTree
from quayside.sources.lease import Lease

BUCKET_SCHEMA: Schema = {"bucket_name": "string", "bucket": "string", "uri": "string"}

# `claim` is set once the bucket's lease is acquired; `run_id` is set if there is a batch to load.
RUN: Schema = BUCKET_SCHEMA | {
    "busy": "boolean",
    "claim": "bigint",
    "resumed": "boolean",
    "run_id": "string",
    "moves": "string",
    "extracts": "array<struct<table_name: string, layout: string, size_bytes: bigint>>",
    "error": "string",
}

_EXTRACT_PATHS = {
    table: f"{LANDING}/{extract_name(table)}" for table in WAREHOUSE_TABLES
}


def begin_run(lease_timeout_sec: float, site: dict) -> Iterator[dict]:
    """If a bucket has a marker, acquire its lease, finish interrupted runs and plan a new run."""
    run = dict.fromkeys(RUN) | site
    bucket = site["bucket"]
    marker_path = f"{bucket}/{LANDING_MARKER}"
    try:
        storage, lease = _open(run, lease_timeout_sec)
        if storage.is_file(marker_path):
            run["busy"] = not lease.acquire()
        if lease.number:
            run["claim"], archive = lease.number, LandingArchive(storage, bucket)
            run["resumed"] = archive.finish_open_runs()
            if storage.is_file(marker_path):
                run_id = str(uuid.uuid4())
                moves_json = json.dumps(archive.plan(run_id, datetime.now(UTC)))
                run |= {
                    "run_id": run_id,
                    "moves": moves_json,
                    "extracts": [*_list_extracts(storage.tree)],
                }
    except OSError as exc:
        run["error"] = repr(exc)
    yield run


def renew_run(lease_timeout_sec: float, run: dict) -> None:
    """Renew a run's lease. If renewal fails for too long, `end_run` detects the lost lease."""
    with suppress(OSError):
        _open(run, lease_timeout_sec)[1].renew()


def end_run(lease_timeout_sec: float, run: dict) -> Iterator[dict]:
    """Archive the batch if the run has no error, and release the bucket's lease. Idempotent."""
    try:
        storage, lease = _open(run, lease_timeout_sec)
        archive = LandingArchive(storage, run["bucket"])
        try:
            if (
                run["run_id"]
                and not run["error"]
                and not archive.is_finished(run["run_id"])
            ):
                lease.confirm()
                if not archive.finish_open_runs():
                    archive.carry_out(
                        run["run_id"], [Move(*m) for m in json.loads(run["moves"])]
                    )
        finally:
            lease.release()
    except (OSError, LeaseLost) as exc:
        run = run | {"error": run["error"] or repr(exc)}
    yield run


def _open(run: dict, lease_timeout_sec: float) -> tuple[BucketStorage, Lease]:
    storage = BucketStorage(run["bucket"], run["uri"])
    return storage, Lease(
        storage, f"{run['bucket']}/_leases", lease_timeout_sec, run["claim"] or 0
    )


def _list_extracts(tree: FileTree) -> Iterator[dict]:
    """List existing extracts. `layout` is None for those with subfolders or no readable footer."""
    for table, path in _EXTRACT_PATHS.items():
        if tree.exists(path):
            file_info = tree.info(path)
            entries = [file_info] if file_info.is_file else tree.entries(path)
            parts = [
                entry for entry in entries if not entry.base_name.startswith(("_", "."))
            ]
            is_flat = parts and all(part.is_file for part in parts)
            yield {
                "table_name": table,
                "layout": (
                    _read_parquet_schema(tree, min(part.path for part in parts))
                    if is_flat
                    else None
                ),
                "size_bytes": sum(part.size or 0 for part in parts),
            }


def _read_parquet_schema(tree: FileTree, path: str) -> str | None:
    try:
        schema = pq.read_metadata(path, filesystem=tree.system).schema
    except (OSError, pa.ArrowException):
        return None
    return repr([(c.path, c.physical_type, str(c.logical_type)) for c in schema])


# Pickle these modules by value so executors do not need the package installed.
for _module in (__name__, errors.__name__, LandingArchive.__module__, Lease.__module__):
    cloudpickle.register_pickle_by_value(sys.modules[_module])
