"""Marker-driven loading of many sites at once, using the same number of Spark jobs as one site.

Each site still gets its own run: a bucket lease, four overwritten tables, four audit rows and a
recorded move to the archive. Bucket operations run on executors, and one scan loads each table.
"""

import logging
import re
import time
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from functools import cache, partial
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from quayside.conventions import FAILED, LANDING, LANDING_MARKER, SUCCESS, extract_name
from quayside.errors import LoadFailedError
from quayside.plans.batch_load import AuditRow
from quayside.plans.bucket_runs import BUCKET_SCHEMA, RUN, begin_run, end_run, renew_run
from quayside.plans.landing_load import LoadOutcome
from quayside.plans.shared_warehouse import SharedWarehouse
from quayside.schemas import LOAD_LOG_SCHEMA, WAREHOUSE_TABLES, Schema
from quayside.session import run_concurrently, defaults
from quayside.sources.file_trees import flat_map_records, repartition_for_file_io
from quayside.sources.lease import POLL_SEC, renewing
from quayside.sources.storage import Storage
from quayside.sources.tables import create_bulk_df

log = logging.getLogger(__name__)

# Limits the leases held and the files in one query plan. Remaining sites go to the next pass.
SITES_PER_PASS = 2_500

_BYTES_PER_TASK = 64 * 1024**2
_PARALLEL_RENEWALS = 16

# By default Spark runs a separate listing task for each directory in a scan.
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class _TableLoad(NamedTuple):
    """The result of loading one table for one site. `load_id` is None if the load failed."""

    bucket_name: str
    load_id: str | None
    audit: AuditRow


class SharedLoader:
    """Loads the complete batches of many buckets into a shared warehouse, each exactly once."""

    def __init__(self, warehouse: SharedWarehouse, lease_timeout_sec: float = 120):
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._lease_timeout_sec = lease_timeout_sec
        self._folder_uri = cache(Storage(self._spark).uri)

    def handle(self, buckets: Mapping[str, str]) -> dict[str, tuple[str, str | None]]:
        """Process the marker in each folder or bucket URI and return `(outcome, error)` by name.

        Failures are isolated per site. Buckets leased by another run are retried until they are
        free, after the other buckets are done.
        """
        pending = [
            {"bucket_name": name, "bucket": bucket, "uri": self._uri(bucket)}
            for name, bucket in buckets.items()
        ]
        results = {}
        while pending:
            with self._warehouse.exclusively():
                runs = self._run(pending[:SITES_PER_PASS])
            results |= {
                run["bucket_name"]: (_get_run_outcome(run), run["error"])
                for run in runs
            }
            busy = [run for run in runs if run["busy"]]
            pending = pending[SITES_PER_PASS:] + busy
            if busy:
                time.sleep(POLL_SEC)
        return results

    def _run(self, sites: list[dict]) -> list[dict]:
        runs = self._in_buckets(begin_run, sites, BUCKET_SCHEMA)
        leased = [run for run in runs if run["claim"]]
        to_finalize = [
            run | {"run_id": None} for run in leased
        ]  # Skip archiving if interrupted
        try:
            with renewing(partial(self._renew, leased), self._lease_timeout_sec):
                errors = self._load([run for run in leased if run["run_id"]])
            to_finalize = [
                run | {"error": errors.get(run["run_id"], run["error"])}
                for run in leased
            ]
        finally:
            finalized = self._in_buckets(end_run, to_finalize, RUN)
        return [run for run in runs if not run["claim"]] + finalized

    def _in_buckets(
        self, step: Callable, runs: list[dict], columns: Schema
    ) -> list[dict]:
        if not runs:
            return []
        runs_df = create_bulk_df(
            self._spark, ([run[name] for name in columns] for run in runs), columns
        )
        action = partial(step, self._lease_timeout_sec)
        results_df = flat_map_records(
            repartition_for_file_io(runs_df, "bucket_name", len(runs)), action, RUN
        )
        return [run.asDict(recursive=True) for run in results_df.collect()]

    def _renew(self, runs: list[dict]) -> None:
        """Renew leases on the driver; a Spark job could queue behind the loads past their expiry."""
        with ThreadPoolExecutor(_PARALLEL_RENEWALS) as pool:
            list(pool.map(partial(renew_run, self._lease_timeout_sec), runs))

    def _load(self, runs: list[dict]) -> dict[str, str]:
        """Load the tables concurrently, then publish and audit them. Returns errors by run id."""
        if not runs:
            return {}
        with defaults(self._spark, {_LISTING_PARALLELISM_KEY: str(self._cores())}):
            loads_per_table = run_concurrently(
                self._spark, partial(self._load_table, runs), WAREHOUSE_TABLES
            )
        loads = [load for table_loads in loads_per_table for load in table_loads]
        self._warehouse.publish(
            (site, audit.table_name, load_id)
            for site, load_id, audit in loads
            if load_id
        )
        self._audit([load.audit for load in loads])
        failed_tables = defaultdict(list)
        for load in loads:
            if not load.load_id:
                failed_tables[load.audit.run_id].append(load.audit.table_name)
        return {
            run_id: str(LoadFailedError(run_id, sorted(names)))
            for run_id, names in failed_tables.items()
        }

    def _load_table(self, runs: list[dict], table: str) -> list[_TableLoad]:
        """Load a table with one scan per distinct schema, so each extract keeps its own schema."""
        loads, extracts_by_schema = [], defaultdict(list)
        for run in runs:
            if extract := next(
                (e for e in run["extracts"] if e["table_name"] == table), None
            ):
                extracts_by_schema[extract["layout"] or run["run_id"]].append(
                    run | extract
                )
            else:
                error = f"There is no extract at {_path(run, table)}"
                loads += _build_audited_loads(
                    [run], table, datetime.now(UTC), None, {}, error
                )
        for extracts in extracts_by_schema.values():
            loads += self._load_together(extracts, table)
        return loads

    def _load_together(self, extracts: list[dict], table: str) -> list[_TableLoad]:
        """Load the extracts in one scan, bisecting on failure to isolate the failing ones."""
        started_at = datetime.now(UTC)
        try:
            load_id, row_counts = self._warehouse.load(
                table, self._read(extracts, table)
            )
        except (
            Exception
        ) as exc:  # Any failure must be audited and must not abort other loads
            if len(extracts) == 1 or _is_schema_error(exc):
                error = str(exc) or repr(exc)
                return _build_audited_loads(
                    extracts, table, started_at, None, {}, error
                )
        else:
            return _build_audited_loads(
                extracts, table, started_at, load_id, row_counts, None
            )
        halves = extracts[: len(extracts) // 2], extracts[len(extracts) // 2 :]
        return [load for half in halves for load in self._load_together(half, table)]

    def _read(self, extracts: list[dict], table: str) -> DataFrame:
        """Read the extracts and tag each row with the `bucket_name` of its source file."""
        reader = self._spark.read.options(
            ignoreCorruptFiles=False, ignoreMissingFiles=False
        )
        rows = reader.parquet(*(_path(extract, table) for extract in extracts))
        if len(extracts) == 1:
            return rows.withColumn("bucket_name", lit(extracts[0]["bucket_name"]))
        uri_sql = f"substring_index(_metadata.file_path, '/{LANDING}/{extract_name(table)}', 1)"
        origin_sql = f"IF(contains({uri_sql}, '%'), url_decode(replace({uri_sql}, '+', '%2B')), {uri_sql})"
        origins = [
            (e["bucket_name"], unquote(e["uri"]).replace(":///", ":/"))
            for e in extracts
        ]
        bucket_lookup = create_bulk_df(
            self._spark, origins, {"bucket_name": "string", "origin": "string"}
        )
        bucket_name_sql = (
            "coalesce(bucket_name, raise_error('No site has the bucket ' || origin))"
        )
        size_bytes = sum(extract["size_bytes"] for extract in extracts)
        return (
            rows.selectExpr(*WAREHOUSE_TABLES[table], f"{origin_sql} AS origin")
            .coalesce(max(self._cores(), size_bytes // _BYTES_PER_TASK))
            .join(broadcast(bucket_lookup), "origin", "left")
            .withColumn("bucket_name", expr(bucket_name_sql))
        )

    def _audit(self, rows: list[AuditRow]) -> None:
        try:
            self._warehouse.load_log.append(
                create_bulk_df(self._spark, rows, LOAD_LOG_SCHEMA).coalesce(1)
            )
        except Exception:
            log.exception(
                "The runs go on, but these audit rows were not stored: %s", rows
            )

    def _cores(self) -> int:
        return self._spark.sparkContext.defaultParallelism

    def _uri(self, bucket: str) -> str:
        """Resolve a bucket's URI. Buckets under the same parent share one file system call."""
        if match := re.fullmatch(r"(.*[^/:])/(\w[^/]*)", bucket):
            return f"{self._folder_uri(match[1]).rstrip('/')}/{quote(match[2])}"
        return self._folder_uri(bucket).rstrip("/")


def _path(run: dict, table: str) -> str:
    return f"{run['bucket']}/{LANDING}/{extract_name(table)}"


def _is_schema_error(exc: Exception) -> bool:
    condition = isinstance(exc, AnalysisException) and exc.getCondition() or ""
    return condition.startswith(("UNRESOLVED_COLUMN", "DATATYPE_MISMATCH"))


def _build_audited_loads(
    runs: Iterable[dict],
    table: str,
    started_at: datetime,
    load_id: str | None,
    row_counts: Mapping[str, int],
    error: str | None,
) -> list[_TableLoad]:
    completed_at = datetime.now(UTC)

    def build_audit_row(run: dict) -> AuditRow:
        return AuditRow(
            run_id=run["run_id"],
            file_name=extract_name(table),
            gcs_uri=_path(run, table),
            table_name=table,
            status=FAILED if error else SUCCESS,
            rows_loaded=row_counts.get(run["bucket_name"], 0),
            error_message=error,
            started_at=started_at,
            completed_at=completed_at,
            duration_sec=round((completed_at - started_at).total_seconds(), 2),
            triggered_by=LANDING_MARKER,
        )

    return [
        _TableLoad(run["bucket_name"], load_id, build_audit_row(run)) for run in runs
    ]


def _get_run_outcome(run: dict) -> str:
    if run["error"]:
        return FAILED
    if run["run_id"]:
        return LoadOutcome.LOADED
    return LoadOutcome.RESUMED if run["resumed"] else LoadOutcome.SKIPPED
