"""Overwrite the four warehouse tables from one folder of extracts, with an audit row per table."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from quayside.conventions import FAILED, SUCCESS, UNPUBLISHED, extract_name
from quayside.errors import LoadFailedError
from quayside.plans.warehouse import Warehouse
from quayside.schemas import LOAD_LOG_SCHEMA, WAREHOUSE_TABLES
from quayside.session import run_concurrently
from quayside.sources.storage import Storage
from quayside.sources.tables import create_literal_df

log = logging.getLogger(__name__)


class AuditRow(NamedTuple):
    """Audit record for one table load. Fields follow the audit log's column order."""

    run_id: str
    file_name: str
    gcs_uri: str
    table_name: str
    status: str
    rows_loaded: int
    error_message: str | None
    started_at: datetime
    completed_at: datetime
    duration_sec: float
    triggered_by: str


@dataclass(frozen=True)
class BatchLoad:
    """A single load of the batch in `folder`, whose file names may have an archive `tag` suffix."""

    warehouse: Warehouse
    folder: str
    run_id: str
    triggered_by: str
    tag: str = ""

    def run(self, before_publishing: Callable[[], None] = lambda: None) -> None:
        """Load the tables concurrently, publish them and write the results to the audit log.

        Raises `LoadFailedError` if any table fails to load. In an atomic warehouse, a table that
        was loaded but never became visible to readers is audited as UNPUBLISHED.
        """
        audit_rows = run_concurrently(
            self.warehouse.spark, self._load, WAREHOUSE_TABLES
        )
        status = SUCCESS if self.warehouse.shows_each_load else UNPUBLISHED
        try:
            if failed_tables := sorted(
                row.table_name for row in audit_rows if row.status == FAILED
            ):
                raise LoadFailedError(self.run_id, failed_tables)
            before_publishing()
            self.warehouse.publish(self.run_id)
            status = SUCCESS
        finally:
            self._audit(
                [
                    row if row.error_message else row._replace(status=status)
                    for row in audit_rows
                ]
            )

    def extract(self, table: str) -> DataFrame:
        """Read the batch's Parquet extract for `table`."""
        spark = self.warehouse.spark
        uri = f"{self.folder}/{extract_name(table + self.tag)}"
        if not Storage(spark).exists(uri):
            raise FileNotFoundError(f"There is no extract at {uri}")
        return spark.read.options(
            ignoreCorruptFiles=False, ignoreMissingFiles=False
        ).parquet(uri)

    def _load(self, table: str) -> AuditRow:
        file_name = extract_name(table + self.tag)
        started_at = datetime.now(UTC)
        try:
            row_count, error = (
                self.warehouse.load(table, self.extract(table), self.run_id),
                None,
            )
        except (
            Exception
        ) as exc:  # Every failure must be audited without aborting the other loads
            row_count, error = 0, str(exc) or repr(exc)
        completed_at = datetime.now(UTC)
        return AuditRow(
            run_id=self.run_id,
            file_name=file_name,
            gcs_uri=f"{self.folder}/{file_name}",
            table_name=table,
            status=FAILED if error else SUCCESS,
            rows_loaded=row_count,
            error_message=error,
            started_at=started_at,
            completed_at=completed_at,
            duration_sec=round((completed_at - started_at).total_seconds(), 2),
            triggered_by=self.triggered_by,
        )

    def _audit(self, audit_rows: list[AuditRow]) -> None:
        try:
            self.warehouse.load_log.append(
                create_literal_df(self.warehouse.spark, audit_rows, LOAD_LOG_SCHEMA)
            )
        except Exception:
            log.exception(
                "The run goes on, but these audit rows were not stored: %s", audit_rows
            )
