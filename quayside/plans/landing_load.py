"""Marker-triggered load: overwrite warehouse tables from landed extracts, then audit and archive.

A site writes `landing/<table>.parquet` (a file, or a folder of part files) for the four warehouse
tables into its bucket, and `landing/complete.txt` last. The notification for that marker triggers
a run.
"""

import logging
import time
import uuid
from collections.abc import Callable
from datetime import UTC, datetime
from enum import StrEnum
from typing import NamedTuple

from quayside.conventions import LANDING, LANDING_MARKER
from quayside.plans.batch_load import BatchLoad
from quayside.plans.landing_archive import LandingArchive
from quayside.plans.warehouse import Warehouse
from quayside.sources.lease import POLL_SEC, Lease
from quayside.sources.storage import Storage

log = logging.getLogger(__name__)


class ObjectEvent(NamedTuple):
    """Notification that the object `name` was written under the folder or bucket URI `bucket`."""

    bucket: str
    name: str


class LoadOutcome(StrEnum):
    """The result of handling an object event."""

    IGNORED = "IGNORED"  # The event is not for the marker
    SKIPPED = "SKIPPED"  # The marker no longer exists, so the event is a duplicate
    RESUMED = "RESUMED"  # Archiving was completed for an interrupted run
    LOADED = "LOADED"


class LandingLoader:
    """Handles object events by loading each complete batch into a warehouse exactly once.

    The optional `gate` validates each batch before any table is overwritten and raises to block it.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        storage: Storage | None = None,
        lease_timeout_sec: float = 120,
        gate: Callable[[BatchLoad], None] | None = None,
    ):
        self._warehouse = warehouse
        self._gate = gate
        self._storage = storage or Storage(warehouse.spark)
        self._lease_timeout_sec = lease_timeout_sec

    def handle(self, event: ObjectEvent) -> LoadOutcome:
        """Run the load if `event` is for the marker and the marker still exists.

        Only one run per bucket is active at a time. A concurrent event waits and is skipped once
        the marker is archived. Raises `LoadFailedError`, after auditing, if any table fails to load.
        """
        if event.name != LANDING_MARKER:
            return LoadOutcome.IGNORED
        lease = Lease(self._storage, f"{event.bucket}/_leases", self._lease_timeout_sec)
        while self._marker_exists(event):
            if lease.acquire():
                with lease.held():
                    return self._resume_or_run(event, lease)
            time.sleep(POLL_SEC)
        return LoadOutcome.SKIPPED

    def _marker_exists(self, event: ObjectEvent) -> bool:
        return self._storage.is_file(f"{event.bucket}/{event.name}")

    def _resume_or_run(self, event: ObjectEvent, lease: Lease) -> LoadOutcome:
        archive = LandingArchive(self._storage, event.bucket)
        resumed = archive.finish_open_runs()
        if not self._marker_exists(event):
            return LoadOutcome.RESUMED if resumed else LoadOutcome.SKIPPED

        run_id = str(uuid.uuid4())
        log.info("Run %s is loading the batch in %s", run_id, event.bucket)
        moves = archive.plan(run_id, datetime.now(UTC))
        load = BatchLoad(
            self._warehouse, f"{event.bucket}/{LANDING}", run_id, event.name
        )
        if self._gate:
            self._gate(load)
        load.run(before_publishing=lease.confirm)
        archive.carry_out(run_id, moves)
        return LoadOutcome.LOADED
