"""Lease-based distributed locking for jobs that share only a folder."""

from __future__ import annotations

import threading
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from quayside.errors import LeaseLost
from quayside.sources.bucket_storage import BucketStorage
from quayside.sources.storage import Storage

POLL_SEC = 0.25


@contextmanager
def renewing(renew: Callable[[], None], timeout_sec: float) -> Iterator[None]:
    """During the block, call `renew` on a heartbeat thread well within each `timeout_sec`."""
    stop_event = threading.Event()

    def renew_until_stopped() -> None:
        while not stop_event.wait(timeout_sec / 4):
            renew()

    heartbeat_thread = threading.Thread(target=renew_until_stopped, daemon=True)
    heartbeat_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        heartbeat_thread.join()


class Lease:
    """An exclusive lease backed by sequentially numbered claim files.

    The process that creates claim n + 1 holds the lease. It may try only after claim n has been
    released or has gone `timeout_sec` without renewal, so a crashed holder blocks others until the
    timeout. A holder that reacquires the lease deletes its own earlier files. Pass an existing
    claim `number` to resume a lease acquired in another process.
    """

    def __init__(
        self,
        storage: Storage | BucketStorage,
        folder: str,
        timeout_sec: float,
        number: int = 0,
    ):
        self._storage = storage
        self._folder = folder
        self._timeout_sec = timeout_sec
        self._number = number
        self._own_files: list[str] = []

    @property
    def number(self) -> int:
        """This holder's latest claim number, from a sequence shared by all holders."""
        return self._number

    def acquire(self) -> bool:
        """Try to acquire the lease without blocking. On success, do the work inside `held()`."""
        latest = self._latest()
        if latest and self._is_live(latest):
            return False
        if not self._create(latest + 1, "claim") or self._latest() != latest + 1:
            return False  # The second check detects a number concurrently claimed and cleaned up
        self._number = latest + 1
        while len(self._own_files) > 1:
            self._storage.remove_own(self._own_files.pop(0))
        return True

    def wait(self) -> None:
        """Block until the lease is acquired, with no timeout."""
        while not self.acquire():
            time.sleep(POLL_SEC)

    @contextmanager
    def held(self) -> Iterator[None]:
        """Keep renewing the acquired lease during the block, and release it on exit."""
        try:
            with renewing(self.renew, self._timeout_sec):
                yield
        finally:
            self.release()

    def renew(self) -> None:
        """Reset the acquired lease's timeout."""
        self._storage.write_text(self._path(self._number, "claim"))

    def release(self) -> None:
        """Release the lease so that another process can acquire it."""
        self._create(self._number, "released")

    def confirm(self) -> None:
        """Raise `LeaseLost` if the lease was taken over. Call before committing changes."""
        if self._latest() != self._number:
            raise LeaseLost(self._folder)

    def _latest(self) -> int:
        names = self._storage.names(self._folder)
        return max((int(name.partition(".")[0]) for name in names), default=0)

    def _create(self, number: int, suffix: str) -> bool:
        if created := self._storage.create_exclusively(self._path(number, suffix)):
            self._own_files.append(self._path(number, suffix))
        return created

    def _is_live(self, number: int) -> bool:
        if self._storage.exists(self._path(number, "released")):
            return False
        renewed_at = self._storage.modified_at(self._path(number, "claim"))
        # A claim file is deleted only after its holder has created a newer one.
        return renewed_at is None or time.time() - renewed_at < self._timeout_sec

    def _path(self, number: int, suffix: str) -> str:
        return f"{self._folder}/{number:08d}.{suffix}"
