"""Cleanup of a long-running job's superseded output folders, to limit storage growth."""

import time
from collections import deque
from collections.abc import Iterable

from quayside.sources.storage import Storage

# How long superseded data is retained so that in-flight queries can finish reading it.
READER_GRACE_SEC = 3600


class JobFolderTracker:
    """Track the folders that the current job run has written for one table.

    A folder is deleted once the job has superseded all of its data and the grace period has passed.
    Folders from earlier runs or other jobs are not tracked, so they are never deleted.
    """

    def __init__(self, storage: Storage):
        self._storage = storage
        self._table_folder: str | None = None
        self._partition_folders: dict[str, str] = {}
        self._replaced: deque[tuple[float, str]] = deque()

    def now_holds_table(self, folder: str) -> None:
        """Record a folder written by this job as the location of the entire table."""
        previous_folders = self._in_use()
        self._table_folder, self._partition_folders = folder, {}
        self._retire(previous_folders)

    def now_holds_partitions(self, folder: str, partitions: Iterable[str]) -> None:
        """Record a folder written by this job as the location of the given partitions."""
        candidate_folders = self._in_use() | {folder}
        self._partition_folders |= dict.fromkeys(partitions, folder)
        self._retire(candidate_folders)

    def _in_use(self) -> set[str]:
        return {self._table_folder, *self._partition_folders.values()} - {None}

    def _retire(self, candidate_folders: set[str]) -> None:
        now = time.monotonic()
        self._replaced.extend(
            (now, folder) for folder in candidate_folders - self._in_use()
        )
        while self._replaced and now - self._replaced[0][0] >= READER_GRACE_SEC:
            self._storage.remove_own(self._replaced.popleft()[1])
